"""Time arithmetic on epoch microseconds.

Spark's calendar functions depend on the session time zone and miscount across DST transitions. Integer microseconds
avoid both problems, and their sums are exact in any order. Microsecond columns use the ``_us`` suffix.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or UTC) - _EPOCH
    return value // timedelta(microseconds=1)


def timestamp_literal(value: datetime | int) -> Column:
    """Build a timestamp literal that supports predicate pushdown, from a datetime or epoch microseconds."""
    return F.timestamp_micros(
        F.lit(to_micros(value) if isinstance(value, datetime) else value)
    )


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to fractional seconds."""
    return _to_column(micros) / float(SECOND)


def floor_to_multiple(micros: Column | str, width: Column | int) -> Column:
    """Round ``micros`` down to a multiple of ``width``. Also correct for negative (pre-1970) values."""
    return _to_column(micros) - F.pmod(_to_column(micros), F.lit(width))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, or null if either is null."""
    return micros_to_seconds(F.unix_micros(end) - F.unix_micros(start))


def minute_bucket(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its UTC minute."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(time), MINUTE))


def calendar_date(time: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the local date of ``time`` in ``zone``, which is a time zone name or a column of names."""
    is_utc = isinstance(zone, str) and zone == "UTC"
    local_time = time if is_utc else F.from_utc_timestamp(time, zone)
    return F.date_from_unix_date(
        (floor_to_multiple(F.unix_micros(local_time), DAY) / DAY).cast("int")
    )


def start_of_day_us(date: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the start of ``date`` in ``zone`` as epoch microseconds."""
    local_midnight = F.timestamp_micros(F.unix_date(date).cast("long") * DAY)
    return F.unix_micros(F.to_utc_timestamp(local_midnight, zone))


def is_known_zone(name: Column) -> Column:
    """Check whether Spark recognizes ``name`` as a time zone. Converting to an unknown zone would fail the job."""
    parsed = F.concat(F.lit("2000-01-01 00:00:00 "), name).try_cast("timestamp")
    return name.rlike(r"^[A-Za-z][\w/+-]*\z") & parsed.isNotNull()


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
