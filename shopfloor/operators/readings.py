"""Transform source rows into bronze and silver rows without dropping, merging or correcting any reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.clock import calendar_date, elapsed_seconds
from shopfloor.functions.rules import is_gap, status_of
from shopfloor.model import DEFAULT_THRESHOLDS, Thresholds
from shopfloor.operators.timeline import Timeline


def normalize_readings(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` followed by the four reading columns, casting the decimal ``value`` to double."""
    return rows.select(
        *extra_columns,
        "time",
        "tag",
        F.col("value").cast("double").alias("value"),
        "unit"
    )


def with_partition_date(readings: DataFrame, zone: Column | str = "UTC") -> DataFrame:
    """Add the ``date`` partition column: the reading's calendar date in ``zone``."""
    return readings.withColumn("date", calendar_date("time", zone))


def classify_status(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``status``: running or stopped."""
    return readings.withColumn(
        "status", status_of(F.col("value"), thresholds.running_above_value)
    )


def with_interval(readings: DataFrame, by_time: bool = False) -> DataFrame:
    """Add ``interval_seconds``, the time since the tag's previous reading, or null for its first reading."""
    interval = elapsed_seconds(F.timestamp_micros("_previous_us"), "time")
    with_previous_time = Timeline(readings, by_time).with_previous("_previous_us")
    return with_previous_time.withColumn("interval_seconds", interval).drop(
        "_previous_us"
    )


def flag_gaps(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``is_gap``, which flags the first reading after a data gap. Requires ``interval_seconds``."""
    return readings.withColumn(
        "is_gap", is_gap(F.col("interval_seconds"), thresholds.gap_seconds)
    )


def enrich_readings(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    zone: str = "UTC",
    by_time: bool = False,
) -> DataFrame:
    """Build silver rows by adding each reading's interval, gap flag, status and date. Other columns are preserved.

    ``by_time`` leaves the rows range-partitioned by time, which avoids a shuffle on write.
    """
    return (
        readings.drop("date")
        .withColumn("value", F.col("value").cast("double"))
        .transform(with_interval, by_time)
        .transform(flag_gaps, thresholds)
        .transform(classify_status, thresholds)
        .transform(with_partition_date, zone)
    )
