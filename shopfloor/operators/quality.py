"""Data quality checks, cleaning and reconciliation for readings."""

import unicodedata
from datetime import timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import (
    HOUR,
    to_micros,
    calendar_date,
    elapsed_seconds,
    floor_to_multiple,
)
from shopfloor.model import DEFAULT_THRESHOLDS, READING_COLUMNS, Thresholds
from shopfloor.operators.registry import look_up
from shopfloor.operators.sieve import Sieve
from shopfloor.operators.timeline import Timeline
from shopfloor.workspace import materialize

# The valid temperature range, -50 to 500 degrees Celsius, on each scale. Values are validated on their
# original scale so that conversion rounding cannot affect those at the limits.
VALID_TEMPERATURE_RANGES = {
    "C": (-50.0, 500.0),
    "F": (-58.0, 932.0),
    "K": (223.15, 773.15),
}
ZERO_CELSIUS_IN_KELVIN = Decimal("273.15")


def compute_source_health(
    readings: DataFrame,
    machines: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report duplicate rows, conflicting timestamps, mixed units and registration per tag and UTC date.

    A conflict is ambiguous if its values lie on both sides of the threshold, so the status depends on tie-breaking.
    """
    above_threshold = F.col("value") > thresholds.running_above_value
    utc_date = calendar_date("time").alias("date")
    timestamp_stats = (
        readings.groupBy(*READING_COLUMNS)
        .count()
        .groupBy("tag", "time")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("variants"),
            (F.max(above_threshold) != F.min(above_threshold)).alias("ambiguous"),
        )
    )
    daily_stats = timestamp_stats.groupBy("tag", utc_date).agg(
        F.sum("rows").alias("readings"),
        F.sum(F.col("rows") - F.col("variants")).alias("repeated_rows"),
        F.count_if(F.col("variants") > 1).alias("conflicting_times"),
        F.count_if("ambiguous").alias("ambiguous_times"),
    )
    unit_counts = readings.groupBy("tag", utc_date).agg(
        F.count_distinct("unit").alias("units")
    )
    registered_tags = machines.select("tag", F.lit(True).alias("registered"))
    return (
        daily_stats.join(unit_counts, ["tag", "date"])
        .join(registered_tags, "tag", "left")
        .fillna({"registered": False})
    )


def clean_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated readings in Celsius, and the rejected readings with their rejection reason.

    Tags are trimmed, uppercased and NFC-normalized. The rejection reason is the first failed check: ``tag``
    (empty), ``unit`` (not a temperature scale) or ``range`` (value out of range). The highest valid temperature
    per normalized tag and timestamp is kept. Clean rows are partitioned by time, ready to be written by date.
    """
    value = F.col("value")
    scale = F.translate("unit", "cfk °", "CFK")
    range_checks = [
        F.when(scale == name, value.between(*limits))
        for name, limits in VALID_TEMPERATURE_RANGES.items()
    ]
    rejection_reason = (
        F.when(F.trim("tag") == "", "tag")
        .when(~scale.isin(*VALID_TEMPERATURE_RANGES), "unit")
        .when(~F.coalesce(*range_checks, F.lit(False)), "range")
    )
    validated = readings.withColumn("reason", rejection_reason)
    celsius = (
        F.when(scale == "F", (value - 32) / 1.8)
        .when(scale == "K", value - F.lit(ZERO_CELSIUS_IN_KELVIN))
        .otherwise(value)
    )
    accepted = look_up(
        validated.where(F.col("reason").isNull()),
        _build_normalized_tag_lookup(readings),
        how="left",
    )
    normalized = accepted.select(
        F.coalesce("tidy_tag", "tag").alias("tag"), "time", celsius.alias("value")
    )
    deduplicated = Timeline(normalized, by_time=True).instants()
    cleaned = deduplicated.withColumnsRenamed(
        {"value": "celsius", "copies": "source_rows"}
    )
    return cleaned, validated.where(F.col("reason").isNotNull())


def compare_by_date(
    stored: DataFrame, expected: DataFrame, per_tag: bool = False
) -> DataFrame:
    """Compare two tables of readings as multisets of rows (null-safe) and count the differences per ``date``.

    Each machine-hour is first compared by row count and sum of 64-bit row hashes. Only rows in mismatched
    hours are shuffled for a row-level comparison. With ``per_tag``, the counts are per ``tag`` and date.
    """
    columns = stored.columns
    side = F.col("side")
    count_diff = F.col("lacking")
    group_key = F.struct(["date", "tag"] if per_tag else ["date"]).alias("day")
    combined = stored.withColumn("side", F.lit(-1)).unionByName(
        expected.withColumn("side", F.lit(1))
    )
    combined = combined.withColumn(
        "hour", floor_to_multiple(F.unix_micros("time"), HOUR)
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hashed = combined.withColumn("hash", F.xxhash64(*columns, *map(F.isnull, columns)))
    hourly_stats = hashed.groupBy("date", "tag", "hour").agg(
        F.count_if(side < 0).alias("stored"),
        F.count_if(side > 0).alias("expected"),
        _checksums_differ(),
    )
    totals = hourly_stats.groupBy(group_key).agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("expected").alias("expected_rows"),
        F.bool_or("differs").alias("needs_rebuild"),
    )
    candidate_rows = Sieve(hourly_stats.where("differs"), "tag", "hour").caught(
        combined
    )
    row_diffs = candidate_rows.groupBy(columns).agg(F.sum(side).alias("lacking"))
    mismatch_counts = row_diffs.groupBy(group_key).agg(
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("stale_rows"),
    )
    count_columns = ["stored_rows", "expected_rows", "missing_rows", "stale_rows"]
    return (
        totals.join(mismatch_counts, "day", "left")
        .select("day.*", *count_columns, "needs_rebuild")
        .fillna(0)
    )


def compare_checksums_by_date(
    stored: DataFrame, expected: DataFrame, per_tag: bool = False
) -> DataFrame:
    """Return ``expected_rows`` per ``date``, and whether its multiset of readings ``differs`` between two tables.

    Only row counts and sums of 64-bit hashes are compared, so unlike ``compare_by_date`` this shuffles no
    individual readings. With ``per_tag``, the result is per ``tag`` and date.
    """
    reading_hash = F.xxhash64(*READING_COLUMNS).alias("hash")
    group_columns = ["date", "tag"] if per_tag else ["date"]
    combined = stored.select(*group_columns, reading_hash, F.lit(-1).alias("side"))
    combined = combined.union(expected.select(*group_columns, reading_hash, F.lit(1)))
    return combined.groupBy(group_columns).agg(
        F.count_if(F.col("side") > 0).alias("expected_rows"), _checksums_differ()
    )


def audit_late_arrivals(
    history: DataFrame, arrivals: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count the arrivals a high-water mark would miss per batch and tag, with and without a lookback.

    A batch's high-water mark is the latest event time in ``history`` and all earlier batches.
    """
    at_us = F.unix_micros("time")
    # History rows have a null batch_no, so they sort first. The unpartitioned window has only one row per batch.
    batch_times = arrivals.select("batch_no", "time").unionByName(
        history.select("time"), allowMissingColumns=True
    )
    preceding_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_per_batch = batch_times.groupBy("batch_no").agg(
        F.max(at_us).alias("newest_us")
    )
    watermarks = materialize(
        latest_per_batch.select(
            "batch_no", F.max("newest_us").over(preceding_batches).alias("mark_us")
        )
    )
    return (
        arrivals.join(watermarks, "batch_no")
        .groupBy("batch_no", "tag")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(at_us <= F.col("mark_us")).alias("behind_mark"),
            F.count_if(at_us <= F.col("mark_us") - to_micros(lookback)).alias(
                "beyond_lookback"
            ),
            F.count_distinct(calendar_date("time")).alias("dates_touched"),
            F.max(elapsed_seconds("time", "received_at")).alias("max_delay_seconds"),
        )
    )


def _checksums_differ() -> Column:
    """Build the ``differs`` aggregate: whether ``side`` 1 and -1 differ in row count or in the sum of ``hash``."""
    # Split each hash into three parts, each small enough that its sum does not overflow.
    parts = [
        F.lit(1),
        *(
            F.shiftrightunsigned("hash", shift).bitwiseAND((1 << 22) - 1)
            for shift in (0, 22, 44)
        ),
    ]
    return F.greatest(*[F.sum(part * F.col("side")) != 0 for part in parts]).alias(
        "differs"
    )


def _build_normalized_tag_lookup(readings: DataFrame) -> DataFrame:
    """Map each tag that normalization changes to its normalized form, ``tidy_tag``.

    Spark cannot normalize Unicode, so a pandas UDF processes each distinct tag once.
    """

    @F.pandas_udf("string")
    def to_upper_nfc(tags: pd.Series) -> pd.Series:
        return tags.map(lambda tag: unicodedata.normalize("NFC", tag.upper()))

    normalized_tags = (
        readings.select("tag")
        .distinct()
        .withColumn("tidy_tag", to_upper_nfc(F.trim("tag")))
    )
    return materialize(normalized_tags.where(F.col("tidy_tag") != F.col("tag")))
