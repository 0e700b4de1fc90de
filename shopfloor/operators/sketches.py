"""Approximate fleet-wide statistics using sketches, whose size does not grow with the number of readings."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.clock import calendar_date, minute_bucket
from shopfloor.operators.registry import with_kind

COVERAGE_SCHEMA = "readings BIGINT, machines BINARY, machine_minutes BINARY, date DATE"

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_value_percentiles(
    readings: DataFrame,
    machines: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate value percentiles per machine kind and unit, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    return (
        with_kind(readings, machines)
        .groupBy("kind", "unit")
        .agg(F.count("*").alias("readings"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "kind", "unit", "readings", F.inline(F.arrays_zip("percentile", "estimate"))
        )
        .select("kind", "unit", "percentile", "readings", "estimate")
    )


def build_coverage_summaries(readings: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct machines and machine-minutes per UTC date."""
    # The sketch ignores empty strings, so hash the tags to ensure that an empty tag is counted.
    return readings.groupBy(calendar_date("time").alias("date")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64("tag"), _HLL_PRECISION).alias("machines"),
        F.hll_sketch_agg(
            F.xxhash64("tag", minute_bucket("time")), _HLL_PRECISION
        ).alias("machine_minutes"),
    )


def estimate_collection_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate daily distinct counts and a trailing 7-day machine count from ``build_coverage_summaries`` output."""
    window_end_date = F.explode(F.sequence("date", F.date_add("date", 6)))
    trailing_counts = (
        summaries.select(window_end_date.alias("date"), "machines")
        .groupBy("date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("machines")).alias("machines_7d"))
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(name)
        for name in ("machines", "machine_minutes")
    ]
    return summaries.select("date", "readings", *estimates).join(
        trailing_counts, "date"
    )


def find_frequent_tags(readings: DataFrame, share: float = 0.02) -> DataFrame:
    """Find every tag with more than ``share`` of a UTC date's readings, and none with under half that share.

    The frequent-items sketch has an error below a tenth of ``share``, so a cutoff at the midpoint meets both bounds.
    """
    top_tags = F.call_function(
        "approx_top_k", F.col("tag"), F.lit(ceil(2 / share)), F.lit(ceil(40 / share))
    )
    return (
        readings.groupBy(calendar_date("time").alias("date"))
        .agg(F.count("*").alias("date_readings"), top_tags.alias("top"))
        .select(
            "date", "date_readings", F.inline("top").alias("tag", "estimated_readings")
        )
        .filter(F.col("estimated_readings") > F.col("date_readings") * share * 0.75)
        .select("date", "tag", "date_readings", "estimated_readings")
    )
