"""Derive each machine's thresholds and baseline from its own readings.

The statistics are exact, but never collect a machine's values into a single partition: values are aggregated into
counts, which are processed in narrow log-scale buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from math import isqrt, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import micros_to_seconds
from shopfloor.functions.rules import sum_if
from shopfloor.model import DEFAULT_THRESHOLDS, Thresholds
from shopfloor.operators.cumulative import with_running_aggregates
from shopfloor.operators.registry import look_up
from shopfloor.operators.timeline import Timeline, interval_length_us
from shopfloor.workspace import materialize, materialize_with_metric

_SERIES_KEYS = ["tag", "unit"]

# Values have six decimal places, so fixed-point ticks (millionths) are integers that compare without rounding error.
_TICKS_PER_UNIT = 1_000_000
_BIG_INTEGER_TYPE = "decimal(38,0)"
_BUCKETS_PER_LOG_UNIT = 64
# Ticks are split into high and low limbs at this base, so that sums of squares do not overflow a decimal.
_LIMB_BASE = 1_000_000_000


def exact_percentiles(
    samples: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the ``total`` sample count and the interpolated percentile of ``value`` for each named fraction, per key.

    Bucket counts identify the few buckets that contain the target ranks, and only those buckets are sorted.
    """
    bucketed = samples.where(F.col("value").isNotNull()).withColumn(
        "band", _log_bucket(F.col("value"))
    )
    key_window = Window.partitionBy(*keys)
    positions = {
        name: (F.col("total") - 1) * fraction for name, fraction in fractions.items()
    }

    def contains_adjacent_ranks(position: Column) -> list[Column]:
        """Check the floor and ceiling of ``position`` against a row's ``count`` ranks, which start at ``before``."""
        return [
            (round_fn(position) - F.col("before")).between(0, F.col("count") - 1)
            for round_fn in (F.floor, F.ceil)
        ]

    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .count()
        .withColumn(
            "before", F.sum("count").over(key_window.orderBy("band")) - F.col("count")
        )
        .withColumn("total", F.sum("count").over(key_window))
        .where(
            F.greatest(
                *[
                    condition
                    for position in positions.values()
                    for condition in contains_adjacent_ranks(position)
                ]
            )
        )
        .drop("count")
    )
    rank_in_bucket = F.sum("count").over(
        Window.partitionBy("before", *keys).orderBy("value")
    ) - F.col("count")
    ranked = (
        look_up(bucketed, materialize(target_buckets), ["band", *keys])
        .groupBy("before", *keys, "total", "value")
        .count()
        .withColumn("before", F.col("before") + rank_in_bucket)
    )

    def interpolate_percentile(position: Column) -> Column:
        low, high = (
            F.max(F.when(condition, F.col("value")))
            for condition in contains_adjacent_ranks(position)
        )
        return low + (high - low) * F.max(position - F.floor(position))

    percentiles = [
        interpolate_percentile(position).alias(name)
        for name, position in positions.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("total").alias("total"), *percentiles)


def profile_thresholds(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each machine's value and sampling interval percentiles, and the intervals nearest the gap threshold."""
    spans = Timeline(readings.select("tag", "time")).spans()
    intervals = materialize(
        spans.select("tag", micros_to_seconds(interval_length_us()).alias("value"))
    )
    is_normal = F.col("value") <= thresholds.gap_seconds
    interval_bounds = intervals.groupBy("tag").agg(
        F.max(F.when(is_normal, F.col("value"))).alias("longest_normal"),
        F.min(F.when(~is_normal, F.col("value"))).alias("shortest_gap"),
    )
    value_percentiles = exact_percentiles(
        readings, ["tag"], {"value_p05": 0.05, "value_p50": 0.5, "value_p95": 0.95}
    )
    interval_percentiles = exact_percentiles(
        intervals, ["tag"], {"interval_p50": 0.5, "interval_p95": 0.95}
    )
    return (
        value_percentiles.withColumnRenamed("total", "readings")
        .join(interval_percentiles.drop("total"), "tag", "left")
        .join(interval_bounds, "tag", "left")
    )


def calibrate_value_thresholds(readings: DataFrame, trim_percent: int = 1) -> DataFrame:
    """Compute a value threshold per machine and unit, midway between its idle and running levels.

    After trimming both tails, the threshold starts at the mean and moves to the midpoint of the two class means
    until it converges (Ridler and Calvard, 1978). That midpoint is non-decreasing in the split, so the threshold
    moves monotonically to the first fixed point. Cumulative sums give the midpoint of every candidate split at
    once, so the fixed point is found without iterating.
    """
    ticks, low_count, low_sum, starts_low = map(
        F.col, ("ticks", "low", "low_sum", "starts_low")
    )
    high_count = F.col("used") - low_count
    high_sum = F.col("used_sum") - low_sum
    # A split is stable if its adjacent value stays in the class that the initial split at the mean assigned it to.
    is_stable = (
        _is_at_most_fraction_sum(
            ticks * 2, low_sum, low_count, F.col("high_sum"), high_count
        )
        == starts_low
    )
    splits = (
        _find_candidate_splits(readings, trim_percent)
        .withColumn("high_sum", high_sum)
        .withColumn("rests", is_stable)
    )
    lower_split = F.when(F.col("rests") & starts_low, low_count)
    upper_split = F.when(F.col("rests") & ~starts_low, low_count)
    threshold_decreases = F.max(lower_split) < F.max(F.when(starts_low, low_count))
    converged_splits = splits.groupBy(_SERIES_KEYS).agg(
        F.first("used").alias("used"),
        F.first("used_sum").alias("used_sum"),
        F.when(threshold_decreases, F.max(lower_split))
        .otherwise(F.min(upper_split))
        .alias("low"),
        F.when(threshold_decreases, F.max_by(low_sum, lower_split))
        .otherwise(F.min_by(low_sum, upper_split))
        .alias("low_sum"),
    )
    idle_level = low_sum.cast("double") / low_count / _TICKS_PER_UNIT
    running_level = high_sum.cast("double") / high_count / _TICKS_PER_UNIT
    return converged_splits.select(
        "tag",
        "unit",
        F.col("used").alias("used_readings"),
        high_count.alias("running_readings"),
        idle_level.alias("idle_level"),
        running_level.alias("running_level"),
        ((idle_level + running_level) / 2).alias("running_above_value"),
    )


def compute_running_baseline(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    num_stddevs: int = 3,
    max_passes: int = 5,
) -> DataFrame:
    """Compute the sigma-clipped mean, standard deviation and high outlier count of running values per machine and unit.

    Each pass permanently discards values more than ``num_stddevs`` standard deviations from the mean of the
    remaining values. These always form a contiguous range, so a pass only has to narrow its bounds.
    """
    counts = materialize(
        _count_by_ticks(readings.where(F.col("value") > thresholds.running_above_value))
    )
    has_outliers = (F.col("spread.from_ticks") > F.col("lowest")) | (
        F.col("spread.to_ticks") < F.col("highest")
    )
    counts_with_bounds = counts.withColumns(
        {"from_ticks": F.col("ticks"), "to_ticks": F.col("ticks")}
    )
    for _ in range(max_passes + 1):
        stats, num_unconverged = materialize_with_metric(
            _compute_clipped_stats(counts_with_bounds, num_stddevs),
            F.count_if(has_outliers),
        )
        if num_unconverged == 0:
            break
        counts_with_bounds = look_up(
            counts, stats.select(*_SERIES_KEYS, "spread.*"), _SERIES_KEYS
        )
    baseline_cols = ["spread.mean_value", "spread.stddev_value"]
    return stats.select(
        "tag",
        "unit",
        "running_readings",
        "kept_readings",
        *baseline_cols,
        "high_outliers",
    )


def _find_candidate_splits(readings: DataFrame, trim_percent: int) -> DataFrame:
    """Return a candidate split for each distinct value left after trimming, on the side of the value nearer the mean.

    ``low`` and ``low_sum`` are the count and sum of the readings below the split; ``used`` and ``used_sum`` cover all
    readings left after trimming. ``starts_low`` is true if the value is at or below the mean.
    """
    ticks = F.col("ticks")
    count = F.col("count")
    rank = F.col("rank")
    ranked = with_running_aggregates(
        _count_by_ticks(readings),
        _SERIES_KEYS,
        "ticks",
        _log_bucket(ticks / _TICKS_PER_UNIT),
        sums={"rank": count, "sum": ticks.cast(_BIG_INTEGER_TYPE) * count},
    )
    ranked = materialize(ranked.drop("slice"))

    def sum_of_lowest(n: Column) -> Column:
        """Return the sum of the series' ``n`` lowest values on rows whose rank range includes ``n``, otherwise null."""
        return F.when(
            n.between(rank - count, rank),
            F.col("sum") - ticks.cast(_BIG_INTEGER_TYPE) * (rank - n),
        )

    size = F.count("value")
    series_sizes = readings.groupBy(_SERIES_KEYS).agg(
        size.alias("size"),
        _integer_divide(size * trim_percent, F.lit(100)).alias("trim"),
    )
    trim_count = F.col("trim")
    used_count = F.col("used")
    used_sum = F.col("used_sum")
    trimmed_stats = (
        look_up(ranked, materialize(series_sizes), _SERIES_KEYS)
        .groupBy(
            *_SERIES_KEYS, trim_count, (F.col("size") - 2 * trim_count).alias("used")
        )
        .agg(
            F.max(sum_of_lowest(trim_count)).alias("trimmed_sum"),
            (
                F.max(sum_of_lowest(F.col("size") - trim_count))
                - F.max(sum_of_lowest(trim_count))
            ).alias("used_sum"),
        )
        .withColumn(
            "mean_floor",
            _integer_divide(used_sum - F.pmod(used_sum, used_count), used_count),
        )
    )

    starts_low = ticks <= F.col("mean_floor")
    split_rank = F.when(starts_low, rank).otherwise(rank - count)
    return (
        look_up(ranked, materialize(trimmed_stats), _SERIES_KEYS)
        .withColumns({"starts_low": starts_low, "low": split_rank - trim_count})
        .where(F.col("low").between(1, used_count - 1))
        .withColumn("low_sum", sum_of_lowest(split_rank) - F.col("trimmed_sum"))
    )


def _compute_clipped_stats(counts: DataFrame, num_stddevs: int) -> DataFrame:
    """Compute per-series statistics between ``from_ticks`` and ``to_ticks``, with the next bounds in ``spread``."""
    ticks, count = F.col("ticks"), F.col("count")
    in_bounds = ticks.between(F.col("from_ticks"), F.col("to_ticks"))
    high_limb = _integer_divide(ticks, F.lit(_LIMB_BASE))
    low_limb = ticks % _LIMB_BASE
    terms = (ticks, high_limb * high_limb, high_limb * low_limb, low_limb * low_limb)
    aggregates = counts.groupBy(_SERIES_KEYS).agg(
        F.sum(count).alias("running_readings"),
        sum_if(in_bounds, count).alias("kept_readings"),
        sum_if(ticks > F.col("to_ticks"), count).alias("high_outliers"),
        F.min(F.when(in_bounds, ticks)).alias("lowest"),
        F.max(F.when(in_bounds, ticks)).alias("highest"),
        F.array(
            *[
                F.sum(F.when(in_bounds, term.cast(_BIG_INTEGER_TYPE) * count))
                for term in terms
            ]
        ).alias("sums"),
    )
    return aggregates.withColumn(
        "spread",
        _make_clipping_udf(num_stddevs)("kept_readings", "sums", "lowest", "highest"),
    )


def _make_clipping_udf(num_stddevs: int) -> Callable[..., Column]:
    """Create a UDF that computes a series' mean, standard deviation and clipping bounds (in ticks) from its sums.

    The variance numerator can overflow Spark decimals, so the UDF uses Python integers on one row per series.
    """
    base, scale = _LIMB_BASE, _TICKS_PER_UNIT

    @F.pandas_udf(
        "mean_value DOUBLE, stddev_value DOUBLE, from_ticks BIGINT, to_ticks BIGINT"
    )
    def compute_clipping_stats(
        counts: pd.Series, sums: pd.Series, minimums: pd.Series, maximums: pd.Series
    ) -> pd.DataFrame:
        rows = []
        for n, term_sums, min_ticks, max_ticks in zip(
            map(int, counts), sums, minimums, maximums
        ):
            total, high_high, high_low, low_low = map(int, term_sums)
            variance_numerator = (
                n * ((high_high * base + 2 * high_low) * base + low_low) - total * total
            )
            scaled_margin = isqrt(num_stddevs * num_stddevs * variance_numerator)
            bounds = max(int(min_ticks), -((scaled_margin - total) // n)), min(
                int(max_ticks), (total + scaled_margin) // n
            )
            rows.append(
                (total / (n * scale), sqrt(variance_numerator) / (n * scale), *bounds)
            )
        return pd.DataFrame(
            rows, columns=["mean_value", "stddev_value", "from_ticks", "to_ticks"]
        )

    return compute_clipping_stats


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value``. Buckets are about 1.6% wide, so few are populated."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _count_by_ticks(readings: DataFrame) -> DataFrame:
    ticks = (F.col("value").cast("decimal(18,6)") * _TICKS_PER_UNIT).cast("long")
    return (
        readings.where(F.col("value").isNotNull())
        .groupBy("tag", "unit", ticks.alias("ticks"))
        .count()
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return F.call_function("div", dividend, divisor)


def _is_at_most_fraction_sum(
    x: Column, a: Column, m: Column, b: Column, n: Column
) -> Column:
    """Evaluate x <= a / m + b / n exactly, for integers with positive m and n.

    Compares doubles, falling back to quotients and remainders for near ties because cross-multiplying could overflow.
    """
    a_ratio = a.cast("double") / m
    b_ratio = b.cast("double") / n
    exceeds_tolerance = (
        F.abs(a_ratio + b_ratio - x) > (F.abs(a_ratio) + F.abs(b_ratio)) * 1e-12
    )
    a_remainder = F.pmod(a, m)
    b_remainder = F.pmod(b, n)
    carry = (a_remainder * n + b_remainder * m >= m.cast(_BIG_INTEGER_TYPE) * n).cast(
        "int"
    )
    exact_result = (
        x
        <= _integer_divide(a - a_remainder, m)
        + _integer_divide(b - b_remainder, n)
        + carry
    )
    return F.when(exceeds_tolerance, x <= a_ratio + b_ratio).otherwise(exact_result)
