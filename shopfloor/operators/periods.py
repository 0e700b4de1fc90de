"""Availability by time range, day and shift, plus rolling windows, trends and drop detection.

Spans are always classified before being split at period boundaries, so a short part of a long gap is still a gap.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    calendar_date,
    timestamp_literal,
    micros_to_seconds,
    start_of_day_us,
)
from shopfloor.functions.rules import availability_columns, sum_state_durations, sum_if
from shopfloor.model import DEFAULT_THRESHOLDS, GAP, RUNNING, Thresholds
from shopfloor.operators.episodes import build_state_spans
from shopfloor.operators.intervals import clip, cut, time_within
from shopfloor.operators.registry import with_zone
from shopfloor.operators.timeline import interval_length_us
from shopfloor.workspace import materialize

# Slopes below this magnitude are floating-point noise on a flat series.
_SLOPE_EPSILON = 1e-9


def compute_availability_in_range(
    readings: DataFrame,
    start: datetime,
    end: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute availability from ``start`` up to ``end`` for every tag whose history overlaps that range.

    Readings outside the range are scanned once, for ``tag`` and ``time`` only. If the input has a ``date``
    column, it is used for partition pruning.
    """
    start_us = to_micros(start)
    end_us = to_micros(end)
    time = F.col("time")
    is_before = time < timestamp_literal(start_us - thresholds.gap_us)
    is_after = time > timestamp_literal(end_us + thresholds.gap_us)
    # Beyond the gap threshold, only a gap can extend into the range, and one reading per side is enough to detect it.
    outer_readings = (
        readings.filter(is_before | is_after)
        .groupBy("tag", is_before)
        .agg(F.max("time").alias("time"))
        .select("tag", "time")
    )
    inner_readings = readings.filter(~is_before & ~is_after)
    if "date" in readings.columns:
        # Pad by one day on each side to cover the dates of any time zone.
        padding_us = thresholds.gap_us + DAY
        first_date, last_date = (
            calendar_date(timestamp_literal(at_us))
            for at_us in (start_us - padding_us, end_us + padding_us)
        )
        inner_readings = inner_readings.filter(
            F.col("date").between(first_date, last_date)
        )
    relevant_readings = inner_readings.select("tag", "time", "value").unionByName(
        materialize(outer_readings), allowMissingColumns=True
    )
    spans = build_state_spans(relevant_readings, thresholds)
    totals = (
        clip(spans, F.lit(start_us), F.lit(end_us))
        .groupBy("tag")
        .agg(*sum_state_durations(interval_length_us()))
    )
    return totals.select("tag", *availability_columns())


def compute_daily_availability(
    spans: DataFrame, machines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute availability per machine and site-local calendar day, including days entirely within a gap."""
    time_zone = F.col("time_zone")
    first_date, last_date = (
        calendar_date(F.timestamp_micros(name), time_zone)
        for name in ("start_us", "end_us")
    )
    daily_spans = (
        with_zone(spans, machines, sites)
        .withColumn(
            "day",
            F.explode(F.sequence(F.unix_date(first_date), F.unix_date(last_date))),
        )
        .withColumn("date", F.date_from_unix_date("day"))
    )
    clipped_spans = clip(
        daily_spans,
        start_of_day_us("date", time_zone),
        start_of_day_us(F.date_add("date", 1), time_zone),
    )
    totals = clipped_spans.groupBy("tag", "date").agg(
        *sum_state_durations(interval_length_us())
    )
    return totals.select("tag", "date", *availability_columns())


def compute_shift_availability(
    spans: DataFrame, machines: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Compute availability per machine and shift of its site, with the percentage of the shift that was observed."""
    machine_shifts = (
        machines.join(shifts.filter(F.col("ends_at") > F.col("starts_at")), "site_id")
        .withColumns(
            {"start_us": F.unix_micros("starts_at"), "end_us": F.unix_micros("ends_at")}
        )
        .select("tag", "shift_id", "shift_name", "start_us", "end_us")
    )
    observed_us = F.col("running_us") + F.col("stopped_us")
    coverage = (observed_us / interval_length_us() * 100).alias("coverage_percent")
    return (
        time_within(spans, machine_shifts)
        .filter(observed_us + F.col("gap_us") > 0)
        .select("tag", "shift_id", "shift_name", *availability_columns(), coverage)
    )


def aggregate_observed_periods(spans: DataFrame, width_us: int) -> DataFrame:
    """Aggregate ``running_us``, ``observed_us`` and availability ``percent`` per tag and period with observed time.

    A tag has at most one row per period, so windows over the result can safely be partitioned by tag alone.
    """
    return (
        cut(spans.filter(F.col("state") != GAP), width_us)
        .groupBy("tag", "period_us")
        .agg(
            sum_if(F.col("state") == RUNNING, interval_length_us()).alias("running_us"),
            F.sum(interval_length_us()).alias("observed_us"),
        )
        .withColumn("percent", _percent("running_us", "observed_us"))
    )


def aggregate_observed_days(spans: DataFrame) -> DataFrame:
    """Apply ``aggregate_observed_periods`` per UTC day, adding ``date`` and ``day`` (days since the Unix epoch)."""
    daily_totals = aggregate_observed_periods(spans, DAY).withColumn(
        "date", calendar_date(F.timestamp_micros("period_us"))
    )
    return daily_totals.withColumn("day", F.unix_date("date")).drop("period_us")


def compute_rolling_availability(spans: DataFrame, hours: int = 24) -> DataFrame:
    """Compute availability for each observed hour and for the trailing ``hours`` clock hours ending with it."""
    trailing_window = (
        Window.partitionBy("tag")
        .orderBy("period_us")
        .rangeBetween(-(hours - 1) * HOUR, 0)
    )
    trailing_sums = {
        f"trailing_{name}": F.sum(name).over(trailing_window)
        for name in ("running_us", "observed_us")
    }
    return (
        aggregate_observed_periods(spans, HOUR)
        .withColumns(trailing_sums)
        .select(
            "tag",
            F.timestamp_micros("period_us").alias("hour"),
            micros_to_seconds("observed_us").alias("observed_seconds"),
            F.col("percent").alias("availability_percent"),
            micros_to_seconds("trailing_observed_us").alias(
                "trailing_observed_seconds"
            ),
            _percent("trailing_running_us", "trailing_observed_us").alias(
                "trailing_percent"
            ),
        )
    )


def compute_availability_trend(spans: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the least-squares slope of daily availability in percentage points per day, skipping unobserved days."""
    slope = F.regr_slope("percent", "day")
    return (
        aggregate_observed_days(spans)
        .groupBy("tag")
        .agg(
            F.count("*").alias("observed_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg("percent").alias("mean_percent"),
            F.when(F.abs(slope) < _SLOPE_EPSILON, 0.0)
            .otherwise(slope)
            .alias("slope_per_day"),
        )
        .filter(F.col("observed_days") >= min_days)
    )


def detect_availability_drops(
    spans: DataFrame, drop_points: float = 15, baseline_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Find observed days whose availability is at least ``drop_points`` percentage points below the baseline.

    The baseline sums durations over the preceding ``baseline_days`` dates, at least ``min_days`` of which must
    have been observed.
    """
    baseline_window = (
        Window.partitionBy("tag").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    daily_totals = aggregate_observed_days(spans).withColumns(
        {
            "usual_running_us": F.sum("running_us").over(baseline_window),
            "usual_observed_us": F.sum("observed_us").over(baseline_window),
            "usual_days": F.count("*").over(baseline_window),
        }
    )
    # Cross-multiply as decimals: with doubles, rounding could misclassify a drop exactly at the threshold.
    running, observed, baseline_running, baseline_observed = (
        F.col(name).cast("decimal(15,0)")
        for name in (
            "running_us",
            "observed_us",
            "usual_running_us",
            "usual_observed_us",
        )
    )
    scaled_drop = (baseline_running * observed - running * baseline_observed) * 100
    is_drop = scaled_drop >= observed * baseline_observed * F.lit(
        Decimal(str(drop_points))
    )
    baseline_percent = _percent("usual_running_us", "usual_observed_us")
    return daily_totals.filter((F.col("usual_days") >= min_days) & is_drop).select(
        "tag",
        "date",
        F.col("percent").alias("availability_percent"),
        baseline_percent.alias("baseline_percent"),
        (baseline_percent - F.col("percent")).alias("drop_points"),
    )


def _percent(numerator_col: str, denominator_col: str) -> Column:
    return F.col(numerator_col) / F.col(denominator_col) * 100
