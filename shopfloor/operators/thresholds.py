"""Availability with time-varying per-machine thresholds, threshold sweeps and hysteresis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import SECOND
from shopfloor.functions.rules import availability_columns, sum_state_durations, sum_if
from shopfloor.model import DEFAULT_THRESHOLDS, GAP, RUNNING, STOPPED, Thresholds
from shopfloor.operators.availability import (
    build_gold_rows,
    merge_summaries,
    aggregate_slices,
)
from shopfloor.operators.cumulative import with_running_aggregates, get_event_slice
from shopfloor.operators.episodes import merge_adjacent_intervals
from shopfloor.operators.timeline import Timeline, interval_length_us, slice_window

_OPEN_END_US = 2**63 - 1


def build_threshold_history(
    changes: DataFrame, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Convert the threshold change log to versioned, contiguous validity periods per machine (SCD Type 2).

    Changes are ordered by ``effective_from``, regardless of when they were entered. No-op changes are dropped.
    """
    setting_intervals = Timeline(_settings(changes, defaults)).steps()
    labeled_intervals = setting_intervals.withColumns(
        {
            "label": F.struct("running_above_value", "gap_seconds"),
            "end_us": F.coalesce("end_us", F.lit(_OPEN_END_US)),
        }
    )
    periods = merge_adjacent_intervals(labeled_intervals).select(
        "tag", "start_us", "end_us", "label"
    )
    is_current = F.col("end_us") == _OPEN_END_US
    return with_running_aggregates(
        periods,
        ["tag"],
        "start_us",
        get_event_slice("start_us"),
        sums={"version": F.lit(1)},
    ).select(
        "tag",
        F.col("version").cast("int"),
        F.timestamp_micros("start_us").alias("valid_from"),
        F.when(~is_current, F.timestamp_micros("end_us")).alias("valid_to"),
        F.col("label.running_above_value").cast("double").alias("running_above_value"),
        F.col("label.gap_seconds").cast("double").alias("gap_seconds"),
        is_current.alias("is_current"),
    )


def compute_availability_with_machine_thresholds(
    readings: DataFrame, changes: DataFrame, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute availability using the thresholds in effect for each machine at the time of each reading.

    Changes are unioned with the readings so that they share a single shuffle, then forward-filled in time order.
    """
    timeline = Timeline(readings.select("tag", "time", "value"))
    settings = timeline.with_slice(_settings(changes, defaults), F.unix_micros("time"))
    events = timeline.sliced().unionByName(settings, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        events,
        ["tag"],
        "time",
        F.col("slice"),
        latest={
            "running_above": F.col("running_above_value").cast("double"),
            "gap_limit_us": (F.col("gap_seconds") * SECOND).cast("long"),
        },
    )
    classified_readings = (
        forward_filled.filter(F.col("copies").isNotNull())
        .fillna(
            {
                "running_above": defaults.running_above_value,
                "gap_limit_us": defaults.gap_us,
            }
        )
        .withColumn(
            "running", F.coalesce(F.col("value") > F.col("running_above"), F.lit(False))
        )
    )
    return build_gold_rows(merge_summaries(aggregate_slices(classified_readings)))


def sweep_thresholds(
    readings: DataFrame,
    running_above: Sequence[float] = (30, 35, 40, 45, 50),
    gap_limits: Sequence[float] = (15, 30, 60, 300),
) -> DataFrame:
    """Compute each machine's availability for every pair of candidate thresholds.

    Readings that classify identically under all candidates are pre-aggregated, so the grid expands only a few
    rows per machine instead of every reading.
    """
    max_threshold_exceeded = F.coalesce(
        *[F.when(F.col("value") > v, v) for v in sorted(running_above, reverse=True)]
    )
    min_gap_limit_met = F.coalesce(
        *[
            F.when(interval_length_us() <= round(g * SECOND), g)
            for g in sorted(gap_limits)
        ]
    )
    bucket_totals = (
        Timeline(readings.select("tag", "time", "value"))
        .steps()
        .filter(F.col("end_us").isNotNull() | (F.col("copies") > 1))
        .groupBy(
            "tag",
            max_threshold_exceeded.alias("highest_passed"),
            min_gap_limit_met.alias("lowest_met"),
        )
        .agg(F.coalesce(F.sum(interval_length_us()), F.lit(0)).alias("total_us"))
    )
    is_observed = F.col("lowest_met") <= F.col("gap_limit")
    is_running = F.col("highest_passed") >= F.col("running_above")
    return (
        bucket_totals.withColumn("running_above", F.explode(F.lit(list(running_above))))
        .withColumn("gap_limit", F.explode(F.lit(list(gap_limits))))
        .withColumn(
            "state",
            F.when(is_observed & is_running, RUNNING)
            .when(is_observed, STOPPED)
            .otherwise(GAP),
        )
        .groupBy("tag", "running_above", "gap_limit")
        .agg(*sum_state_durations(F.col("total_us")))
        .select("tag", "running_above", "gap_limit", *availability_columns())
    )


def compute_hysteresis_availability(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    margin: float = 2.0,
) -> DataFrame:
    """Compute availability and count state changes, with a deadband of ``margin`` on each side of the threshold.

    A value within the deadband keeps the previous state, unless it is the machine's first reading or follows a
    gap; then the plain threshold applies. Each slice is aggregated independently, with a separate total for time
    that depends on the inherited state. A second pass over each machine's slices assigns that time to a state.
    """
    tag_window = Window.partitionBy("tag").orderBy("slice")
    is_contiguous = F.col("adjoins")
    entry_state = F.col("entering")
    inherited_us = F.col("inherited_us")
    reset_state = F.when(~is_contiguous, F.col("first_plain"))
    preceding_slices = tag_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_state = F.last(
        F.coalesce("last_running", reset_state), ignorenulls=True
    ).over(preceding_slices)
    changes_at_boundary = is_contiguous & (F.col("first_decided") != entry_state)
    changes_within_slice = F.col("after_inherited") != entry_state
    return (
        _summarize_hysteresis_slices(readings, thresholds, margin)
        .withColumn("adjoins", F.lag("last_observed", default=False).over(tag_window))
        .withColumn("entering", F.coalesce(reset_state, previous_state))
        .groupBy("tag")
        .agg(
            F.sum("points").alias("points"),
            (F.sum("running_us") + sum_if(entry_state, inherited_us)).alias(
                "running_us"
            ),
            (F.sum("stopped_us") + sum_if(~entry_state, inherited_us)).alias(
                "stopped_us"
            ),
            F.sum("gap_us").alias("gap_us"),
            (
                F.sum("changes")
                + F.count_if(changes_at_boundary | changes_within_slice)
            ).alias("state_changes"),
        )
        .filter(F.col("points") > 1)
        .select("tag", *availability_columns(), "state_changes")
    )


def _summarize_hysteresis_slices(
    readings: DataFrame, thresholds: Thresholds, margin: float
) -> DataFrame:
    """Summarize each slice. States are true for running, and null until a point in the slice determines the state."""
    value = F.col("value")
    threshold = thresholds.running_above_value
    window = slice_window("time", "value")
    is_observed = F.col("observed")
    is_running = F.col("running")
    determined_state = (
        F.when(value > threshold + margin, True)
        .when(value <= threshold - margin, False)
        .when(~F.lag("observed").over(window), value > threshold)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = (
        Timeline(readings.select("tag", "time", "value"))
        .points()
        .withColumn("observed", interval_length_us() <= thresholds.gap_us)
        .withColumns(
            {"decided": determined_state, "adjoins": F.lag("observed").over(window)}
        )
        .withColumn(
            "running", F.last("decided", ignorenulls=True).over(cumulative_window)
        )
        .withColumn("was_running", F.lag("running").over(window))
    )
    return points.groupBy("slice", "tag").agg(
        F.count("*").alias("points"),
        sum_if(is_observed & is_running, interval_length_us()).alias("running_us"),
        sum_if(is_observed & ~is_running, interval_length_us()).alias("stopped_us"),
        sum_if(is_observed & is_running.isNull(), interval_length_us()).alias(
            "inherited_us"
        ),
        sum_if(~is_observed, interval_length_us()).alias("gap_us"),
        F.count_if(F.col("adjoins") & (F.col("was_running") != is_running)).alias(
            "changes"
        ),
        F.max(
            F.when(F.col("adjoins") & F.col("was_running").isNull(), is_running)
        ).alias("after_inherited"),
        F.min_by("decided", "time").alias("first_decided"),
        F.min_by(value > threshold, "time").alias("first_plain"),
        F.max_by("running", "time").alias("last_running"),
        F.max_by("observed", "time").alias("last_observed"),
    )


def _settings(changes: DataFrame, defaults: Thresholds) -> DataFrame:
    """Return the latest change for each tag and effective ``time``, replacing null thresholds with the defaults."""
    latest_values = [
        F.coalesce(
            F.max_by(name, "change_id"),
            F.lit(getattr(defaults, name)).cast("decimal(18,6)"),
        ).alias(name)
        for name in ("running_above_value", "gap_seconds")
    ]
    return changes.groupBy("tag", F.col("effective_from").alias("time")).agg(
        *latest_values
    )
