"""Derive time intervals from machine readings: spans, episodes, gaps and stuck sensor values.

The interval between two consecutive distinct timestamps of a tag is a gap if it exceeds the gap threshold, and
otherwise takes the status of the highest value at its start. A span is any contiguous period in one state, with
the columns ``tag``, ``start_us``, ``end_us`` and ``state``. An episode is a maximal span.
There are far fewer spans than readings, so they are worth persisting if many reports use them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros, micros_to_seconds
from shopfloor.functions.rules import classify_span_state, status_of
from shopfloor.model import DEFAULT_THRESHOLDS, GAP, RUNNING, STOPPED, Thresholds
from shopfloor.operators.cumulative import with_running_aggregates
from shopfloor.operators.timeline import Timeline, interval_length_us, slice_window
from shopfloor.workspace import materialize


def build_state_spans(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build non-overlapping spans that cover each tag's history. One episode may consist of several spans."""
    status = status_of(F.col("value"), thresholds.running_above_value)
    # Reduce each value to a running flag: only the threshold comparison matters, and it preserves tie-breaking.
    steps = Timeline(
        readings.select("tag", "time", (status == RUNNING).alias("value"))
    ).steps(
        previous_time=F.lag("time"),
        previous_value=F.lag("value"),
        next_value=F.lead("value"),
    )
    is_gap = interval_length_us() > thresholds.gap_us
    no_gap_before = (
        F.col("start_us") - F.unix_micros("previous_time") <= thresholds.gap_us
    )
    is_unchanged = no_gap_before & (F.col("previous_value") == F.col("value")) & ~is_gap
    # Also keep the last reading of each slice (null next value), because it carries the slice's end time.
    transitions = steps.filter(
        ~is_unchanged.eqNullSafe(True) | F.col("next_value").isNull()
    )
    span_end_us = F.coalesce(
        F.lead("start_us").over(slice_window("time", "value")), "end_us"
    )
    state = F.when(is_gap, GAP).when(F.col("value"), RUNNING).otherwise(STOPPED)
    spans = transitions.select(
        "tag", "slice", "start_us", span_end_us.alias("end_us"), state.alias("state")
    )
    return spans.filter(interval_length_us() > 0)


def build_episodes(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build all episodes, including gaps, with ``state_before`` and ``state_after`` (null at a history's ends)."""
    runs = merge_adjacent_intervals(
        build_state_spans(readings, thresholds).withColumnRenamed("state", "label")
    )
    column_mapping = {
        "label": "state",
        "label_before": "state_before",
        "label_after": "state_after",
    }
    return runs.withColumnsRenamed(column_mapping).drop("pieces")


def build_state_episodes(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each running or stopped episode with its start, end, duration and the state that followed it."""
    return (
        build_episodes(readings, thresholds)
        .filter(F.col("state") != GAP)
        .select(
            "tag",
            F.timestamp_micros("start_us").alias("started_at"),
            F.timestamp_micros("end_us").alias("ended_at"),
            "state",
            micros_to_seconds(interval_length_us()).alias("seconds"),
            F.col("state_after").alias("ended_by"),
        )
    )


def find_gaps(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the ``tag``, ``start_us`` and ``end_us`` of every gap. Adjacent gaps are not merged."""
    spans = Timeline(readings.select("tag", "time")).spans()
    return spans.filter(interval_length_us() > thresholds.gap_us).select(
        "tag", "start_us", "end_us"
    )


def build_gap_episodes(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each gap in data collection with the machine's status before and after it."""
    points = Timeline(readings.select("tag", "time", "value")).points_with_next_value()
    return points.filter(interval_length_us() > thresholds.gap_us).select(
        "tag",
        F.timestamp_micros("start_us").alias("gap_start"),
        F.timestamp_micros("end_us").alias("gap_end"),
        micros_to_seconds(interval_length_us()).alias("gap_seconds"),
        status_of(F.col("value"), thresholds.running_above_value).alias(
            "status_before"
        ),
        status_of(F.col("next_value"), thresholds.running_above_value).alias(
            "status_after"
        ),
    )


def find_stuck_sensors(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_points: int = 10,
) -> DataFrame:
    """Find runs of at least ``min_points`` distinct timestamps with a constant value and no gap."""
    points = Timeline(readings.select("tag", "time", "value")).points()
    if min_points > 1:
        # Most points differ from both neighbors, so filter them out before the more expensive merge.
        previous_value, next_value = (
            offset_fn("value").over(slice_window("time", "value"))
            for offset_fn in (F.lag, F.lead)
        )
        is_isolated = (previous_value != F.col("value")) & (
            next_value != F.col("value")
        )
        points = points.withColumn("alone", is_isolated).filter("alone IS NOT TRUE")
    # Give a point before a gap zero length, so that runs are never merged across the gap.
    effective_end_us = F.when(
        interval_length_us() <= thresholds.gap_us, F.col("end_us")
    ).otherwise(F.col("start_us"))
    runs = merge_adjacent_intervals(
        points.withColumns({"end_us": effective_end_us, "label": F.col("value")}),
        min_points,
    )
    return runs.select(
        "tag",
        F.timestamp_micros("start_us").alias("started_at"),
        F.timestamp_micros("last_start_us").alias("ended_at"),
        F.col("pieces").alias("points"),
        F.col("label").cast("double").alias("value"),
        status_of(F.col("label"), thresholds.running_above_value).alias("status"),
    )


def find_long_stoppages(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_duration: timedelta = timedelta(minutes=2),
) -> DataFrame:
    """Return one row per stoppage of at least ``min_duration``, with its start and the confirming reading's time."""
    is_stopped = F.col("state") == STOPPED
    next_state = F.lead("state", default=STOPPED).over(slice_window("time", "value"))
    spans = (
        Timeline(readings.select("tag", "time", "value"))
        .spans()
        .withColumn(
            "state",
            classify_span_state(F.col("value"), interval_length_us(), thresholds),
        )
        .withColumn("next_state", next_state)
    )
    relevant_spans = spans.filter(is_stopped | (F.col("next_state") == STOPPED))
    # A stoppage starts at the end of the last non-stopped span, or at the start of the history if there is none.
    annotated_spans = with_running_aggregates(
        materialize(
            relevant_spans.select("tag", "slice", "start_us", "end_us", "state")
        ),
        ["tag"],
        "start_us",
        F.col("slice"),
        maxima={
            "other_until_us": F.when(~is_stopped, F.col("end_us")),
            "negated_first_us": -F.col("start_us"),
        },
    )
    stopped_since_us = F.coalesce("other_until_us", -F.col("negated_first_us"))
    alert_due_us = stopped_since_us + to_micros(min_duration)
    return annotated_spans.filter(
        is_stopped
        & (F.col("start_us") < alert_due_us)
        & (alert_due_us <= F.col("end_us"))
    ).select(
        "tag",
        F.timestamp_micros(stopped_since_us).alias("stopped_since"),
        F.timestamp_micros("end_us").alias("alert_time"),
    )


def merge_adjacent_intervals(intervals: DataFrame, min_intervals: int = 1) -> DataFrame:
    """Merge each tag's adjacent intervals with the same ``label`` into runs of at least ``min_intervals``.

    Input rows have ``tag``, ``slice``, ``start_us``, ``end_us`` and ``label``. The output drops ``slice`` and adds
    ``last_start_us``, the interval count ``pieces``, and the neighboring runs' ``label_before`` and ``label_after``.
    Runs are first built within each slice. Only a slice's first and last run can cross its boundaries, so only
    those share one window partition per tag (null ``lane``); the others use their slice as the ``lane``.
    """
    per_slice_window = slice_window("start_us")
    partial_runs = (
        _assign_run_ids(intervals, "slice")
        .groupBy("slice", "tag", "run", "label")
        .agg(
            F.min("start_us").alias("start_us"),
            F.max("start_us").alias("last_start_us"),
            F.max("end_us").alias("end_us"),
            F.count("*").alias("pieces"),
        )
        .withColumns(
            {
                "label_before": F.lag("label").over(per_slice_window),
                "label_after": F.lead("label").over(per_slice_window),
                "lane": F.when(
                    (F.col("run") > 1)
                    & F.lead("run").over(per_slice_window).isNotNull(),
                    F.col("slice"),
                ),
            }
        )
        .filter(F.col("lane").isNull() | (F.col("pieces") >= min_intervals))
    )
    per_lane_window = Window.partitionBy("lane", "tag").orderBy("start_us")
    neighbor_labels = {
        "label_before": F.coalesce(
            "label_before", F.lag("label").over(per_lane_window)
        ),
        "label_after": F.coalesce("label_after", F.lead("label").over(per_lane_window)),
    }
    return (
        _assign_run_ids(partial_runs.withColumns(neighbor_labels), "lane")
        .groupBy("lane", "tag", "run", "label")
        .agg(
            F.min("start_us").alias("start_us"),
            F.max("last_start_us").alias("last_start_us"),
            F.max("end_us").alias("end_us"),
            F.sum("pieces").alias("pieces"),
            F.min_by("label_before", "start_us").alias("label_before"),
            F.max_by("label_after", "start_us").alias("label_after"),
        )
        .filter(F.col("pieces") >= min_intervals)
        .drop("lane", "run")
    )


def _assign_run_ids(intervals: DataFrame, partition_col: str) -> DataFrame:
    window = Window.partitionBy(partition_col, "tag").orderBy("start_us")
    has_same_label = F.lag("label").over(window) == F.col("label")
    is_adjacent = F.lag("end_us").over(window) == F.col("start_us")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_intervals = intervals.withColumn(
        "run", F.when(has_same_label & is_adjacent, 0).otherwise(1)
    )
    return flagged_intervals.withColumn("run", F.sum("run").over(cumulative_window))
