"""Compute the gold layer: time-weighted availability per machine.

A reading lasts until the next reading of the same tag. Silver's ``is_gap`` flags the reading after a gap, but the
gap's duration belongs to the reading before it, so these operators detect gaps independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import SECOND, elapsed_seconds
from shopfloor.functions.rules import availability_columns, is_gap
from shopfloor.model import DEFAULT_THRESHOLDS, GAP, RUNNING, STATES, STOPPED
from shopfloor.operators.timeline import WIDE_SLICE_US, Timeline

# A summary is a partial aggregate of one tag over a time range, with the boundary state needed to merge it with others.
SUMMARY_SCHEMA = (
    "tag STRING, readings BIGINT, first_us BIGINT, last_us BIGINT, running BOOLEAN, gap_limit_us BIGINT, "
    "running_us BIGINT, stopped_us BIGINT, gap_us BIGINT"
)


def with_duration(readings: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, the time until the tag's next reading (null for its last reading)."""
    duration = elapsed_seconds("time", F.timestamp_micros("_next_us"))
    return (
        Timeline(readings)
        .with_next("_next_us")
        .withColumn("duration_seconds", duration)
        .drop("_next_us")
    )


def closed_intervals(readings: DataFrame) -> DataFrame:
    """Return readings with their durations, excluding each tag's last reading, whose duration is not yet known."""
    return with_duration(readings).filter(F.col("duration_seconds").isNotNull())


def split_durations_by_state(
    silver: DataFrame, gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds
) -> DataFrame:
    """Break availability down by reading, assigning each full duration to running, stopped or gap seconds."""
    duration = F.col("duration_seconds")
    interval_state = F.when(is_gap(duration, gap_seconds), GAP).otherwise(
        F.col("status")
    )
    return closed_intervals(silver).withColumns(
        {
            f"{state}_seconds": F.when(interval_state == state, duration).otherwise(0.0)
            for state in STATES
        }
    )


def availability(
    silver: DataFrame, gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds
) -> DataFrame:
    """Compute availability and running, stopped and gap seconds for each tag with at least two readings.

    The ``status`` column is used as is, so changing the value threshold requires rebuilding silver.
    """
    return build_gold_rows(summarize_by_machine(silver, gap_seconds))


def compute_state_totals(
    silver: DataFrame, gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds
) -> DataFrame:
    """Compute running, stopped and gap seconds for each tag with at least two readings."""
    return availability(silver, gap_seconds).drop("availability_percent")


def build_gold_rows(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    """The availability of each tag from its one tally. A single reading spans no time and gives no row."""
    return summaries.filter(F.col("readings") > 1).select(
        "tag", *availability_columns(), *extra_columns
    )


def summarize_by_machine(
    silver: DataFrame,
    gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds,
    of_last: Sequence[str] = (),
) -> DataFrame:
    """Return one summary per tag over its full history, taking the ``of_last`` columns from its last reading."""
    return merge_summaries(
        summarize_by_slice(silver, gap_seconds, of_last=of_last), of_last=of_last
    )


def summarize_by_day(
    silver: DataFrame, gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds
) -> DataFrame:
    """Return one summary per tag and ``date``."""
    return merge_summaries(summarize_by_slice(silver, gap_seconds, "date"), "date")


def summarize_by_slice(
    silver: DataFrame,
    gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds,
    *group_cols: str,
    of_last: Sequence[str] = (),
) -> DataFrame:
    """Return one summary per tag, time slice and ``group_cols``.

    ``value`` only breaks ties between readings with the same timestamp; without it, running readings sort last. The
    two orderings are equivalent when all statuses come from a single threshold, so callers can then omit ``value``
    and shuffle only arrays of timestamps.
    """
    is_running = F.when(F.col("status") == RUNNING, True).when(
        F.col("status") == STOPPED, False
    )
    order_cols = [name for name in ("time", "value") if name in silver.columns]
    columns = dict.fromkeys(["tag", *order_cols, *group_cols, *of_last])
    readings = silver.select(*columns, is_running.alias("running"))
    # For heavily skewed slices, Timeline uses the value to pick the last reading at each timestamp.
    timeline = Timeline(
        readings
        if "value" in columns
        else readings.withColumn("value", F.col("running"))
    )
    as_lists = not ("value" in columns or of_last or timeline.is_flooded)
    sliced = timeline.sliced() if as_lists else timeline.spread()
    with_gap_limit = sliced.withColumn(
        "gap_limit_us", F.lit(round(gap_seconds * SECOND)).cast("long")
    )
    return aggregate_slices(
        with_gap_limit, *group_cols, of_last=of_last, as_lists=as_lists
    )


def aggregate_slices(
    sliced: DataFrame,
    *group_cols: str,
    of_last: Sequence[str] = (),
    as_lists: bool = False,
) -> DataFrame:
    """Summarize the output of ``Timeline.sliced``, classifying each row by its own ``running`` and ``gap_limit_us``.

    ``as_lists`` shuffles each slice as a single row. This requires that no slice is heavily skewed (see
    ``Timeline.is_flooded``) and that rows within a slice differ only in ``time`` and ``running``.
    """
    keys = ["slice", "tag", *group_cols]
    with_next_time = (
        _with_next_time_by_arrays(sliced, keys)
        if as_lists
        else _with_next_time_by_window(sliced, keys)
    )
    time_us = F.unix_micros("time")
    duration_us = F.col("lasts_us")
    return (
        with_next_time.withColumn("lasts_us", F.col("next_us") - time_us)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("readings"),
            F.min(time_us).alias("first_us"),
            F.max(time_us).alias("last_us"),
            *_last_reading_aggregates(duration_us.isNull(), of_last),
            *[
                F.sum(duration).alias(name)
                for name, duration in _durations_by_state(duration_us).items()
            ],
        )
        .drop("slice")
    )


def merge_summaries(
    summaries: DataFrame, *group_cols: str, of_last: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries of non-overlapping time ranges into one per tag and ``group_cols``.

    The time between consecutive ranges is attributed to the last reading of the earlier range.
    """
    window = Window.partitionBy("tag", *group_cols).orderBy("first_us")
    between_us = F.col("between_us")
    return (
        summaries.withColumn(
            "between_us", F.lead("first_us").over(window) - F.col("last_us")
        )
        .groupBy("tag", *group_cols)
        .agg(
            F.sum("readings").alias("readings"),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            *_last_reading_aggregates(between_us.isNull(), of_last),
            *[
                F.sum(F.col(name) + duration).alias(name)
                for name, duration in _durations_by_state(between_us).items()
            ],
        )
    )


def _with_next_time_by_window(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``next_us``, the time of the next row with the same ``keys`` (null for the last row)."""
    order_cols = [
        name for name in ("time", "value", "unit", "running") if name in sliced.columns
    ]
    return sliced.withColumn(
        "next_us",
        F.unix_micros(
            F.lead("time").over(Window.partitionBy(*keys).orderBy(*order_cols))
        ),
    )


def _with_next_time_by_arrays(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``_with_next_time_by_window``, but shuffle each slice as one time array per status and sort it locally."""
    # Offsets from the middle of the hour fit in a 4-byte int. A null time has a null slice, so it stays null.
    origin_us = F.col("slice") + WIDE_SLICE_US // 2
    offset = F.coalesce(F.unix_micros("time") - origin_us, F.lit(0)).cast("int")

    def collect_points(running: bool | None) -> Column:
        offsets = F.collect_list(F.when(F.col("running").eqNullSafe(running), offset))
        return F.transform(
            offsets, lambda x: F.struct(x.alias("at"), F.lit(running).alias("running"))
        )

    slice_arrays = sliced.groupBy(*keys).agg(
        F.max("gap_limit_us").alias("gap_limit_us"),
        F.sort_array(
            F.concat(collect_points(None), collect_points(False), collect_points(True))
        ).alias("points"),
    )
    intervals = F.arrays_zip(
        "points.at", F.slice("points.at", 2, F.size("points")), "points.running"
    )
    return slice_arrays.select(
        *keys, "gap_limit_us", F.inline(intervals).alias("at", "next_at", "running")
    ).withColumns(
        {
            "time": F.timestamp_micros(origin_us + F.col("at")),
            "next_us": origin_us + F.col("next_at"),
            "copies": F.lit(1),
        }
    )


def _durations_by_state(duration_us: Column) -> dict[str, Column]:
    within_gap_limit = duration_us <= F.col("gap_limit_us")
    return {
        "running_us": F.when(
            within_gap_limit & F.col("running"), duration_us
        ).otherwise(0),
        "stopped_us": F.when(
            within_gap_limit & ~F.col("running"), duration_us
        ).otherwise(0),
        "gap_us": F.when(~within_gap_limit, duration_us).otherwise(0),
    }


def _last_reading_aggregates(is_last: Column, of_last: Sequence[str]) -> list[Column]:
    """Return aggregates for the last reading's ``of_last`` columns and the state that classifies the next interval."""
    return [
        F.max(F.when(is_last, F.col(name))).alias(name)
        for name in ("running", "gap_limit_us", *of_last)
    ]
