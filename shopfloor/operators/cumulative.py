"""Running aggregates, as-of joins and row numbering that stay parallel on heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopfloor.functions.clock import MINUTE, SECOND, floor_to_multiple
from shopfloor.operators.registry import look_up
from shopfloor.operators.timeline import slice_rows
from shopfloor.workspace import checkpoint, materialize_with_metric

EVENT_SLICE_US = 10 * MINUTE
# Each width evenly divides the previous one. The narrowest holds at most 100,000 distinct timestamps.
_NARROWER_SLICES_US = (10 * SECOND, SECOND // 10)


def get_event_slice(at_us: Column | str) -> Column:
    """Return the time slice for events that are sparser than readings, such as state changes or order boundaries."""
    return floor_to_multiple(at_us, EVENT_SLICE_US)


def with_event_slice(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a ``slice`` column to events that may be as dense as readings, such as the spans of a flapping signal.

    Slices in which a key exceeds the row limit are split into narrower ones, repeatedly if needed. Each pass
    counts ``events``, so the input should be cheap to read.
    """
    partition_cols = ["slice", *keys]
    sliced = events.withColumn("slice", get_event_slice(time_col))
    for width_us in _NARROWER_SLICES_US:
        over_limit = (
            sliced.groupBy(partition_cols)
            .count()
            .filter(F.col("count") > slice_rows(events.sparkSession))
        )
        skewed_slices, skewed_count = materialize_with_metric(
            over_limit.select(partition_cols), F.count("*")
        )
        if not skewed_count:
            break
        sliced = look_up(
            sliced,
            skewed_slices.withColumn("_width", F.lit(width_us)),
            partition_cols,
            "left",
        )
        sliced = sliced.withColumn(
            "slice", F.coalesce(floor_to_multiple(time_col, F.col("_width")), "slice")
        ).drop("_width")
    return sliced


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_by: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per key, over all rows up to and including the current ``order_col`` value.

    ``sums`` and ``maxima`` map output column names to input expressions. ``latest`` forward-fills the last
    non-null input, and expects at most one per key and ``order_col`` value.

    ``order_col`` must not be null, and ``slice_by`` must be non-decreasing in it. Slices are processed
    independently, each seeded with one row that aggregates all earlier slices, so a task sees at most one slice
    of a key, or one row per slice. The result includes a ``slice`` column and is partitioned by it and the keys.
    """
    sums, maxima, latest = sums or {}, maxima or {}, latest or {}

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return (
            {name: F.sum(name).over(window) for name in sums}
            | {name: F.max(name).over(window) for name in maxima}
            | {name: F.last(name, ignorenulls=True).over(window) for name in latest}
        )

    inputs = df.withColumns({"slice": slice_by, **sums, **maxima, **latest})
    slice_aggregates = inputs.groupBy("slice", *keys).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(
                name
            )
            for name in latest
        ],
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed rows have a null order value, so they sort first and can be filtered out afterwards.
    seed_rows = slice_aggregates.withColumns(aggregate_over(prior_slices_window))
    return (
        inputs.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(Window.partitionBy("slice", *keys).orderBy(order_col))
        )
        .filter(F.col(order_col).isNotNull())
    )


def as_of_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each left row to the latest right row with the same tag at or before its timestamp.

    The match is returned as the struct column ``fact``, which is null if there is none. Both sides must have
    ``tag`` and ``at_us``, and may both supply a precomputed ``slice``. Timestamp ties resolve to the greatest
    right row by the remaining columns. The cost is linear: rows are merged in time order, without a range join.
    """
    key_cols = [name for name in ("tag", "at_us", "slice") if name in right.columns]
    value_cols = [name for name in right.columns if name not in key_cols]
    left_keys = left.select(key_cols).dropna().distinct()
    right_records = right.select(
        *key_cols, F.struct("at_us", *value_cols).alias("own_fact")
    )
    merged = with_running_aggregates(
        right_records.unionByName(left_keys, allowMissingColumns=True),
        ["tag"],
        "at_us",
        F.col("slice") if "slice" in key_cols else get_event_slice("at_us"),
        maxima={"fact": F.col("own_fact")},
    )
    matches = merged.filter(F.col("own_fact").isNull()).select("tag", "at_us", "fact")
    return left.join(matches, ["tag", "at_us"], "left")


def repeat_rows(
    df: DataFrame, repeat_count: Column, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row ``repeat_count`` times (at least once), adding a zero-based ``repetition`` index.

    Large counts are split into chunks and distributed across tasks.
    """
    chunks = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), repeat_count - 1, F.lit(chunk_size)))
    )
    # Chunks are tiny until exploded, so without an explicit partition count Spark would coalesce them into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indices = F.sequence(
        "_done", F.least(repeat_count, F.col("_done") + chunk_size) - 1
    )
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("repetition", F.explode(indices))
        .drop("_done")
    )


def with_global_row_number(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort ascending by ``order_cols`` and add a one-based row number, ``position``, as the first column.

    Range partitions are sorted and numbered in parallel, then offset by the row count of the preceding
    partitions. The input partition ID salts the range key, so that large groups of ties are split too.
    """
    numbered = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_cols, "_origin")
        .sortWithinPartitions(*order_cols)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    partition_stats = numbered.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    offset = F.sum("rows").over(Window.orderBy("_range")) - F.col("last_id")
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    partition_offsets = F.broadcast(
        partition_stats.select("_range", offset.alias("_shift"))
    )
    position = F.col("_id") + F.col("_shift")
    return numbered.join(partition_offsets, "_range").select(
        position.alias("position"), *df.columns
    )
