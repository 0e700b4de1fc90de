"""Pair each reading with the previous or next one in time, without sorting a machine's full history in one task.

A window partitioned by ``tag`` would sort the busiest machine's entire history on one core. Instead, each history
is split into time slices that are sorted independently. A slice needs only one value from outside: the timestamp of
the nearest reading across its boundary. That comes from a summary with one row per slice and is unioned into the
slice as a boundary row, so the readings themselves are shuffled only once.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shopfloor.functions.clock import DAY, HOUR, SECOND, floor_to_multiple
from shopfloor.operators.registry import look_up
from shopfloor.session import get_max_task_rows
from shopfloor.workspace import materialize, materialize_with_metric

WIDE_SLICE_US = HOUR
NARROW_SLICE_US = 10 * SECOND

# Row limit per slice. A wide slice over the limit is skewed (``_crowded``); a narrow one is hot (``_flooded``).
MAX_SLICE_ROWS_KEY = "spark.shopfloor.maxSliceRows"
DEFAULT_MAX_SLICE_ROWS = 100_000

_SLICE_KEY = ("slice", "tag")


class Timeline:
    """Each tag's readings in ascending (time, value, unit) order, partitioned into time slices.

    ``readings`` must have non-null ``tag`` and ``time``; other columns are passed through and never compared. It is
    scanned more than once, so it should be persisted data rather than a table that is still being written.

    The constructor materializes an exact summary per tag and hour. All skewed hours, however many, are split into
    narrow slices and summarized again. In a hot slice (a narrow slice still over the row limit), only one reading per
    timestamp is sorted, which bounds the slice size no matter how many rows share a tag or timestamp. Skew handling
    affects only the query plan, never the result.

    With ``by_time``, each task receives slices from one or a few days instead of a random subset, so the output can
    be written partitioned by date without another shuffle.
    """

    def __init__(self, readings: DataFrame, by_time: bool = False):
        self.readings = readings
        self._by_time = by_time
        self._slice_rows = slice_rows(readings.sparkSession)
        self._order = [
            "time",
            *(name for name in ("value", "unit") if name in readings.columns),
        ]
        self._flooded = self._flood = None
        wide_df = readings.select(
            "tag",
            "time",
            floor_to_multiple(F.unix_micros("time"), WIDE_SLICE_US).alias("slice"),
        )
        self._summary, self._total_rows, self._crowded = self._summarize(wide_df)
        if self._crowded is not None:
            self._cut_crowded(look_up(wide_df, self._crowded, _SLICE_KEY, "left_semi"))

    @property
    def is_flooded(self) -> bool:
        """Whether any narrow slice still exceeds the row limit."""
        return self._flooded is not None

    def with_slice(self, df: DataFrame, time_us: Column) -> DataFrame:
        """Add a ``slice`` column with the start of the slice that contains ``time_us`` for the row's ``tag``."""
        df = df.withColumn("slice", floor_to_multiple(time_us, WIDE_SLICE_US))
        if self._crowded is None:
            return df
        df = look_up(
            df,
            self._crowded.withColumn("_width", F.lit(NARROW_SLICE_US)),
            _SLICE_KEY,
            "left",
        )
        return df.withColumn(
            "slice", F.coalesce(floor_to_multiple(time_us, F.col("_width")), "slice")
        ).drop("_width")

    def sliced(self) -> DataFrame:
        """Return the readings with their ``slice`` and ``copies``, the number of input rows each represents.

        The last reading at each timestamp is always present. Earlier ones have zero duration and may be collapsed
        into it.
        """
        return self._sliced(F.max_by)

    def spread(self) -> DataFrame:
        """Return ``sliced``, repartitioned if the default partition count is too low to sort the slices in memory."""
        default_tasks, min_tasks = self._task_counts()
        return (
            self.sliced().repartition(min_tasks, *_SLICE_KEY)
            if min_tasks > default_tasks
            else self.sliced()
        )

    def counted(self) -> DataFrame:
        """Return the readings with ``copies``, the number of identical rows each represents.

        Only exact duplicates are collapsed, so every distinct reading is preserved.
        """
        df = self._outside_floods().drop("slice")
        if self._flood is None:
            return df
        return df.unionByName(
            self._flood.groupBy(self.readings.columns).agg(F.count("*").alias("copies"))
        )

    def steps(self, **window_exprs: Column) -> DataFrame:
        """Return ``sliced`` with ``start_us`` and ``end_us``, the next reading's time or null if there is none.

        ``window_exprs`` maps column names to extra window functions evaluated in the same pass, within each slice.
        """
        return self._paired("end_us", forward=True, **window_exprs).withColumn(
            "start_us", F.unix_micros("time")
        )

    def points(self) -> DataFrame:
        """Deduplicate ``steps`` by tag and timestamp, keeping the row with the greatest (value, unit)."""
        return self.steps().filter(~F.col("end_us").eqNullSafe(F.col("start_us")))

    def instants(self) -> DataFrame:
        """Return the reading with the greatest (value, unit) per tag and time, with the row count as ``copies``."""
        df, window = self._placed(self.sliced())
        same_time_window = window.orderBy("time").rangeBetween(
            Window.currentRow, Window.currentRow
        )
        is_last = (
            ~F.lead("time").over(window.orderBy(*self._order)).eqNullSafe(F.col("time"))
        )
        counted_df = df.withColumn("_is_last", is_last).withColumn(
            "copies", F.sum("copies").over(same_time_window)
        )
        return counted_df.filter("_is_last").select(*self.readings.columns, "copies")

    def points_with_next_value(self) -> DataFrame:
        """Return ``points`` with ``next_value``, the value of the following point."""
        first_point = F.max(F.struct(-F.unix_micros("time"), "time", "value"))
        sliced_df = self.sliced()
        window = slice_window(*self._order)
        first_df = sliced_df.groupBy(*_SLICE_KEY).agg(
            *[first_point[name].alias(name) for name in ("time", "value")]
        )
        return (
            sliced_df.unionByName(
                _build_boundary_rows(first_df, F.lead), allowMissingColumns=True
            )
            .withColumn("end_us", F.unix_micros(F.lead("time").over(window)))
            .withColumn("start_us", F.unix_micros("time"))
            .filter(~F.col("end_us").eqNullSafe(F.col("start_us")))
            .withColumn("next_value", F.lead("value").over(window))
            .filter(F.col("copies").isNotNull())
        )

    def spans(self) -> DataFrame:
        """Return the intervals between consecutive distinct timestamps: the ``points`` that have a successor."""
        return self.steps().filter(F.col("end_us") > F.col("start_us"))

    def with_previous(self, name: str) -> DataFrame:
        """Return all readings, including duplicates, with the previous reading's time in microseconds as ``name``."""
        return self._every_reading(name, forward=False)

    def with_next(self, name: str) -> DataFrame:
        """Return all readings, including duplicates, with the next reading's time in microseconds as ``name``."""
        return self._every_reading(name, forward=True)

    def _summarize(
        self, sliced_df: DataFrame
    ) -> tuple[DataFrame, int, DataFrame | None]:
        """Return the materialized per-slice summary, the total row count, and the oversized slices' keys or None."""
        is_oversized = F.col("rows") > self._slice_rows
        summary_df, (total_rows, oversized_count) = materialize_with_metric(
            sliced_df.groupBy(*_SLICE_KEY).agg(
                F.count("*").alias("rows"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            ),
            F.array(F.sum("rows"), F.count_if(is_oversized)),
        )
        oversized_df = (
            materialize(summary_df.filter(is_oversized).select(*_SLICE_KEY))
            if oversized_count
            else None
        )
        return summary_df, total_rows or 0, oversized_df

    def _cut_crowded(self, skewed_df: DataFrame) -> None:
        narrow_summary_df, _, self._flooded = self._summarize(
            skewed_df.withColumn(
                "slice", floor_to_multiple(F.unix_micros("time"), NARROW_SLICE_US)
            )
        )
        self._summary = self._summary.filter(F.col("rows") <= self._slice_rows).union(
            narrow_summary_df
        )
        if self._flooded is not None:
            # A materialized row ID breaks ties between identical readings, so exactly one represents each timestamp.
            hot_df = look_up(
                self._every_slice(), self._flooded, _SLICE_KEY, "left_semi"
            )
            self._flood = materialize(
                hot_df.withColumn("_number", F.monotonically_increasing_id())
            )

    def _every_slice(self) -> DataFrame:
        return self.with_slice(self.readings, F.unix_micros("time"))

    def _outside_floods(self) -> DataFrame:
        df = self._every_slice().withColumn("copies", F.lit(1).cast("long"))
        return (
            df
            if self._flooded is None
            else look_up(df, self._flooded, _SLICE_KEY, "left_anti")
        )

    def _one_per_instant(
        self, agg_fn: Callable[[Column, Column], Column], *columns: str
    ) -> DataFrame:
        """Return ``columns`` of the first or last reading per tag and timestamp in the hot slices, with ``copies``."""
        selected = agg_fn(F.struct(*columns), F.struct(*self._order, "_number"))
        deduped_df = self._flood.groupBy("time", "tag").agg(
            selected.alias("reading"), F.count("*").alias("copies")
        )
        return deduped_df.select("reading.*", "copies")

    def _sliced(self, agg_fn: Callable[[Column, Column], Column]) -> DataFrame:
        df = self._outside_floods()
        return (
            df
            if self._flood is None
            else df.unionByName(self._one_per_instant(agg_fn, "*").drop("_number"))
        )

    def _paired(self, name: str, forward: bool, **window_exprs: Column) -> DataFrame:
        offset_fn, edge_col, agg_fn = (
            (F.lead, "first_time", F.max_by)
            if forward
            else (F.lag, "last_time", F.min_by)
        )
        boundary_df = _build_boundary_rows(
            self._summary.select(*_SLICE_KEY, F.col(edge_col).alias("time")), offset_fn
        )
        df, window = self._placed(
            self._sliced(agg_fn).unionByName(boundary_df, allowMissingColumns=True)
        )
        ordered_window = window.orderBy(*self._order)
        new_columns = {name: F.unix_micros(offset_fn("time").over(ordered_window))}
        new_columns |= {
            col_name: expr.over(ordered_window)
            for col_name, expr in window_exprs.items()
        }
        return (
            df.withColumns(new_columns)
            .filter(F.col("copies").isNotNull())
            .drop("_task")
        )

    def _placed(self, df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Return the sliced rows, repartitioned by day if ``by_time`` is set, and the matching per-slice window."""
        if self._by_time:
            return self._dealt_by_day(df), Window.partitionBy(*_SLICE_KEY, "_task")
        return df, Window.partitionBy(*_SLICE_KEY)

    def _task_counts(self) -> tuple[int, int]:
        """Return the session's shuffle partition count and the minimum number of tasks the readings need."""
        spark = self.readings.sparkSession
        return (
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            self._total_rows // get_max_task_rows(spark) + 1,
        )

    def _dealt_by_day(self, df: DataFrame) -> DataFrame:
        """Assign each day a partition range proportional to its row count, and hash its slices across that range."""
        default_tasks, min_tasks = self._task_counts()
        num_tasks = max(
            min(math.ceil(self._total_rows / self._slice_rows), default_tasks),
            min_tasks,
        )
        day = floor_to_multiple("slice", DAY).alias("_day")
        days = self._summary.groupBy(day).agg(F.sum("rows").alias("_rows"))
        # Safe to broadcast: there is one row per calendar day, regardless of data volume.
        days = F.broadcast(
            days.withColumn(
                "_before", F.sum("_rows").over(Window.orderBy("_day")) - F.col("_rows")
            )
        )
        row_offset = F.col("_before") + F.pmod(F.xxhash64(*_SLICE_KEY), "_rows")
        task_id = (row_offset * num_tasks / (self._total_rows + 1)).cast("int")
        assigned_df = (
            df.select("*", day)
            .join(days, "_day")
            .withColumn("_task", task_id)
            .drop(*days.columns)
        )
        # Shuffle data compresses far better when each slice's rows are adjacent, as are the high-cardinality columns.
        high_cardinality_cols = [
            name for name in ("value", "time") if name in assigned_df.columns
        ]
        assigned_df = assigned_df.select(
            *high_cardinality_cols, *assigned_df.drop(*high_cardinality_cols).columns
        )
        return assigned_df.sortWithinPartitions(F.hash(*_SLICE_KEY)).repartitionById(
            num_tasks, "_task"
        )

    def _every_reading(self, name: str, forward: bool) -> DataFrame:
        paired_df = self._paired(name, forward).select(*self.readings.columns, name)
        if self._flood is None:
            return paired_df
        # Collapsed readings have the same timestamp as their neighbor, so they need no window function.
        retained_ids_df = self._one_per_instant(
            F.max_by if forward else F.min_by, "_number"
        )
        collapsed_df = self._flood.join(retained_ids_df, "_number", "left_anti")
        return paired_df.unionByName(
            collapsed_df.select(
                *self.readings.columns, F.unix_micros("time").alias(name)
            )
        )


def slice_rows(spark: SparkSession) -> int:
    """Return the session's configured row limit for one key in a slice."""
    return int(spark.conf.get(MAX_SLICE_ROWS_KEY, str(DEFAULT_MAX_SLICE_ROWS)))


def slice_window(*order_cols: Column | str) -> WindowSpec:
    """Return a window partitioned by slice and tag. It needs no additional shuffle on a timeline's output."""
    return Window.partitionBy(*_SLICE_KEY).orderBy(*order_cols)


def interval_length_us() -> Column:
    """Return the duration from ``start_us`` to ``end_us`` in microseconds."""
    return F.col("end_us") - F.col("start_us")


def _build_boundary_rows(
    df: DataFrame, offset_fn: Callable[[str], Column]
) -> DataFrame:
    """Build a row per slice, without ``copies``, holding the values in ``df`` of the tag's previous or next slice."""
    window = Window.partitionBy("tag").orderBy("slice")
    value_cols = [name for name in df.columns if name not in _SLICE_KEY]
    return df.withColumns(
        {name: offset_fn(name).over(window) for name in value_cols}
    ).filter(F.col("time").isNotNull())
