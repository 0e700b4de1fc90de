"""Buffer a slightly out-of-order stream into consecutive, finalized event-time windows.

Spark's keyed state would send all rows of a hot machine to one task, its watermark silently drops late rows, and
neither flushes the latest rows when the input ends. Instead, rows at or after the job's own watermark are buffered
in a state table, and each finalized window is passed to the same operators that the batch jobs use.

Every micro-batch rewrites the state table, so it holds only the last few minutes. Older rows that are waiting for a
slower stream are written once to a backlog and read back only when their window is finalized.
"""

import logging
from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros, timestamp_literal
from shopfloor.model import DEFAULT_THRESHOLDS, READING_SCHEMA, Thresholds
from shopfloor.operators.readings import normalize_readings, with_partition_date
from shopfloor.sources.layer import Layer
from shopfloor.sources.snapshot import Snapshot
from shopfloor.streaming.job import BatchwiseJob
from shopfloor.workspace import cached, scratch_space

DEFAULT_LATENESS = timedelta(minutes=10)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FinalizedWindow:
    """The event-time range [``from_us``, ``until_us``), which accepts no more rows.

    ``from_us`` is None for the first window. ``rows`` holds all rows in the window plus the job's lookback rows.
    """

    number: int
    from_us: int | None
    until_us: int
    rows: DataFrame

    def covers(self, time_col: str) -> Column:
        """Return whether ``time_col`` is at or after the window start, which excludes lookback rows."""
        return _at_or_after(time_col, self.from_us)


class EventTimeOrderedJob(BatchwiseJob):
    """Base class for jobs that need event-time order from a stream whose rows may arrive up to ``lateness`` late.

    Rows that arrive later than that are written to the ``late`` layer and do not affect results. If silver and gold
    must include them, such as when a machine's clock runs ahead, consume the stream with ``StreamingLake`` instead.
    """

    row_schema: ClassVar[str] = READING_SCHEMA
    # Schemas of the state tables that ``_settle`` carries over from one window to the next.
    carried_schemas: ClassVar[dict[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        lateness: timedelta = DEFAULT_LATENESS,
    ):
        super().__init__(spark, path)
        self.thresholds = thresholds
        self.lateness_us = to_micros(lateness)
        self.late = Layer.create(spark, f"{path}/late", f"{self.row_schema}, date DATE")
        self.backlog = Layer.create(
            spark, f"{path}/backlog", f"{self.row_schema}, batch_id BIGINT, date DATE"
        )
        self.state = Snapshot(
            spark, f"{path}/state", {"held": self.row_schema, **self.carried_schemas}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._progress()
        if batch_id > progress["batch_id"]:
            with cached(self._conform(batch_df)) as df:
                self._take(df, progress, batch_id)

    def finish(self) -> None:
        progress = self._progress()
        if progress["newest_us"]:
            with scratch_space(self.spark):
                watermark_us = max(progress["newest_us"].values()) + 1
                self._advance(
                    self.state.read("held"),
                    watermark_us,
                    progress,
                    progress["batch_id"],
                )

    @abstractmethod
    def _settle(self, window: FinalizedWindow) -> dict[str, DataFrame]:
        """Write a window's results under its window number and return the updated state tables."""

    def _context_us(self) -> int:
        """Return the lookback that the job needs before each window, in microseconds."""
        return 0

    def _conform(self, batch_df: DataFrame) -> DataFrame:
        """Normalize a micro-batch to ``row_schema``."""
        return normalize_readings(batch_df)

    def _feeds(self) -> dict[str, Column]:
        """Return a row predicate for each input stream. The slowest stream determines the watermark."""
        return {"readings": F.lit(True)}

    def _output(self, name: str, schema: str) -> Layer:
        return Layer.create(self.spark, f"{self.path}/{name}", schema)

    def _progress(self) -> dict:
        return self.state.notes() or {
            "batch_id": -1,
            "stretches": 0,
            "until_us": None,
            "newest_us": {},
        }

    def _take(self, df: DataFrame, progress: dict, batch_id: int) -> None:
        is_on_time = _at_or_after("time", progress["until_us"])
        streams = self._feeds()
        stats = df.agg(
            F.count_if(~is_on_time).alias("late_rows"),
            *[
                F.max(F.when(in_stream, F.unix_micros("time"))).alias(name)
                for name, in_stream in streams.items()
            ],
        ).first()
        if stats.late_rows:
            log.warning(
                "%d rows came too late and were set aside in %s",
                stats.late_rows,
                self.late.path,
            )
            self.late.put_batch(batch_id, with_partition_date(df.filter(~is_on_time)))

        max_us = progress["newest_us"]
        max_us |= {
            name: max(stats[name], max_us.get(name, stats[name]))
            for name in streams
            if stats[name] is not None
        }
        watermark_us = (
            min(max_us.values()) - self.lateness_us
            if max_us.keys() == streams.keys()
            else None
        )
        buffered_df = self.state.read("held").unionByName(df.filter(is_on_time))
        self._advance(buffered_df, watermark_us, progress, batch_id)

    def _advance(
        self,
        buffered_df: DataFrame,
        watermark_us: int | None,
        progress: dict,
        batch_id: int,
    ) -> None:
        from_us = progress["until_us"]
        if watermark_us is None or (from_us is not None and watermark_us <= from_us):
            state_tables = {
                name: self.state.read(name) for name in self.carried_schemas
            }
        else:
            finalized_df = buffered_df.filter(~_at_or_after("time", watermark_us))
            if self.backlog.dates():
                finalized_df = finalized_df.unionByName(
                    self._ready_backlog(progress, watermark_us)
                )
            state_tables = self._settle(
                FinalizedWindow(
                    progress["stretches"], from_us, watermark_us, finalized_df
                )
            )
            buffered_df = buffered_df.filter(
                _at_or_after("time", watermark_us - self._context_us())
            )
            progress = progress | {
                "stretches": progress["stretches"] + 1,
                "until_us": watermark_us,
            }

        max_event_us = max(progress["newest_us"].values(), default=None)
        if max_event_us is not None and (
            watermark_us is None or watermark_us < max_event_us - self.lateness_us
        ):
            is_recent = _at_or_after(
                "time", max_event_us - self.lateness_us - self._context_us()
            )
            backlog_df = with_partition_date(buffered_df.filter(~is_recent))
            self.backlog.put_batch(
                batch_id,
                backlog_df.withColumn("batch_id", F.lit(batch_id).cast("long")),
            )
            buffered_df = buffered_df.filter(is_recent)
        self.state.replace(
            {"held": buffered_df.hint("rebalance"), **state_tables},
            **progress | {"batch_id": batch_id},
        )

    def _ready_backlog(self, progress: dict, watermark_us: int) -> DataFrame:
        """The backlog's rows of the next stretch and its context, without those of a batch that did not finish."""
        after_us = (
            None
            if progress["until_us"] is None
            else progress["until_us"] - self._context_us() - 1
        )
        backlog_df = self.backlog.read_between(after_us, watermark_us - 1)
        return backlog_df.filter(F.col("batch_id") <= progress["batch_id"]).drop(
            "batch_id", "date"
        )


def _at_or_after(time_col: str, start_us: int | None) -> Column:
    return (
        F.lit(True)
        if start_us is None
        else F.col(time_col) >= timestamp_literal(start_us)
    )
