"""Update a lake's bronze, silver and gold layers from a stream, and backfill late-arriving rows on demand."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros, timestamp_literal
from shopfloor.model import BRONZE_SCHEMA
from shopfloor.operators.readings import normalize_readings
from shopfloor.plans.catch_up import catch_up
from shopfloor.plans.refresh import Lake
from shopfloor.sources.folder import Folder
from shopfloor.sources.layer import Layer
from shopfloor.streaming.job import BatchwiseJob
from shopfloor.streaming.ordered import DEFAULT_LATENESS
from shopfloor.workspace import materialize, materialize_with_metric

log = logging.getLogger(__name__)


class StreamingLake(BatchwiseJob):
    """Appends each micro-batch to the bronze layer and incrementally refreshes silver and gold.

    The watermark is the maximum event time before the batch, minus ``lateness``. Rows at or before it would force
    old partitions to be rewritten, so they are held in the ``late`` layer until ``apply_late`` is called. A machine
    whose clock runs ahead therefore delays other machines' rows but causes no data loss. Progress is committed in
    the same bronze update that appends the rows, so each row is ingested exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lake: Lake,
        lateness: timedelta = DEFAULT_LATENESS,
    ):
        super().__init__(spark, path)
        self.lake = lake
        self.lateness_us = to_micros(lateness)
        self.late = Layer.create(
            spark, f"{path}/late", f"batch_id BIGINT, {BRONZE_SCHEMA}"
        )
        self._note = f"feed {Folder(spark, path).address()}"

    def table(self) -> DataFrame:
        return self.lake.availability()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._progress()
        if batch_id > progress["batch_id"]:
            self._land(batch_df, batch_id, progress)
        catch_up(self.lake)

    def apply_late(self) -> DataFrame:
        """Backfill the late rows held since the last call. Stop the query first, since a lake allows only one writer.

        Returns the gold table with each machine's ``previous_percent`` and the number of ``late_rows`` just applied.
        """
        progress = self._progress()
        is_pending = F.col("batch_id").between(
            progress["late_batch_id"] + 1, progress["batch_id"]
        )
        pending_df = self.late.read().filter(is_pending)
        counts_df, num_tags = materialize_with_metric(
            pending_df.groupBy("tag").agg(F.count("*").alias("late_rows")), F.count("*")
        )
        previous_df = materialize(
            self.table().select(
                "tag", F.col("availability_percent").alias("previous_percent")
            )
        )
        if num_tags:
            applied_count = self.lake.bronze.append(
                pending_df,
                {self._note: progress | {"late_batch_id": progress["batch_id"]}},
            )
            log.info("applied %d late readings", applied_count)
        catch_up(self.lake)
        return (
            self.table()
            .join(previous_df, "tag", "left")
            .join(counts_df, "tag", "left")
            .fillna({"late_rows": 0})
        )

    def _land(self, batch_df: DataFrame, batch_id: int, progress: dict) -> None:
        readings_df = self.lake.bronze.dated(normalize_readings(batch_df))
        max_time_us = progress["newest_us"]
        is_late = (
            F.lit(False)
            if max_time_us is None
            else F.col("time") <= timestamp_literal(max_time_us - self.lateness_us)
        )
        late_count, max_time_us = readings_df.agg(
            F.count_if(is_late),
            F.greatest(F.max(F.unix_micros("time")), F.lit(max_time_us)),
        ).first()
        if late_count:
            log.warning(
                "%d rows came too late and were set aside in %s",
                late_count,
                self.late.path,
            )
            self.late.put_batch(
                batch_id,
                readings_df.filter(is_late).withColumn(
                    "batch_id", F.lit(batch_id).cast("long")
                ),
            )
        progress |= {"batch_id": batch_id, "newest_us": max_time_us}
        self.lake.bronze.append(readings_df.filter(~is_late), {self._note: progress})

    def _progress(self) -> dict:
        if progress := self.lake.bronze.notes().get(self._note):
            return progress
        (max_time_us,) = (
            self.lake.bronze.read_newest().agg(F.max(F.unix_micros("time"))).first()
        )
        return {"batch_id": -1, "late_batch_id": -1, "newest_us": max_time_us}
