"""Separate duplicate and late arrivals from a stream before downstream jobs consume it."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros, calendar_date, timestamp_literal
from shopfloor.model import READING_COLUMNS
from shopfloor.operators.readings import with_partition_date
from shopfloor.sources.layer import Layer
from shopfloor.sources.snapshot import Snapshot
from shopfloor.sources.tables import TABLE_SCHEMAS
from shopfloor.streaming.job import BatchwiseJob
from shopfloor.streaming.ordered import DEFAULT_LATENESS
from shopfloor.workspace import materialize

ACCEPTED = "accepted"
DUPLICATE = "repeat"
LATE = "late"

log = logging.getLogger(__name__)


class ArrivalRouter(BatchwiseJob):
    """Routes each arrival to the ``accepted``, ``repeat`` or ``late`` layer.

    A row is late if it is at least ``lateness`` behind the maximum event time of all earlier loads. Otherwise the
    first arrival of a reading is accepted and the rest are duplicates. Loads must arrive in ascending ``batch_no``.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = DEFAULT_LATENESS
    ):
        super().__init__(spark, path)
        self.lateness_us = to_micros(lateness)
        schema = f"{TABLE_SCHEMAS['reading_arrivals']}, date DATE"
        self.layers = {
            route: Layer.create(spark, f"{path}/{route}", schema)
            for route in (ACCEPTED, DUPLICATE, LATE)
        }
        self._loads = Snapshot(spark, f"{path}/loads", {})

    def table(self) -> DataFrame:
        accepted_df, duplicate_df, late_df = (
            layer.read().select("arrival_id", "batch_no", F.lit(route).alias("route"))
            for route, layer in self.layers.items()
        )
        return accepted_df.union(duplicate_df).union(late_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        max_us = dict(self._loads.notes().get("newest_us", []))
        batch_max_us = dict(
            batch_df.groupBy("batch_no").agg(F.max(F.unix_micros("time"))).collect()
        )
        if not batch_max_us:
            return
        max_us |= {
            load: max(time_us, max_us.get(load, time_us))
            for load, time_us in batch_max_us.items()
        }
        watermarks_us = {
            load: max(
                (
                    time_us - self.lateness_us
                    for other, time_us in max_us.items()
                    if other < load
                ),
                default=None,
            )
            for load in batch_max_us
        }
        routed_df = materialize(
            self._route(with_partition_date(batch_df), watermarks_us)
        )
        counts = routed_df.groupBy("batch_no", "route").count().collect()
        for route in {row.route for row in counts}:
            self.layers[route].put_batch(
                batch_id, routed_df.filter(F.col("route") == route)
            )
        self._loads.replace({}, newest_us=sorted(max_us.items()))
        for load, route, count in sorted(counts):
            log.info("load %d: %d %s", load, count, route)

    def _route(
        self, arrivals_df: DataFrame, watermarks_us: dict[int, int | None]
    ) -> DataFrame:
        is_late = _is_late(watermarks_us)
        on_time_df = arrivals_df.filter(~is_late)
        # Prune accepted rows at or before the earliest watermark: any duplicate of them would be routed as late.
        accepted_df = self.layers[ACCEPTED].read()
        if (cutoff_us := watermarks_us[min(watermarks_us)]) is not None:
            cutoff = timestamp_literal(cutoff_us)
            accepted_df = accepted_df.filter(
                (F.col("date") >= calendar_date(cutoff)) & (F.col("time") > cutoff)
            )
        all_df = accepted_df.withColumn("is_new", F.lit(False)).unionByName(
            on_time_df.withColumn("is_new", F.lit(True))
        )
        first_id = F.min(F.struct("is_new", "batch_no", "arrival_id"))["arrival_id"]
        route = F.when(F.col("arrival_id") == F.col("first_id"), ACCEPTED).otherwise(
            DUPLICATE
        )
        return (
            on_time_df.join(
                all_df.groupBy(*READING_COLUMNS).agg(first_id.alias("first_id")),
                list(READING_COLUMNS),
            )
            .select(*arrivals_df.columns, route.alias("route"))
            .union(arrivals_df.filter(is_late).withColumn("route", F.lit(LATE)))
        )


def _is_late(watermarks_us: dict[int, int | None]) -> Column:
    conditions = [
        F.when(
            F.col("batch_no") == load, F.col("time") <= timestamp_literal(watermark_us)
        )
        for load, watermark_us in watermarks_us.items()
        if watermark_us is not None
    ]
    return F.coalesce(*conditions, F.lit(False))
