"""Publish precomputed datasets for the operations dashboard, so that it never has to scan silver directly."""

import logging
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros, timestamp_literal
from shopfloor.model import GOLD_SCHEMA, READING_SCHEMA
from shopfloor.operators.availability import availability
from shopfloor.operators.reports import recent_overview
from shopfloor.operators.serving import current_status, latest_readings, mean_by_minute
from shopfloor.plans.refresh import read_silver_thresholds
from shopfloor.sources.layer import Layer
from shopfloor.sources.snapshot import Snapshot
from shopfloor.workspace import materialize_with_metric, create_empty_df

PANEL_SCHEMAS = {
    "current_status": "tag STRING, value DOUBLE, unit STRING, status STRING",
    "availability": GOLD_SCHEMA,
    "mean_by_minute": "minute TIMESTAMP, avg_value DOUBLE",
    "latest_readings": f"position INT, {READING_SCHEMA}, status STRING, is_gap BOOLEAN",
}
RECENT_PANEL_SCHEMAS = {
    "machines": (
        "tag STRING, readings BIGINT, last_time TIMESTAMP, value DOUBLE, unit STRING, status STRING, gap_rows BIGINT, "
        "running_seconds DOUBLE, stopped_seconds DOUBLE, availability_percent DOUBLE"
    ),
    "mean_by_minute": PANEL_SCHEMAS["mean_by_minute"],
    "latest_readings": PANEL_SCHEMAS["latest_readings"],
}

log = logging.getLogger(__name__)


class Dashboard:
    """The four dashboard panels, published atomically so that readers always see a consistent snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._panels = Snapshot(spark, path, PANEL_SCHEMAS)

    def publish(self, silver: Layer, num_latest: int = 10) -> bool:
        """Publish a new snapshot from silver. If there is no availability data, keep the old one and return False."""
        # A DataFrame pins its file listing, so creating both together gives all panels the same version of silver.
        silver_df = silver.read()
        recent_df = silver.read_newest(num_latest)
        gold_df, machine_count = materialize_with_metric(
            availability(silver_df, read_silver_thresholds(silver).gap_seconds),
            F.count("*"),
        )
        if machine_count == 0:
            log.warning("no data: nothing was published")
            return False
        latest_df, as_of_us = materialize_with_metric(
            latest_readings(recent_df, num_latest), F.max(F.unix_micros("time"))
        )
        panels = {
            "current_status": current_status(latest_df),
            "availability": gold_df,
            "mean_by_minute": mean_by_minute(silver_df),
            "latest_readings": latest_df,
        }
        self._panels.replace(panels, as_of_us=as_of_us)
        log.info("published the dashboard for %d machines", machine_count)
        return True

    def panel(self, name: str) -> DataFrame:
        return self._panels.read(name)

    def contents(self) -> DataFrame:
        """Return each published ``panel`` with its ``row_count`` and ``data_as_of``, the latest reading's time."""
        df = reduce(
            DataFrame.union,
            (
                self.panel(name).select(F.lit(name).alias("panel"))
                for name in PANEL_SCHEMAS
            ),
        )
        as_of = F.timestamp_micros(
            F.lit(self._panels.notes().get("as_of_us")).cast("long")
        )
        return df.groupBy("panel").agg(
            F.count("*").alias("row_count"), as_of.alias("data_as_of")
        )


class RecentDashboard:
    """A dashboard for the most recent hours, whose cost does not grow with the length of the history."""

    def __init__(self, spark: SparkSession, path: str):
        self._panels = Snapshot(spark, path, RECENT_PANEL_SCHEMAS)

    def publish(
        self,
        silver: Layer,
        period: timedelta = timedelta(hours=24),
        num_latest: int = 10,
    ) -> DataFrame:
        """Publish the ``period`` ending at silver's latest reading, and return the ``machines`` panel.

        Reads only the dates covering the period and one gap threshold before it. Publishes nothing if silver is empty.
        """
        (end_us,) = silver.read_newest().agg(F.max(F.unix_micros("time"))).first()
        if end_us is None:
            log.warning("no data: nothing was published")
            return create_empty_df(silver.spark, RECENT_PANEL_SCHEMAS["machines"])
        start_us = end_us - to_micros(period)
        thresholds = read_silver_thresholds(silver)
        # A single DataFrame pins one file listing, so all panels see the same version of silver.
        silver_df = silver.read_between(start_us - thresholds.gap_us, end_us)
        period_df = silver_df.filter(F.col("time") >= timestamp_literal(start_us))
        panels = {
            "machines": recent_overview(silver_df, start_us, thresholds.gap_seconds),
            "mean_by_minute": mean_by_minute(period_df),
            "latest_readings": latest_readings(period_df, num_latest),
        }
        self._panels.replace(panels, start_us=start_us, end_us=end_us)
        return self.panel("machines")

    def panel(self, name: str) -> DataFrame:
        return self._panels.read(name)
