"""Streaming alerts and checks. All use event time only, never processing time."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.clock import (
    to_micros,
    calendar_date,
    timestamp_literal,
    micros_to_seconds,
)
from shopfloor.operators.episodes import find_gaps, find_long_stoppages
from shopfloor.operators.production import classify_production_reports
from shopfloor.operators.timeline import interval_length_us
from shopfloor.sources.layer import Layer
from shopfloor.streaming.ordered import EventTimeOrderedJob, FinalizedWindow


class SilenceAlerts(EventTimeOrderedJob):
    """Alerts on machines that stop sending readings.

    An alert opens once the watermark is more than the gap threshold past a machine's last reading, and closes on
    its next reading.
    """

    carried_schemas = {"last_seen": "tag STRING, time TIMESTAMP, alert_is_open BOOLEAN"}

    @property
    def closed(self) -> Layer:
        schema = "tag STRING, last_seen TIMESTAMP, resumed_at TIMESTAMP, silent_seconds DOUBLE, date DATE"
        return self._output("closed", schema)

    def open_alerts(self) -> DataFrame:
        """Return the machines with an open alert and the time each was last seen."""
        return (
            self.state.read("last_seen")
            .filter("alert_is_open")
            .select("tag", F.col("time").alias("last_seen"))
        )

    def table(self) -> DataFrame:
        # A window's closed alerts are written before its state is committed; until then they still count as open.
        is_committed = F.col("resumed_at") < timestamp_literal(
            self._progress()["until_us"] or 0
        )
        closed_df = self.closed.read().filter(is_committed).drop("date")
        return closed_df.unionByName(self.open_alerts(), allowMissingColumns=True)

    def _settle(self, window: FinalizedWindow) -> dict[str, DataFrame]:
        readings_df = window.rows.select("tag", "time").union(
            self.state.read("last_seen").select("tag", "time")
        )
        closed_df = find_gaps(readings_df, self.thresholds).select(
            "tag",
            F.timestamp_micros("start_us").alias("last_seen"),
            F.timestamp_micros("end_us").alias("resumed_at"),
            micros_to_seconds(interval_length_us()).alias("silent_seconds"),
        )
        self.closed.put_batch(
            window.number, closed_df.withColumn("date", calendar_date("resumed_at"))
        )
        is_open = F.max("time") < timestamp_literal(
            window.until_us - 1 - self.thresholds.gap_us
        )
        return {
            "last_seen": readings_df.groupBy("tag").agg(
                F.max("time").alias("time"), is_open.alias("alert_is_open")
            )
        }


class StoppageAlerts(EventTimeOrderedJob):
    """Emits one alert per stoppage, as soon as readings show the machine has been stopped for ``min_duration``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_duration: timedelta = timedelta(minutes=2),
        **settings
    ):
        super().__init__(spark, path, **settings)
        self.after = min_duration
        self.alerts = self._output(
            "alerts",
            "tag STRING, stopped_since TIMESTAMP, alert_time TIMESTAMP, date DATE",
        )

    def table(self) -> DataFrame:
        return self.alerts.read().drop("date")

    def _context_us(self) -> int:
        # Look back two extra spans: an alert can fire up to one span after it is due, and detecting the start
        # of the stoppage requires the span before it.
        return to_micros(self.after) + 2 * self.thresholds.gap_us

    def _settle(self, window: FinalizedWindow) -> dict[str, DataFrame]:
        alerts_df = find_long_stoppages(
            window.rows, self.thresholds, self.after
        ).filter(window.covers("alert_time"))
        self.alerts.put_batch(
            window.number, alerts_df.withColumn("date", calendar_date("alert_time"))
        )
        return {}


class ProductionCheck(EventTimeOrderedJob):
    """Validates each production report against its machine's readings. Build the input stream with ``combine``.

    A report is buffered until the watermarks of both streams have passed its event time, by which point all its
    readings and duplicates have arrived.
    """

    row_schema = (
        "time TIMESTAMP, tag STRING, value DOUBLE, report_id BIGINT, order_id BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        load_orders: Callable[[], DataFrame],
        **settings
    ):
        """``load_orders`` is called for every window, so that it can return orders opened since the job started."""
        super().__init__(spark, path, **settings)
        self.orders = load_orders
        schema = "report_id BIGINT, tag STRING, readings BIGINT, running_readings BIGINT, verdict STRING, date DATE"
        self.verdicts = self._output("verdicts", schema)

    @staticmethod
    def combine(reports_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        """Union the report and reading streams into this job's single input stream."""
        report_events_df = reports_df.select(
            F.col("reported_at").alias("time"), "report_id", "order_id"
        )
        reading_events_df = readings_df.select(
            "time", "tag", F.col("value").cast("double")
        )
        return reading_events_df.unionByName(report_events_df, allowMissingColumns=True)

    def table(self) -> DataFrame:
        return self.verdicts.read().drop("date")

    def _context_us(self) -> int:
        return self.thresholds.gap_us

    def _conform(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def _feeds(self) -> dict[str, Column]:
        return {
            "reports": F.col("report_id").isNotNull(),
            "readings": F.col("report_id").isNull(),
        }

    def _settle(self, window: FinalizedWindow) -> dict[str, DataFrame]:
        feed_filters = self._feeds()
        reports_df = window.rows.filter(feed_filters["reports"] & window.covers("time"))
        readings_df = window.rows.filter(feed_filters["readings"])
        verdicts_df = classify_production_reports(
            reports_df.withColumnRenamed("time", "reported_at"),
            self.orders(),
            readings_df,
            self.thresholds,
        )
        self.verdicts.put_batch(
            window.number, verdicts_df.withColumn("date", calendar_date("reported_at"))
        )
        return {}
