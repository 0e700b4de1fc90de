"""Streaming jobs for the bronze, silver and gold layers. Each converges to the same result as its batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.model import BRONZE_SCHEMA, SILVER_SCHEMA
from shopfloor.operators.availability import (
    SUMMARY_SCHEMA,
    build_gold_rows,
    merge_summaries,
    summarize_by_slice,
)
from shopfloor.operators.readings import (
    classify_status,
    enrich_readings,
    normalize_readings,
    with_partition_date,
)
from shopfloor.sources.layer import Layer
from shopfloor.streaming.job import StreamJob
from shopfloor.streaming.ordered import EventTimeOrderedJob, FinalizedWindow


class BronzeStream(StreamJob):
    """Ingests every arrival exactly once, however late. The file sink's metadata log hides uncommitted batches."""

    def table(self) -> DataFrame:
        return Layer(
            self.spark, f"{self.path}/bronze", f"arrival_id BIGINT, {BRONZE_SCHEMA}"
        ).read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        bronze_df = with_partition_date(normalize_readings(stream_df, "arrival_id"))
        return (
            bronze_df.writeStream.format("parquet")
            .partitionBy("date")
            .option("path", f"{self.path}/bronze")
        )


class SilverStream(EventTimeOrderedJob):
    """Enriches readings. Each machine's last-seen time never expires, so even multi-day gaps are measured."""

    carried_schemas = {"last_seen": "tag STRING, time TIMESTAMP"}

    @property
    def silver(self) -> Layer:
        return self._output("silver", SILVER_SCHEMA)

    def table(self) -> DataFrame:
        return self.silver.read()

    def _settle(self, window: FinalizedWindow) -> dict[str, DataFrame]:
        df = window.rows.unionByName(
            self.state.read("last_seen"), allowMissingColumns=True
        )
        self.silver.put_batch(
            window.number,
            enrich_readings(df, self.thresholds).filter(window.covers("time")),
        )
        return {"last_seen": df.groupBy("tag").agg(F.max("time").alias("time"))}


class AvailabilityStream(EventTimeOrderedJob):
    """Maintains a running summary per machine and merges in the summaries of each finalized window."""

    carried_schemas = {"tallies": SUMMARY_SCHEMA}

    def table(self) -> DataFrame:
        return build_gold_rows(self.state.read("tallies"))

    def _settle(self, window: FinalizedWindow) -> dict[str, DataFrame]:
        summary_df = summarize_by_slice(
            classify_status(window.rows, self.thresholds), self.thresholds.gap_seconds
        )
        return {
            "tallies": merge_summaries(
                self.state.read("tallies").unionByName(summary_df)
            )
        }
