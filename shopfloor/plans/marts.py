"""Data marts consumed by other teams. Every job is idempotent: rerunning it on the same input changes nothing."""

import logging

from pyspark.sql import DataFrame

from shopfloor.functions.days import collect_date_strings
from shopfloor.model import DEFAULT_THRESHOLDS, Thresholds
from shopfloor.operators.periods import (
    detect_availability_drops,
    compute_daily_availability,
)
from shopfloor.operators.quality import clean_readings
from shopfloor.operators.readings import with_partition_date
from shopfloor.operators.sketches import COVERAGE_SCHEMA, build_coverage_summaries
from shopfloor.operators.thresholds import build_threshold_history
from shopfloor.sources.layer import Layer, as_partitioned
from shopfloor.sources.snapshot import Snapshot
from shopfloor.workspace import materialize_with_metric

DROP_ALERT_SCHEMA = "tag STRING, date DATE, availability_percent DOUBLE, baseline_percent DOUBLE, drop_points DOUBLE"
CLEAN_SCHEMA = (
    "tag STRING, time TIMESTAMP, celsius DOUBLE, source_rows BIGINT, date DATE"
)

log = logging.getLogger(__name__)


def write_daily_availability(
    spans: DataFrame, machines: DataFrame, sites: DataFrame, path: str
) -> Layer:
    """Write availability per machine and local date, overwriting the partitions that the spans cover."""
    daily_df = compute_daily_availability(spans, machines, sites)
    table = Layer.create(spans.sparkSession, path, daily_df.schema.toDDL())
    log.info("daily availability: %d machine-days", table.overwrite_dates(daily_df))
    return table


def write_drop_alerts(spans: DataFrame, path: str, drop_points: float = 15) -> Layer:
    """Append an alert for each machine-day whose availability dropped, skipping those already in the table."""
    table = Layer.create(spans.sparkSession, path, DROP_ALERT_SCHEMA)
    drops_df, dates = materialize_with_metric(
        detect_availability_drops(spans, drop_points), collect_date_strings()
    )
    log.info(
        "raised %d new alerts",
        table.append(
            drops_df.join(table.read_dates(dates), ["tag", "date"], "left_anti")
        ),
    )
    return table


def write_clean_readings(readings: DataFrame, path: str, quarantine_path: str) -> Layer:
    """Write cleaned readings and quarantine the rejected ones unchanged, both partitioned by UTC date."""
    spark = readings.sparkSession
    cleaned_df, rejected_df = map(with_partition_date, clean_readings(readings))
    table = Layer.create(spark, path, CLEAN_SCHEMA)
    quarantine = Layer.create(spark, quarantine_path, rejected_df.schema.toDDL())
    log.info(
        "kept %d clean readings", table.overwrite_dates(cleaned_df, as_partitioned)
    )
    log.info("quarantined %d readings", quarantine.overwrite_dates(rejected_df))
    return table


def write_threshold_history(
    changes: DataFrame, path: str, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Overwrite and return the threshold history. It is fully rebuilt because a backdated change can renumber it."""
    history_df = build_threshold_history(changes, defaults)
    table = Snapshot(changes.sparkSession, path, {"history": history_df.schema.toDDL()})
    table.replace({"history": history_df})
    return table.read("history")


def write_coverage_summaries(readings: DataFrame, path: str) -> Layer:
    """Write one compact coverage summary per date. ``readings`` must contain all rows for the dates it covers."""
    table = Layer.create(readings.sparkSession, path, COVERAGE_SCHEMA)
    log.info(
        "summarized %d dates", table.overwrite_dates(build_coverage_summaries(readings))
    )
    return table
