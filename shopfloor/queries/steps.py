"""Queries for each transformation from source rows to availability, used to trace a metric to its readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import clock, text
from shopfloor.model import Thresholds
from shopfloor.operators import availability as gold
from shopfloor.operators import readings
from shopfloor.plans.foreign import ColumnMapping, compute_mapped_availability
from shopfloor.queries.common import (
    AVAILABILITY_SQL,
    AVAILABILITY_METRICS_SQL,
    READING_DURATIONS_SQL,
    READINGS_SQL,
    SILVER_SQL,
    UTC_DATE_SQL,
    load_classified_readings,
    load_readings,
)
from shopfloor.sources.tables import read_table


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with values cast to double."""
    return load_readings(spark, data_dir)


def with_partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC partition date to each reading."""
    return readings.with_partition_date(load_readings(spark, data_dir))


DATED_READINGS_SQL = f"SELECT *, {UTC_DATE_SQL} AS date FROM ({READINGS_SQL})"


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as running or stopped."""
    return load_classified_readings(spark, data_dir)


CLASSIFIED_READINGS_SQL = (
    f"SELECT *, if(value > 40, 'running', 'stopped') AS status FROM ({READINGS_SQL})"
)


def status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the status and its dashboard label and icon to each reading."""
    display = text.status_label(F.col("status"))
    return load_classified_readings(spark, data_dir).withColumns(
        {"label": display["label"], "icon": display["icon"]}
    )


LABELED_READINGS_SQL = f"""
    SELECT *, if(status = 'running', 'Rodando agora', 'Parada') AS label, if(status = 'running', '🟢', '🔴') AS icon
    FROM ({CLASSIFIED_READINGS_SQL})
"""


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's timestamp truncated to the minute, for charting."""
    return load_readings(spark, data_dir).withColumn(
        "minute", clock.minute_bucket("time")
    )


READING_MINUTES_SQL = (
    f"SELECT *, date_trunc('minute', time) AS minute FROM ({READINGS_SQL})"
)


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arrival's ingestion delay: the elapsed seconds from measurement to insertion into the source."""
    delay = clock.elapsed_seconds("time", "received_at").alias("elapsed_seconds")
    return read_table(spark, data_dir, "reading_arrivals").select(
        "arrival_id", "time", "received_at", delay
    )


ARRIVAL_DELAYS_SQL = """
    SELECT arrival_id, time, received_at, (epoch_us(received_at) - epoch_us(time)) / 1e6 AS elapsed_seconds
    FROM reading_arrivals
"""


def with_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seconds since the machine's previous reading."""
    return readings.with_interval(load_readings(spark, data_dir))


INTERVALS_SQL = f"SELECT time, tag, value, unit, interval_seconds FROM ({SILVER_SQL})"


def flag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's interval and flag the intervals that are collection gaps."""
    return readings.flag_gaps(with_interval(spark, data_dir))


GAP_FLAGS_SQL = (
    f"SELECT time, tag, value, unit, interval_seconds, is_gap FROM ({SILVER_SQL})"
)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the readings into silver rows without writing a layer."""
    return readings.enrich_readings(load_readings(spark, data_dir))


def with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seconds until the machine's next reading."""
    return gold.with_duration(load_readings(spark, data_dir))


DURATIONS_SQL = f"""
    SELECT *, (lead(epoch_us(time)) OVER (PARTITION BY tag ORDER BY time, value, unit) - epoch_us(time)) / 1e6
                  AS duration_seconds
    FROM ({READINGS_SQL})
"""


def closed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with a known duration, which excludes each machine's last reading."""
    return gold.closed_intervals(load_readings(spark, data_dir))


CLOSED_INTERVALS_SQL = (
    f"SELECT * FROM ({DURATIONS_SQL}) WHERE duration_seconds IS NOT NULL"
)


def split_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading's duration to running, stopped or gap seconds."""
    return gold.split_durations_by_state(load_classified_readings(spark, data_dir))


TIME_LEDGER_SQL = f"""
    SELECT time, tag, value, unit, if(value > 40, 'running', 'stopped') AS status, duration_seconds,
           if(duration_seconds <= 30 AND value > 40, duration_seconds, 0) AS running_seconds,
           if(duration_seconds <= 30 AND value <= 40, duration_seconds, 0) AS stopped_seconds,
           if(duration_seconds > 30, duration_seconds, 0) AS gap_seconds
    FROM ({CLOSED_INTERVALS_SQL})
"""


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum running, stopped and gap seconds per machine."""
    return gold.compute_state_totals(load_classified_readings(spark, data_dir))


STATE_TOTALS_SQL = f"SELECT * EXCLUDE (availability_percent) FROM ({AVAILABILITY_SQL})"


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's running time as a percentage of observed time, reporting collection gaps separately."""
    return gold.availability(load_classified_readings(spark, data_dir))


def availability_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the tag and availability percentage of each machine."""
    return availability(spark, data_dir).select("tag", "availability_percent")


AVAILABILITY_PERCENT_SQL = f"SELECT tag, availability_percent FROM ({AVAILABILITY_SQL})"


def availability_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability from an external event table whose sources report only a few times a day."""
    thresholds = Thresholds(running_above_value=40, gap_seconds=12 * 3600)
    mapping = ColumnMapping(
        time=F.col("ts"),
        tag=F.concat(F.lit("M"), "user_id"),
        value=F.col("value"),
        unit=F.lit("C"),
    )
    return compute_mapped_availability(
        read_table(spark, data_dir, "events"), mapping, thresholds
    ).availability


EVENT_AVAILABILITY_SQL = f"""
    WITH readings AS (
        SELECT ts AS time, 'M' || user_id AS tag, value, 'C' AS unit
        FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
    )
    SELECT tag, {AVAILABILITY_METRICS_SQL}
    FROM (
        SELECT *, CASE WHEN us > 43200e6 THEN 'gap' WHEN value > 40 THEN 'running' ELSE 'stopped' END AS state
        FROM ({READING_DURATIONS_SQL})
    )
    GROUP BY tag
"""
