"""Queries that build, read, audit and maintain the bronze, silver and gold layers."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.clock import timestamp_literal
from shopfloor.functions.days import epoch_day
from shopfloor.model import DEFAULT_THRESHOLDS, Thresholds
from shopfloor.operators.readings import normalize_readings, with_partition_date
from shopfloor.plans import maintenance, refresh
from shopfloor.plans.dashboard import Dashboard, RecentDashboard
from shopfloor.plans.incremental import loads_of
from shopfloor.queries.common import (
    AVAILABILITY_SQL,
    ENRICHED_SQL,
    AVAILABILITY_METRICS_SQL,
    READING_DURATIONS_SQL,
    SOURCE_WITH_ARRIVALS_SQL,
    READINGS_SQL,
    SILVER_SQL,
    UTC_DATE_SQL,
    create_lake_with_bronze,
    create_lake_with_silver,
    load_source_with_arrivals,
    create_empty_lake,
)
from shopfloor.session import bounded_tasks
from shopfloor.sources.layer import Layer
from shopfloor.sources.tables import read_table
from shopfloor.workspace import materialize, new_temp_path


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the gold rows with each layer's row count."""
    lake = create_empty_lake(spark)
    counts = refresh.refresh(read_table(spark, data_dir, "sensor_readings"), lake)
    count_columns = {
        f"{layer}_rows": F.lit(count).cast("long")
        for layer, count in vars(counts).items()
    }
    return lake.availability().withColumns(count_columns)


REFRESHED_GOLD_SQL = f"""
    SELECT *, (SELECT count(*) FROM sensor_readings) AS bronze_rows,
           (SELECT count(*) FROM sensor_readings) AS silver_rows, count(*) OVER () AS gold_rows
    FROM ({AVAILABILITY_SQL})
"""


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source into a new bronze layer and return the written rows."""
    return create_lake_with_bronze(spark, data_dir).bronze.read()


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the bronze layer and return the written rows."""
    return create_lake_with_silver(spark, data_dir).silver.read()


def read_layer(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 10, 26),
    last: date = date(2026, 11, 1),
) -> DataFrame:
    """Read the silver date partitions from ``first`` to ``last``, inclusive."""
    return create_lake_with_silver(spark, data_dir).silver.read(first, last)


SILVER_WEEK_SQL = (
    f"SELECT * FROM ({SILVER_SQL}) WHERE date BETWEEN '2026-10-26' AND '2026-11-01'"
)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer after a full refresh and a second refresh with an empty source."""
    lake = create_empty_lake(spark)
    source = read_table(spark, data_dir, "sensor_readings")
    refresh.refresh(source, lake)
    refresh.refresh(source.filter(F.lit(False)), lake)
    return refresh.count_layer_rows(lake)


LAYER_COUNTS_SQL = f"""
    SELECT 'bronze' AS layer, count(*) AS row_count FROM sensor_readings
    UNION ALL SELECT 'silver', count(*) FROM sensor_readings
    UNION ALL SELECT 'gold', count(*) FROM ({AVAILABILITY_SQL})
"""


def overwrite_partitions(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2026, 11, 2)
) -> DataFrame:
    """Overwrite bronze partitions from ``since`` onward, rerun with empty input, and summarize by date and tag."""
    bronze = create_lake_with_bronze(spark, data_dir).bronze
    source = load_source_with_arrivals(spark, data_dir)
    refresh.write_bronze(
        source.filter(F.col("time") >= timestamp_literal(since)), bronze
    )
    refresh.write_bronze(source.filter(F.lit(False)), bronze)
    return (
        bronze.read()
        .groupBy("date", "tag")
        .agg(F.count("*").alias("row_count"), *_time_range_aggregates())
    )


OVERWRITTEN_BRONZE_SQL = f"""
    SELECT {UTC_DATE_SQL} AS date, tag, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
    FROM (
        SELECT time, tag FROM sensor_readings
        UNION ALL SELECT time, tag FROM reading_arrivals WHERE time >= '2026-11-02 00:00:00+00'
    )
    GROUP BY ALL
"""


def bronze_by_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by site-local date, and summarize it by time zone and date."""
    bronze = Layer.create(
        spark, new_temp_path(spark, "local-bronze"), refresh.LOCAL_BRONZE_SCHEMA
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "machines", "sites")
    )
    refresh.write_bronze_by_local_date(*tables, bronze)
    return (
        bronze.read()
        .groupBy("time_zone", "date")
        .agg(F.count("*").alias("row_count"), *_time_range_aggregates())
    )


LOCAL_BRONZE_SQL = """
    SELECT coalesce(zones.name, 'UTC') AS time_zone, (time AT TIME ZONE coalesce(zones.name, 'UTC'))::DATE AS date,
           count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
    FROM sensor_readings
    LEFT JOIN machines USING (tag)
    LEFT JOIN sites USING (site_id)
    LEFT JOIN pg_timezone_names() zones ON zones.name = sites.time_zone
    GROUP BY 1, 2
"""


def reprocess_from_bronze(
    spark: SparkSession, data_dir: str, recalibrated: Thresholds = Thresholds(45, 60)
) -> DataFrame:
    """Rebuild silver and gold with the ``recalibrated`` thresholds and return the changes per machine."""
    return refresh.reprocess(
        create_lake_with_silver(spark, data_dir), DEFAULT_THRESHOLDS, recalibrated
    )


REPROCESSED_GOLD_SQL = f"""
    WITH readings AS ({READINGS_SQL}),
    judged AS (
        SELECT *, CASE WHEN us > 60e6 THEN 'gap' WHEN value > 45 THEN 'running' ELSE 'stopped' END AS state
        FROM ({READING_DURATIONS_SQL})
    )
    SELECT * FROM (SELECT tag, {AVAILABILITY_METRICS_SQL} FROM judged GROUP BY tag)
    JOIN (SELECT tag, availability_percent AS previous_percent FROM ({AVAILABILITY_SQL})) USING (tag)
    JOIN (
        SELECT tag, count(*) FILTER (value > 40 AND value <= 45) AS changed_statuses FROM readings GROUP BY tag
    ) USING (tag)
"""


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard panels from the silver layer and return one summary row per panel."""
    dashboard = Dashboard(spark, new_temp_path(spark, "dashboard"))
    dashboard.publish(create_lake_with_silver(spark, data_dir).silver)
    return dashboard.contents()


DASHBOARD_CONTENTS_SQL = f"""
    WITH sizes AS (
        SELECT 1::BIGINT AS current_status, (SELECT count(*) FROM ({AVAILABILITY_SQL})) AS availability,
               count(DISTINCT date_trunc('minute', time)) AS mean_by_minute,
               least(count(*), 10) AS latest_readings, max(time) AS data_as_of
        FROM sensor_readings
    )
    SELECT panel, row_count, data_as_of FROM (SELECT * FROM sizes WHERE availability > 0)
    UNPIVOT (row_count FOR panel IN (current_status, availability, mean_by_minute, latest_readings))
"""


def recent_dashboard(
    spark: SparkSession, data_dir: str, period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Publish the dashboard for the latest ``period`` of silver data and return one row per machine."""
    dashboard = RecentDashboard(spark, new_temp_path(spark, "dashboard"))
    return dashboard.publish(create_lake_with_silver(spark, data_dir).silver, period)


RECENT_OVERVIEW_SQL = f"""
    WITH lasting AS (
        SELECT *, epoch_us(time) AS from_us, epoch_us(max(time) OVER ()) - 86400000000 AS start_us,
               lead(epoch_us(time)) OVER (PARTITION BY tag ORDER BY time, value, unit) AS until_us
        FROM ({SILVER_SQL})
    ),
    totals AS (
        SELECT tag, count(*) FILTER (from_us >= start_us) AS readings,
               count(*) FILTER (from_us >= start_us AND is_gap) AS gap_rows,
               sum(if(status = 'running', us, 0)) AS running_us, sum(if(status = 'stopped', us, 0)) AS stopped_us
        FROM (
            SELECT *, if(until_us - from_us <= 30e6, greatest(until_us - greatest(from_us, start_us), 0), 0) AS us
            FROM lasting
        )
        GROUP BY tag
    )
    SELECT tag, readings, time AS last_time, value, unit, status, gap_rows,
           running_us / 1e6 AS running_seconds, stopped_us / 1e6 AS stopped_seconds,
           if(running_us > 0, running_us / (running_us + stopped_us) * 100, 0) AS availability_percent
    FROM totals JOIN lasting USING (tag) WHERE until_us IS NULL AND readings > 0
"""


def audit_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the arrivals to bronze and report which silver date partitions are stale."""
    lake = _create_lake_with_arrivals(spark, data_dir)
    with bounded_tasks(spark):
        return materialize(maintenance.audit_silver(lake.bronze, lake.silver))


SILVER_AUDIT_SQL = f"""
    WITH stored AS ({SILVER_SQL}), expected AS (WITH readings AS ({SOURCE_WITH_ARRIVALS_SQL}) {ENRICHED_SQL})
    SELECT date, count(*) FILTER (side = 'stored') AS stored_rows,
           count(*) FILTER (side = 'expected') AS expected_rows,
           count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'stale') AS stale_rows,
           missing_rows + stale_rows > 0 AS needs_rebuild
    FROM (
        SELECT date, 'stored' AS side FROM stored
        UNION ALL SELECT date, 'expected' FROM expected
        UNION ALL SELECT date, 'missing' FROM (FROM expected EXCEPT ALL FROM stored)
        UNION ALL SELECT date, 'stale' FROM (FROM stored EXCEPT ALL FROM expected)
    )
    GROUP BY date
"""


def repair_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the arrivals to bronze, rebuild the stale silver partitions, and return all silver rows."""
    lake = _create_lake_with_arrivals(spark, data_dir)
    maintenance.repair_silver(lake.bronze, lake.silver)
    return lake.silver.read()


def compact_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch of arrivals to bronze, compact it, and return row statistics and file counts per date."""
    bronze = create_lake_with_bronze(spark, data_dir).bronze
    for _, batch in loads_of(read_table(spark, data_dir, "reading_arrivals")):
        bronze.append(with_partition_date(normalize_readings(batch)))
    rows = [
        (epoch_day(stats.date), stats.files_before, stats.files_after)
        for stats in maintenance.compact(bronze)
    ]
    file_counts = spark.createDataFrame(
        rows, "date INT, files_before BIGINT, files_after BIGINT"
    )
    file_counts = file_counts.withColumn("date", F.date_from_unix_date("date"))
    count_aggregates = [
        F.count("*").alias("row_count"),
        F.count_distinct("tag").alias("tags"),
    ]
    return (
        bronze.read()
        .groupBy("date")
        .agg(*count_aggregates, *_time_range_aggregates())
        .join(file_counts, "date")
    )


COMPACTED_DATES_SQL = f"""
    SELECT {UTC_DATE_SQL} AS date, count(*) AS row_count, count(DISTINCT tag) AS tags,
           min(time) AS first_time, max(time) AS last_time
    FROM ({SOURCE_WITH_ARRIVALS_SQL}) GROUP BY ALL
"""


def _create_lake_with_arrivals(spark: SparkSession, data_dir: str) -> refresh.Lake:
    lake = create_lake_with_silver(spark, data_dir)
    lake.bronze.append(
        with_partition_date(
            normalize_readings(read_table(spark, data_dir, "reading_arrivals"))
        )
    )
    return lake


def _time_range_aggregates() -> list[Column]:
    return [F.min("time").alias("first_time"), F.max("time").alias("last_time")]
