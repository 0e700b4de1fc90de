"""Queries for tuning thresholds and measuring their effect on availability."""

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import calibration, sketches, thresholds
from shopfloor.plans import marts
from shopfloor.queries.common import (
    AVAILABILITY_METRICS_SQL,
    READING_DURATIONS_SQL,
    POINTS_SQL,
    READINGS_SQL,
    SPANS_SQL,
    load_readings,
)
from shopfloor.sources.tables import read_table
from shopfloor.workspace import new_temp_path

THRESHOLD_SETTINGS_SQL = """
    SELECT tag, effective_from, coalesce(running_above_value, 40) AS above, coalesce(gap_seconds, 30) AS gap
    FROM threshold_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY tag, effective_from)
"""


def threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each machine's thresholds (SCD Type 2)."""
    changes_df = read_table(spark, data_dir, "threshold_changes")
    return marts.write_threshold_history(
        changes_df, new_temp_path(spark, "threshold-history")
    )


THRESHOLD_HISTORY_SQL = f"""
    WITH changed AS (
        FROM ({THRESHOLD_SETTINGS_SQL})
        QUALIFY lag((above, gap)) OVER (PARTITION BY tag ORDER BY effective_from) IS DISTINCT FROM (above, gap)
    )
    SELECT tag, (row_number() OVER w)::INT AS version, effective_from AS valid_from,
           lead(effective_from) OVER w AS valid_to, above::DOUBLE AS running_above_value,
           gap::DOUBLE AS gap_seconds, valid_to IS NULL AS is_current
    FROM changed WINDOW w AS (PARTITION BY tag ORDER BY effective_from)
"""


def availability_own_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability using the per-machine thresholds in effect at the time of each reading."""
    changes_df = read_table(spark, data_dir, "threshold_changes")
    return thresholds.compute_availability_with_machine_thresholds(
        load_readings(spark, data_dir), changes_df
    )


MACHINE_THRESHOLD_AVAILABILITY_SQL = f"""
    WITH readings AS ({READINGS_SQL})
    SELECT tag, {AVAILABILITY_METRICS_SQL}
    FROM (
        SELECT reading.tag, us,
               CASE WHEN us / 1e6 > coalesce(gap, 30) THEN 'gap'
                    WHEN value > coalesce(above, 40) THEN 'running' ELSE 'stopped' END AS state
        FROM ({READING_DURATIONS_SQL}) reading
        ASOF LEFT JOIN ({THRESHOLD_SETTINGS_SQL}) setting ON setting.tag = reading.tag AND effective_from <= time
    )
    GROUP BY tag
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's availability over a grid of candidate thresholds."""
    return thresholds.sweep_thresholds(load_readings(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
    WITH readings AS ({READINGS_SQL}),
    tried AS (
        SELECT *, unnest([15, 30, 60, 300]) AS gap_limit
        FROM (SELECT tag, value, us, unnest([30, 35, 40, 45, 50]) AS running_above FROM ({READING_DURATIONS_SQL}))
    )
    SELECT tag, running_above, gap_limit, {AVAILABILITY_METRICS_SQL}
    FROM (
        SELECT *, CASE WHEN us > gap_limit * 1e6 THEN 'gap'
                       WHEN value > running_above THEN 'running' ELSE 'stopped' END AS state
        FROM tried
    )
    GROUP BY tag, running_above, gap_limit
"""


def hysteresis_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability with hysteresis, so that noise around the threshold does not flip the status."""
    return thresholds.compute_hysteresis_availability(load_readings(spark, data_dir))


HYSTERESIS_AVAILABILITY_SQL = f"""
    WITH decided AS (
        SELECT *, coalesce(start_us - lag(start_us) OVER (PARTITION BY tag ORDER BY start_us) <= 30e6, false)
                      AS adjoins,
               if(value > 42 OR value <= 38 OR NOT adjoins, if(value > 40, 'running', 'stopped'), NULL) AS decision
        FROM ({POINTS_SQL})
    ),
    carried AS (
        SELECT *, last_value(decision IGNORE NULLS) OVER (PARTITION BY tag ORDER BY start_us) AS status FROM decided
    ),
    judged AS (
        SELECT tag, end_us - start_us AS us, CASE WHEN us > 30e6 THEN 'gap' WHEN us > 0 THEN status END AS state,
               adjoins AND status <> lag(status) OVER (PARTITION BY tag ORDER BY start_us) AS changed
        FROM carried
    )
    SELECT tag, {AVAILABILITY_METRICS_SQL}, count(*) FILTER (changed) AS state_changes FROM judged GROUP BY tag HAVING count(*) > 1
"""


def threshold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each machine's values and sampling intervals."""
    return calibration.profile_thresholds(load_readings(spark, data_dir))


THRESHOLD_PROFILE_SQL = f"""
    SELECT * FROM (
        SELECT tag, count(*) AS readings, quantile_cont(value, 0.05) AS value_p05,
               quantile_cont(value, 0.5) AS value_p50, quantile_cont(value, 0.95) AS value_p95
        FROM ({READINGS_SQL}) GROUP BY tag
    )
    LEFT JOIN (
        SELECT tag, quantile_cont(us / 1e6, 0.5) AS interval_p50, quantile_cont(us / 1e6, 0.95) AS interval_p95,
               max(us / 1e6) FILTER (state <> 'gap') AS longest_normal,
               min(us / 1e6) FILTER (state = 'gap') AS shortest_gap
        FROM ({SPANS_SQL}) GROUP BY tag
    ) USING (tag)
"""


def calibrate_value_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's value threshold as the midpoint of its idle and running levels."""
    return calibration.calibrate_value_thresholds(
        read_table(spark, data_dir, "sensor_readings")
    )


def running_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's baseline running level and spread, excluding outliers."""
    return calibration.compute_running_baseline(
        read_table(spark, data_dir, "sensor_readings")
    )


def approx_threshold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value percentiles per machine kind and unit."""
    return sketches.estimate_value_percentiles(
        load_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


def approx_collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily summaries and use them to estimate daily and weekly collection coverage."""
    summaries = marts.write_coverage_summaries(
        load_readings(spark, data_dir), new_temp_path(spark, "coverage")
    )
    return sketches.estimate_collection_coverage(summaries.read())


def approx_busiest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most frequent sensor tags (heavy hitters), with approximate counts."""
    return sketches.find_frequent_tags(load_readings(spark, data_dir))
