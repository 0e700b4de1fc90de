"""Queries for availability over time: by period, by shift, and as a trend."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import periods
from shopfloor.operators.episodes import build_state_spans
from shopfloor.plans import marts
from shopfloor.queries.common import (
    EPISODES_SQL,
    AVAILABILITY_METRICS_SQL,
    SPANS_SQL,
    load_readings,
)
from shopfloor.sources.tables import read_table
from shopfloor.workspace import new_temp_path

OBSERVED_HOURS_SQL = f"""
    SELECT tag, hour, sum(if(state = 'running', piece, 0)) AS running, sum(piece) AS observed
    FROM (
        SELECT *, least(end_us, epoch_us(hour) + 3600000000) - greatest(start_us, epoch_us(hour)) AS piece
        FROM (
            SELECT *, date_trunc('hour', make_timestamptz(start_us)) + to_hours(unnest([0, 1])) AS hour
            FROM ({SPANS_SQL}) WHERE state <> 'gap'
        )
    )
    WHERE piece > 0 GROUP BY ALL
"""

OBSERVED_DAYS_SQL = f"""
    SELECT *, running / observed * 100 AS percent
    FROM (
        SELECT tag, (hour AT TIME ZONE 'UTC')::DATE AS date, sum(running) AS running, sum(observed) AS observed
        FROM ({OBSERVED_HOURS_SQL}) GROUP BY ALL
    )
"""


def availability_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 10, 26),
    end: datetime = datetime(2026, 11, 2),
) -> DataFrame:
    """Compute availability per machine from ``start`` (inclusive) to ``end`` (exclusive)."""
    return periods.compute_availability_in_range(
        load_readings(spark, data_dir), start, end
    )


WEEK_AVAILABILITY_SQL = f"""
    SELECT tag, {AVAILABILITY_METRICS_SQL}
    FROM (
        SELECT tag, state, least(end_us, epoch_us(TIMESTAMP '2026-11-02'))
                           - greatest(start_us, epoch_us(TIMESTAMP '2026-10-26')) AS us
        FROM ({SPANS_SQL})
    )
    WHERE us > 0 GROUP BY tag
"""


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write availability per machine and site-local date, and return the written rows."""
    machines = read_table(spark, data_dir, "machines")
    sites = read_table(spark, data_dir, "sites")
    spans = build_state_spans(load_readings(spark, data_dir))
    return marts.write_daily_availability(
        spans, machines, sites, new_temp_path(spark, "daily")
    ).read()


DAILY_AVAILABILITY_SQL = f"""
    WITH zoned AS (
        SELECT tag, state, start_us, end_us, coalesce(zones.name, 'UTC') AS zone
        FROM ({EPISODES_SQL})
        LEFT JOIN machines USING (tag)
        LEFT JOIN sites USING (site_id)
        LEFT JOIN pg_timezone_names() zones ON zones.name = sites.time_zone
    ),
    days AS (
        SELECT *, unnest(generate_series(
            timezone(zone, make_timestamptz(start_us))::DATE, timezone(zone, make_timestamptz(end_us))::DATE,
            INTERVAL 1 DAY
        )) AS midnight
        FROM zoned
    ),
    pieces AS (
        SELECT *, least(end_us, epoch_us(timezone(zone, midnight + INTERVAL 1 DAY)))
                  - greatest(start_us, epoch_us(timezone(zone, midnight))) AS us
        FROM days
    )
    SELECT tag, midnight::DATE AS date, {AVAILABILITY_METRICS_SQL} FROM pieces WHERE us > 0 GROUP BY tag, date
"""


def shift_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability per machine for each shift at its site."""
    machines = read_table(spark, data_dir, "machines")
    shifts = read_table(spark, data_dir, "shift_calendar")
    return periods.compute_shift_availability(
        build_state_spans(load_readings(spark, data_dir)), machines, shifts
    )


SHIFT_AVAILABILITY_SQL = f"""
    SELECT tag, shift_id, shift_name, {AVAILABILITY_METRICS_SQL},
           sum(if(state = 'gap', 0, us)) / shift_us * 100 AS coverage_percent
    FROM (
        SELECT tag, shift_id, shift_name, state, epoch_us(ends_at) - epoch_us(starts_at) AS shift_us,
               least(end_us, epoch_us(ends_at)) - greatest(start_us, epoch_us(starts_at)) AS us
        FROM ({EPISODES_SQL}) JOIN machines USING (tag) JOIN shift_calendar USING (site_id)
    )
    WHERE us > 0 GROUP BY tag, shift_id, shift_name, shift_us
"""


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and trailing 24-hour availability per machine."""
    return periods.compute_rolling_availability(
        build_state_spans(load_readings(spark, data_dir))
    )


ROLLING_AVAILABILITY_SQL = f"""
    SELECT tag, hour, observed / 1e6 AS observed_seconds, running / observed * 100 AS availability_percent,
           sum(observed) OVER w / 1e6 AS trailing_observed_seconds,
           sum(running) OVER w / sum(observed) OVER w * 100 AS trailing_percent
    FROM ({OBSERVED_HOURS_SQL})
    WINDOW w AS (PARTITION BY tag ORDER BY hour RANGE INTERVAL 23 HOURS PRECEDING)
"""


def availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of each machine's availability, in percentage points per day."""
    return periods.compute_availability_trend(
        build_state_spans(load_readings(spark, data_dir))
    )


AVAILABILITY_TREND_SQL = f"""
    SELECT * REPLACE (if(abs(slope_per_day) < 1e-9, 0, slope_per_day) AS slope_per_day)
    FROM (
        SELECT tag, count(*) AS observed_days, min(date) AS first_date, max(date) AS last_date,
               avg(percent) AS mean_percent, regr_slope(percent, date - DATE '1970-01-01') AS slope_per_day
        FROM ({OBSERVED_DAYS_SQL}) GROUP BY tag HAVING count(*) >= 3
    )
"""


def availability_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return alerts for days when a machine's availability fell well below its prior 7-day baseline."""
    return marts.write_drop_alerts(
        build_state_spans(load_readings(spark, data_dir)),
        new_temp_path(spark, "alerts"),
    ).read()


AVAILABILITY_DROPS_SQL = f"""
    SELECT tag, date, percent AS availability_percent, usual_running / usual_observed * 100 AS baseline_percent,
           baseline_percent - percent AS drop_points
    FROM (
        SELECT *, sum(running) OVER w AS usual_running, sum(observed) OVER w AS usual_observed,
               count(*) OVER w AS usual_days
        FROM ({OBSERVED_DAYS_SQL})
        WINDOW w AS (
            PARTITION BY tag ORDER BY date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
    )
    WHERE usual_days >= 3
      AND 100 * (usual_running * observed - running * usual_observed) >= 15 * observed * usual_observed
"""
