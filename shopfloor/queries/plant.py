"""Plant-level queries for lines, sites, work orders and downtime reasons."""

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import fleet, production
from shopfloor.operators.availability import summarize_by_machine
from shopfloor.operators.episodes import build_state_spans
from shopfloor.queries.common import (
    AVAILABILITY_SQL,
    EPISODES_SQL,
    AVAILABILITY_METRICS_SQL,
    POINTS_SQL,
    SPANS_SQL,
    load_classified_readings,
    load_readings,
)
from shopfloor.sources.tables import read_table

# Splits each stoppage into segments at the start and end of the machine's downtime notes.
STOPPED_SEGMENTS_SQL = f"""
    WITH stoppages AS (SELECT * FROM ({EPISODES_SQL}) WHERE state = 'stopped'),
    cuts AS (
        SELECT tag, unnest([start_us, end_us]) AS from_us FROM stoppages
        UNION SELECT tag, epoch_us(unnest([started_at, ended_at])) FROM downtime_notes WHERE ended_at IS NOT NULL
    ),
    pieces AS (SELECT *, lead(from_us) OVER (PARTITION BY tag ORDER BY from_us) - from_us AS us FROM cuts)
    SELECT tag, make_timestamptz(from_us) AS time, us FROM pieces
    SEMI JOIN stoppages ON stoppages.tag = pieces.tag AND start_us <= from_us AND from_us < end_us
"""


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up availability to line, site and fleet level, weighted by observed time."""
    machines = read_table(spark, data_dir, "machines")
    return fleet.compute_availability_rollup(
        summarize_by_machine(load_classified_readings(spark, data_dir)), machines
    )


AVAILABILITY_ROLLUP_SQL = f"""
    SELECT CASE grouping(site_id, line_id) WHEN 0 THEN 'line' WHEN 1 THEN 'site' ELSE 'fleet' END AS level,
           site_id, line_id, count(DISTINCT tag) AS machines, {AVAILABILITY_METRICS_SQL}
    FROM ({SPANS_SQL}) LEFT JOIN machines USING (tag) GROUP BY ROLLUP (site_id, line_id) HAVING count(*) > 0
"""


def worst_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five machines by downtime at each site."""
    machines = read_table(spark, data_dir, "machines")
    sites = read_table(spark, data_dir, "sites")
    return fleet.rank_machines_by_downtime(
        summarize_by_machine(load_classified_readings(spark, data_dir)), machines, sites
    )


WORST_MACHINES_SQL = f"""
    SELECT site_id, (row_number() OVER (site ORDER BY stopped_seconds DESC, tag))::INT AS position, site_name, tag,
           stopped_seconds, stopped_seconds / sum(stopped_seconds) OVER site * 100 AS site_share_percent,
           availability_percent
    FROM ({AVAILABILITY_SQL}) JOIN machines USING (tag) JOIN sites USING (site_id) WHERE stopped_seconds > 0
    WINDOW site AS (PARTITION BY site_id) QUALIFY position <= 5
"""


def line_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability per line, treating a line as stopped when any of its machines is stopped."""
    return fleet.compute_line_availability(
        build_state_spans(load_readings(spark, data_dir)),
        read_table(spark, data_dir, "machines"),
    )


LINE_AVAILABILITY_SQL = f"""
    WITH changes AS (
        SELECT line_id, state, unnest([start_us, end_us]) AS at_us, unnest([1, -1]) AS step
        FROM ({SPANS_SQL}) JOIN machines USING (tag) WHERE line_id IS NOT NULL AND state <> 'gap'
    ),
    counts AS (
        SELECT DISTINCT line_id, at_us, sum(if(state = 'running', step, 0)) OVER w AS running,
               sum(if(state = 'stopped', step, 0)) OVER w AS stopped
        FROM changes WINDOW w AS (PARTITION BY line_id ORDER BY at_us)
    ),
    pieces AS (
        SELECT *, CASE WHEN stopped > 0 THEN 'stopped' WHEN running > 0 THEN 'running' END AS state,
               lead(at_us) OVER (PARTITION BY line_id ORDER BY at_us) - at_us AS us
        FROM counts
    )
    SELECT * EXCLUDE (gap_seconds)
    FROM (SELECT line_id, {AVAILABILITY_METRICS_SQL}, max(stopped)::BIGINT AS peak_stopped FROM pieces GROUP BY line_id)
"""


def order_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) for each closed work order."""
    orders = read_table(spark, data_dir, "work_orders")
    reports = read_table(spark, data_dir, "production_reports")
    return production.compute_order_oee(
        build_state_spans(load_readings(spark, data_dir)), orders, reports
    )


ORDER_OEE_SQL = f"""
    WITH measured AS (
        SELECT order_id, {AVAILABILITY_METRICS_SQL}
        FROM (
            SELECT order_id, state, least(end_us, epoch_us(ended_at)) - greatest(start_us, epoch_us(started_at)) AS us
            FROM work_orders JOIN ({EPISODES_SQL}) USING (tag)
        )
        WHERE us > 0 GROUP BY order_id
    ),
    booked AS (
        SELECT order_id, sum(good_qty) AS good, sum(scrap_qty) AS scrap
        FROM (SELECT DISTINCT * FROM production_reports) GROUP BY order_id
    )
    SELECT order_id, tag, coalesce(running_seconds, 0) AS running_seconds,
           coalesce(stopped_seconds, 0) AS stopped_seconds,
           coalesce(good, 0)::BIGINT AS good_qty, coalesce(scrap, 0)::BIGINT AS scrap_qty,
           coalesce(availability_percent, 0) / 100 AS availability,
           ideal_cycle_seconds::DOUBLE * (good_qty + scrap_qty) / nullif(running_seconds, 0) AS performance,
           if(good_qty + scrap_qty > 0, good_qty / (good_qty + scrap_qty), NULL) AS quality,
           availability * performance * quality AS oee
    FROM work_orders LEFT JOIN measured USING (order_id) LEFT JOIN booked USING (order_id)
    WHERE ended_at > started_at
"""


def downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank downtime reasons by measured stopped time, descending, including unreported downtime."""
    notes = read_table(spark, data_dir, "downtime_notes")
    return production.compute_downtime_pareto(
        build_state_spans(load_readings(spark, data_dir)), notes
    )


DOWNTIME_PARETO_SQL = f"""
    WITH explained AS (
        SELECT piece.tag, us,
               if(note_id IS NULL, 'unreported', coalesce(nullif(lower(trim(reason, ' ')), ''), 'unclassified'))
                   AS reason
        FROM ({STOPPED_SEGMENTS_SQL}) piece
        LEFT JOIN downtime_notes note ON note.tag = piece.tag AND started_at <= time AND time < ended_at
        QUALIFY row_number() OVER (PARTITION BY piece.tag, time ORDER BY note_id DESC) = 1
    )
    SELECT reason, (row_number() OVER ranking)::INT AS position, sum(us) / 1e6 AS stopped_seconds,
           count(DISTINCT tag) AS machines, sum(us) / sum(sum(us)) OVER () * 100 AS share_percent,
           sum(sum(us)) OVER ranking / sum(sum(us)) OVER () * 100 AS cumulative_percent
    FROM explained GROUP BY reason WINDOW ranking AS (ORDER BY sum(us) DESC, reason)
"""


def planned_stop_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability per machine, excluding planned stops from downtime."""
    notes = read_table(spark, data_dir, "downtime_notes")
    return production.compute_planned_stop_availability(
        build_state_spans(load_readings(spark, data_dir)), notes
    )


PLANNED_STOP_AVAILABILITY_SQL = f"""
    WITH planned AS (
        SELECT tag, sum(us) AS planned_us FROM ({STOPPED_SEGMENTS_SQL}) piece
        SEMI JOIN downtime_notes note
          ON note.tag = piece.tag AND is_planned AND started_at <= time AND time < ended_at
        GROUP BY tag
    )
    SELECT tag, sum(if(state = 'running', us, 0)) / 1e6 AS running_seconds,
           coalesce(planned_us, 0) / 1e6 AS planned_stop_seconds,
           (sum(if(state = 'stopped', us, 0)) - coalesce(planned_us, 0)) / 1e6 AS unplanned_stop_seconds,
           coalesce(running_seconds / nullif(running_seconds + unplanned_stop_seconds, 0) * 100, 0)
               AS availability_percent
    FROM ({SPANS_SQL}) LEFT JOIN planned USING (tag) GROUP BY tag, planned_us
"""


def production_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each production report to its machine's latest measured status as of the report time."""
    orders = read_table(spark, data_dir, "work_orders")
    reports = read_table(spark, data_dir, "production_reports")
    return production.check_production_status(
        reports, orders, load_readings(spark, data_dir)
    )


PRODUCTION_STATUS_SQL = f"""
    WITH reports AS (
        SELECT DISTINCT report_id, reported_at, tag FROM production_reports LEFT JOIN work_orders USING (order_id)
    )
    SELECT reports.*, make_timestamptz(start_us) AS reading_time, value,
           if(epoch_us(reported_at) - start_us <= 30e6, if(value > 40, 'running', 'stopped'), 'no_data') AS status
    FROM reports ASOF LEFT JOIN ({POINTS_SQL}) point ON point.tag = reports.tag AND start_us <= epoch_us(reported_at)
"""
