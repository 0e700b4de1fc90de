"""Queries for stoppages and collection gaps: episodes, reliability metrics, root causes and incidents."""

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import episodes, incidents, reliability
from shopfloor.queries.common import EPISODES_SQL, POINTS_SQL, SPANS_SQL, load_readings
from shopfloor.sources.tables import read_table


def gap_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection gap with the machine's status before and after it."""
    return episodes.build_gap_episodes(load_readings(spark, data_dir))


GAP_EPISODES_SQL = f"""
    SELECT tag, make_timestamptz(start_us) AS gap_start, make_timestamptz(end_us) AS gap_end,
           (end_us - start_us) / 1e6 AS gap_seconds, if(value > 40, 'running', 'stopped') AS status_before,
           if(lead(value) OVER (PARTITION BY tag ORDER BY start_us) > 40, 'running', 'stopped') AS status_after
    FROM ({POINTS_SQL}) QUALIFY gap_seconds > 30
"""


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's contiguous running and stopped episodes."""
    return episodes.build_state_episodes(load_readings(spark, data_dir))


STATE_EPISODES_SQL = f"""
    SELECT tag, make_timestamptz(start_us) AS started_at, make_timestamptz(end_us) AS ended_at, state,
           us / 1e6 AS seconds, state_after AS ended_by
    FROM ({EPISODES_SQL}) WHERE state <> 'gap'
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported the same value."""
    return episodes.find_stuck_sensors(read_table(spark, data_dir, "sensor_readings"))


STUCK_SENSORS_SQL = f"""
    WITH opened AS (
        SELECT *, if(lag(value) OVER w = value AND start_us - lag(start_us) OVER w <= 30e6, 0, 1) AS opens
        FROM ({POINTS_SQL}) WINDOW w AS (PARTITION BY tag ORDER BY start_us)
    )
    SELECT tag, make_timestamptz(min(start_us)) AS started_at, make_timestamptz(max(start_us)) AS ended_at,
           count(*) AS points, value, if(value > 40, 'running', 'stopped') AS status
    FROM (SELECT *, sum(opens) OVER (PARTITION BY tag ORDER BY start_us) AS stretch FROM opened)
    GROUP BY tag, stretch, value HAVING count(*) >= 10
"""


def mtbf_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures (MTBF) and mean time to repair (MTTR) per machine."""
    return reliability.compute_mtbf_mttr(
        episodes.build_episodes(load_readings(spark, data_dir))
    )


MTBF_MTTR_SQL = f"""
    SELECT tag, sum(if(state = 'running', us, 0)) / 1e6 AS running_seconds,
           sum(if(state = 'stopped', us, 0)) / 1e6 AS stopped_seconds,
           count(*) FILTER (state = 'running' AND next_state = 'stopped') AS failures,
           count(*) FILTER (state = 'stopped' AND next_state = 'running') AS repairs,
           running_seconds / nullif(failures, 0) AS mtbf_seconds, stopped_seconds / nullif(repairs, 0) AS mttr_seconds
    FROM (SELECT *, lead(state) OVER (PARTITION BY tag ORDER BY start_us) AS next_state FROM ({SPANS_SQL}))
    GROUP BY tag
"""


def run_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability at each horizon after a restart, per machine kind."""
    machines = read_table(spark, data_dir, "machines")
    return reliability.estimate_run_survival(
        episodes.build_episodes(load_readings(spark, data_dir)), machines
    )


RUN_SURVIVAL_SQL = f"""
    WITH lengths AS (
        SELECT coalesce(kind, 'unknown') AS kind, us, count(*) AS runs,
               count(*) FILTER (state_after = 'stopped') AS failed
        FROM ({EPISODES_SQL}) LEFT JOIN machines USING (tag)
        WHERE state = 'running' AND state_before = 'stopped' GROUP BY ALL
    ),
    life_table AS (SELECT *, sum(runs) OVER (PARTITION BY kind ORDER BY us DESC) AS lasting FROM lengths)
    SELECT kind, horizon_seconds, sum(if(us >= horizon_seconds * 1e6, runs, 0))::BIGINT AS at_risk,
           sum(if(us <= horizon_seconds * 1e6, failed, 0))::BIGINT AS failures,
           product(if(us <= horizon_seconds * 1e6, 1 - failed / lasting, 1)) AS survival
    FROM (SELECT *, unnest([30, 60, 120, 300, 600, 1800]) AS horizon_seconds FROM life_table) GROUP BY ALL
"""


def stoppage_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stoppage upstream through the material flow to its root-cause stoppage."""
    machines = read_table(spark, data_dir, "machines")
    return incidents.find_stoppage_root_causes(
        episodes.build_episodes(load_readings(spark, data_dir)), machines
    )


ROOT_CAUSES_SQL = f"""
    WITH RECURSIVE stoppages AS MATERIALIZED (SELECT * FROM ({EPISODES_SQL}) WHERE state = 'stopped'),
    parents AS MATERIALIZED (
        SELECT child.tag, child.start_us, parent.tag AS parent_tag, parent.start_us AS parent_us
        FROM stoppages child
        JOIN machines USING (tag)
        JOIN stoppages parent
          ON parent.tag = upstream_tag AND parent.start_us < child.start_us AND parent.end_us > child.start_us
    ),
    ancestors AS (
        SELECT tag, start_us, us, tag AS root_tag, start_us AS root_us, 0 AS depth FROM stoppages
        UNION ALL
        SELECT a.tag, a.start_us, us, parent_tag, parent_us, depth + 1
        FROM ancestors a JOIN parents p ON p.tag = root_tag AND p.start_us = root_us
    )
    SELECT tag, make_timestamptz(start_us) AS started_at, us / 1e6 AS seconds, root_tag,
           make_timestamptz(root_us) AS root_started_at, depth
    FROM ancestors QUALIFY depth = max(depth) OVER (PARTITION BY tag, start_us)
"""


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collector outages: periods with no readings from any machine on a line."""
    return incidents.find_collector_outages(
        load_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


COLLECTOR_OUTAGES_SQL = """
    WITH pooled AS (
        SELECT DISTINCT line_id, time,
               count(DISTINCT tag) OVER (w RANGE BETWEEN 30000000 PRECEDING AND CURRENT ROW) AS heard_before,
               count(DISTINCT tag) OVER (w RANGE BETWEEN CURRENT ROW AND 30000000 FOLLOWING) AS heard_after
        FROM sensor_readings JOIN machines USING (tag) WHERE line_id IS NOT NULL
        WINDOW w AS (PARTITION BY line_id ORDER BY epoch_us(time))
    )
    SELECT line_id, time AS outage_start, lead(time) OVER in_order AS outage_end,
           (epoch_us(outage_end) - epoch_us(time)) / 1e6 AS outage_seconds,
           heard_before AS machines_before, lead(heard_after) OVER in_order AS machines_after
    FROM pooled WINDOW in_order AS (PARTITION BY line_id ORDER BY time) QUALIFY outage_seconds > 30
"""


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each gap to an incident, grouping gaps across machines that have similar start and end times."""
    return incidents.group_gaps_into_incidents(
        episodes.find_gaps(load_readings(spark, data_dir))
    )


OUTAGE_INCIDENTS_SQL = f"""
    WITH RECURSIVE gaps AS MATERIALIZED (
        SELECT tag, start_us, end_us, row_number() OVER (ORDER BY start_us, tag) AS id
        FROM ({SPANS_SQL}) WHERE state = 'gap'
    ),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM gaps a JOIN gaps b
        ON b.start_us BETWEEN a.start_us - 15000000 AND a.start_us + 15000000 AND abs(b.end_us - a.end_us) <= 15e6
    ),
    reach AS (SELECT id, id AS other FROM gaps UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other),
    incidents AS (
        SELECT reach.id, min(other) AS earliest, count(DISTINCT tag) AS incident_machines
        FROM reach JOIN gaps ON gaps.id = other GROUP BY reach.id
    )
    SELECT gap.tag, make_timestamptz(gap.start_us) AS gap_start, make_timestamptz(gap.end_us) AS gap_end,
           make_timestamptz(origin.start_us) AS incident_start, origin.tag AS incident_tag, incident_machines
    FROM gaps gap JOIN incidents USING (id) JOIN gaps origin ON origin.id = earliest
"""
