"""Input loaders and reference SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from shopfloor.model import READING_COLUMNS
from shopfloor.operators.readings import classify_status, normalize_readings
from shopfloor.plans.refresh import Lake, write_bronze, write_silver
from shopfloor.sources.tables import read_table
from shopfloor.workspace import new_temp_path


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source readings with values cast to double."""
    return normalize_readings(read_table(spark, data_dir, "sensor_readings"))


def load_classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source readings and add status, the only derived silver column that most consumers need."""
    return classify_status(load_readings(spark, data_dir))


def load_source_with_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the source readings and all logged arrivals."""
    arrivals = read_table(spark, data_dir, "reading_arrivals").select(*READING_COLUMNS)
    return read_table(spark, data_dir, "sensor_readings").union(arrivals)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create a lake in the shared workspace with no layers written yet."""
    return Lake.under(spark, new_temp_path(spark, "lake"))


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and write the source readings to bronze."""
    lake = create_empty_lake(spark)
    write_bronze(read_table(spark, data_dir, "sensor_readings"), lake.bronze)
    return lake


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and build bronze and silver from the source readings."""
    lake = create_lake_with_bronze(spark, data_dir)
    write_silver(lake.bronze, lake.silver)
    return lake


READINGS_SQL = "SELECT time, tag, value::DOUBLE AS value, unit FROM sensor_readings"

ARRIVED_READINGS_SQL = (
    "SELECT time, tag, value::DOUBLE AS value, unit FROM reading_arrivals"
)

SOURCE_WITH_ARRIVALS_SQL = f"{READINGS_SQL} UNION ALL {ARRIVED_READINGS_SQL}"

UTC_DATE_SQL = "(time AT TIME ZONE 'UTC')::DATE"

# Builds silver rows. Expects a relation named `readings`.
ENRICHED_SQL = f"""
    SELECT time, tag, value, unit,
           (epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY tag ORDER BY time, value, unit)) / 1e6
               AS interval_seconds,
           coalesce(interval_seconds > 30, false) AS is_gap,
           if(value > 40, 'running', 'stopped') AS status,
           {UTC_DATE_SQL} AS date
    FROM readings
"""

SILVER_SQL = f"WITH readings AS ({READINGS_SQL}) {ENRICHED_SQL}"

# Deduplicates readings by (tag, time), keeping the maximum value, and adds the tag's next timestamp.
POINTS_SQL = """
    SELECT tag, epoch_us(time) AS start_us, max(value)::DOUBLE AS value,
           lead(epoch_us(time)) OVER (PARTITION BY tag ORDER BY time) AS end_us
    FROM sensor_readings GROUP BY tag, time
"""

SPANS_SQL = f"""
    SELECT *, end_us - start_us AS us,
           CASE WHEN us > 30e6 THEN 'gap' WHEN value > 40 THEN 'running' ELSE 'stopped' END AS state
    FROM ({POINTS_SQL}) WHERE end_us IS NOT NULL
"""

EPISODES_SQL = f"""
    SELECT *, end_us - start_us AS us, lag(state) OVER w AS state_before, lead(state) OVER w AS state_after
    FROM (
        SELECT tag, state, min(start_us) AS start_us, max(end_us) AS end_us
        FROM (
            SELECT *, row_number() OVER (PARTITION BY tag ORDER BY start_us)
                      - row_number() OVER (PARTITION BY tag, state ORDER BY start_us) AS island
            FROM ({SPANS_SQL})
        )
        GROUP BY tag, state, island
    )
    WINDOW w AS (PARTITION BY tag ORDER BY start_us)
"""

# Aggregates for the four availability metrics. Expects columns `state` and `us` (duration in microseconds).
AVAILABILITY_METRICS_SQL = """
    sum(if(state = 'running', us, 0)) / 1e6 AS running_seconds,
    sum(if(state = 'stopped', us, 0)) / 1e6 AS stopped_seconds,
    sum(if(state = 'gap', us, 0)) / 1e6 AS gap_seconds,
    coalesce(running_seconds / nullif(running_seconds + stopped_seconds, 0) * 100, 0) AS availability_percent
"""

# Adds the microseconds until the next reading and drops each tag's last row. Expects a relation named `readings`.
READING_DURATIONS_SQL = """
    SELECT *, lead(epoch_us(time)) OVER (PARTITION BY tag ORDER BY time, value NULLS FIRST, unit)
              - epoch_us(time) AS us
    FROM readings QUALIFY us IS NOT NULL
"""

# Builds gold rows. Expects a relation named `readings`.
GOLD_SQL = f"""
    SELECT tag, {AVAILABILITY_METRICS_SQL}
    FROM (
        SELECT *, CASE WHEN us > 30e6 THEN 'gap' WHEN value > 40 THEN 'running' ELSE 'stopped' END AS state
        FROM ({READING_DURATIONS_SQL})
    )
    GROUP BY tag
"""

AVAILABILITY_SQL = f"WITH readings AS ({READINGS_SQL}) {GOLD_SQL}"
