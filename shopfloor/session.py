"""SparkSession setup and recommended configuration for the shopfloor jobs."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Incremental and iterative jobs run the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

# Approximate number of readings one task can sort in memory, at about 150 bytes each.
MAX_TASK_ROWS_KEY = "spark.shopfloor.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 2_000_000

# Compressed size of one reading, in storage and in a shuffle.
STORED_ROW_BYTES = 4
SHUFFLED_ROW_BYTES = 12


def build_session(
    app_name: str = "shopfloor", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of readings per task."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, str(DEFAULT_MAX_TASK_ROWS)))


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily size partitions so that each task processes about ``get_max_task_rows`` readings.

    Spark sizes tasks by compressed bytes. Readings compress so well that sorts spill at the default partition sizes.
    The overrides apply to the whole session, so concurrent jobs should each use their own session.
    """
    max_rows = get_max_task_rows(spark)
    size_settings = {
        "spark.sql.files.maxPartitionBytes": max_rows * STORED_ROW_BYTES,
        "spark.sql.files.openCostInBytes": max_rows * STORED_ROW_BYTES // 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_rows
        * SHUFFLED_ROW_BYTES,
    }
    with ExitStack() as stack:
        for name, size in size_settings.items():
            stack.enter_context(setting(spark, name, str(size)))
        yield
