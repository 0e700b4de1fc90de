"""The full refresh: source to bronze, bronze to silver, silver to gold."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.days import is_in_dates
from shopfloor.functions.rules import status_of
from shopfloor.model import (
    BRONZE_SCHEMA,
    DEFAULT_THRESHOLDS,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    Thresholds,
)
from shopfloor.operators.availability import (
    SUMMARY_SCHEMA,
    availability,
    summarize_by_day,
    build_gold_rows,
    merge_summaries,
)
from shopfloor.operators.readings import (
    enrich_readings,
    normalize_readings,
    with_partition_date,
)
from shopfloor.operators.registry import with_zone
from shopfloor.operators.reports import availability_report
from shopfloor.plans.run_log import RunLog
from shopfloor.session import bounded_tasks
from shopfloor.sources.layer import (
    Layer,
    as_partitioned,
    find_changed_dates,
    gather_if_scattered,
)
from shopfloor.sources.snapshot import Snapshot
from shopfloor.sources.tables import SourceError
from shopfloor.workspace import materialize, new_temp_path, create_empty_df

LOCAL_BRONZE_SCHEMA = f"time_zone STRING, {BRONZE_SCHEMA}"

log = logging.getLogger(__name__)


class Lake:
    """One plant's bronze, silver and gold layers. Gold holds availability and a summary per machine and date."""

    def __init__(
        self, spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str
    ):
        self.spark = spark
        self.bronze = Layer(spark, bronze_path, BRONZE_SCHEMA)
        self.silver = Layer(spark, silver_path, SILVER_SCHEMA)
        self.gold = Snapshot(
            spark,
            gold_path,
            {"days": f"{SUMMARY_SCHEMA}, date DATE", "availability": GOLD_SCHEMA},
        )
        self.report_path = f"{self.gold.folder.path}/report"

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lake":
        """Create a lake whose layers are the bronze, silver and gold subdirectories of ``root``."""
        return cls(spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    def availability(self) -> DataFrame:
        """Read the gold availability table."""
        return self.gold.read("availability")


@dataclass(frozen=True)
class StageCounts:
    """The row count of each refresh stage, or None for a stage that was not reached."""

    bronze: int
    silver: int | None = None
    gold: int | None = None


def refresh(
    source: DataFrame | Callable[[], DataFrame],
    lake: Lake,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    zone: str | None = None,
    run_log_path: str | None = None,
) -> StageCounts:
    """Rebuild all three layers from ``source``. An empty source ends the run and leaves them unchanged.

    Calling this again with the same ``run_log_path`` resumes the run at its first unfinished stage. If ``source`` is
    a callable, it is not invoked once the bronze stage has finished. For ``zone``, see ``write_bronze``.
    """
    run_log = RunLog(lake.spark, run_log_path or new_temp_path(lake.spark, "run-log"))
    readings = None if "bronze" in run_log.finished else _open_source(source)
    bronze_count = run_log.run(
        "bronze", lambda: write_bronze(readings, lake.bronze, zone)
    )
    lake.silver.folder.create()
    if bronze_count == 0:
        log.warning("The source has no readings; silver and gold are left as they are")
        return StageCounts(bronze_count)
    silver_count = run_log.run(
        "silver", lambda: write_silver(lake.bronze, lake.silver, thresholds)
    )
    gold_count = run_log.run("gold", lambda: write_gold(lake))
    return StageCounts(bronze_count, silver_count, gold_count)


def write_bronze(readings: DataFrame, bronze: Layer, zone: str | None = None) -> int:
    """Write a raw copy of ``readings`` to bronze, partitioned by date, and return the row count.

    A new layer derives its dates in time zone ``zone`` (UTC by default). A non-empty layer keeps its time zone and
    rejects a different one.
    """
    bronze.folder.create()
    if zone is not None:
        bronze.choose_zone(zone)
    dated_df = bronze.dated(normalize_readings(readings))
    row_count = 0
    if not dated_df.isEmpty():
        observation = Observation()
        watermark = F.max(F.unix_micros("time")).alias("mark_us")
        row_count = bronze.overwrite_dates(
            dated_df, lambda df: gather_if_scattered(df).observe(observation, watermark)
        )
        bronze.note(**observation.get)
    log.info("bronze: %d readings", row_count)
    return row_count


def write_bronze_by_local_date(
    readings: DataFrame, machines: DataFrame, sites: DataFrame, bronze: Layer
) -> int:
    """Like ``write_bronze``, but partition a ``LOCAL_BRONZE_SCHEMA`` layer by the local date at each machine's site."""
    zoned_df = with_zone(normalize_readings(readings), machines, sites)
    row_count = bronze.overwrite_dates(
        with_partition_date(zoned_df, F.col("time_zone"))
    )
    log.info("bronze: %d readings", row_count)
    return row_count


def write_silver(
    bronze: Layer, silver: Layer, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> int:
    """Overwrite all of silver with the enriched bronze readings, and return the row count read back from silver.

    Silver inherits bronze's time zone. Its thresholds are recorded last, so no downstream job uses a partial rebuild.
    """
    enriched_df = enrich_readings(bronze.read(), thresholds, bronze.zone, by_time=True)
    silver.note(zone=bronze.zone, thresholds=None)
    silver.overwrite_dates(enriched_df, as_partitioned)
    if orphaned_dates := set(silver.dates()) - set(bronze.dates()):
        silver.update(
            create_empty_df(silver.spark, silver.schema),
            replaced=silver.files(orphaned_dates),
        )
    record_silver_lineage(bronze, silver, thresholds)
    row_count = silver.read().count()
    log.info("silver: %d readings", row_count)
    return row_count


def record_silver_lineage(bronze: Layer, silver: Layer, thresholds: Thresholds) -> None:
    """Record that the current silver files were derived from the current bronze files using ``thresholds``."""
    silver.note(
        thresholds=asdict(thresholds),
        bronze_versions=bronze.versions(),
        silver_versions=silver.versions(),
    )


def read_silver_thresholds(silver: Layer) -> Thresholds:
    """The thresholds that a silver layer was built with. Raises ValueError if its last rebuild did not finish."""
    stored_thresholds = silver.notes().get("thresholds", {})
    if stored_thresholds is None:
        raise ValueError(
            f"The last rebuild of the silver at {silver.path} did not finish; run it again"
        )
    return Thresholds(**stored_thresholds)


def write_gold(lake: Lake) -> int:
    """Update gold and the text report from the stored silver, and return the machine count.

    Only the silver partitions that changed since the last call are read. If none changed, nothing is written.
    """
    lineage = {
        "gap_seconds": read_silver_thresholds(lake.silver).gap_seconds,
        "silver_versions": lake.silver.versions(),
    }
    if (previous_lineage := lake.gold.notes()) != lineage:
        changed_dates = find_changed_dates(
            previous_lineage.get("silver_versions", {}), lineage["silver_versions"]
        )
        if previous_lineage.get("gap_seconds") != lineage["gap_seconds"]:
            changed_dates.update(lake.silver.dates())
        daily_df = summarize_by_day(
            lake.silver.read_dates(changed_dates).drop("value"), lineage["gap_seconds"]
        )
        if previous_lineage:
            daily_df = daily_df.unionByName(
                lake.gold.read("days").filter(~is_in_dates(changed_dates))
            )
        tables = {
            "days": daily_df,
            "availability": lambda read_staged: build_gold_rows(
                merge_summaries(read_staged("days"))
            ),
        }
        with bounded_tasks(lake.spark):
            lake.gold.replace(tables, **lineage)
    report_dir = lake.gold.folder / "report"
    report_metadata = report_dir.read_record("_report.json")
    if report_metadata is None or report_metadata["basis"] != lineage:
        observation = Observation()
        lines_df = availability_report(lake.availability()).select("report_line")
        lines_df.observe(observation, F.count("*").alias("machines")).write.mode(
            "overwrite"
        ).text(report_dir.path)
        report_dir.write_record(
            "_report.json", report_metadata := {"basis": lineage, **observation.get}
        )
    log.info(
        "gold: %d machines, reported in %s",
        report_metadata["machines"],
        report_dir.path,
    )
    return report_metadata["machines"]


def reprocess(
    lake: Lake, previous_thresholds: Thresholds, thresholds: Thresholds
) -> DataFrame:
    """Rebuild silver and gold from the stored bronze using new ``thresholds``.

    Returns the new gold table with each machine's ``previous_percent`` and its count of ``changed_statuses``.
    """
    old_silver_df = lake.silver.read()
    status_changed = F.col("status") != status_of(
        F.col("value"), thresholds.running_above_value
    )
    with bounded_tasks(lake.spark):
        old_gold_df = availability(
            old_silver_df.drop("value"), previous_thresholds.gap_seconds
        )
        old_percent_df = old_gold_df.select(
            "tag", F.col("availability_percent").alias("previous_percent")
        )
        change_counts_df = old_silver_df.groupBy("tag").agg(
            F.count_if(status_changed).alias("changed_statuses")
        )
        baseline_df = materialize(old_percent_df.join(change_counts_df, "tag"))
    write_silver(lake.bronze, lake.silver, thresholds)
    write_gold(lake)
    return lake.availability().join(baseline_df, "tag", "left")


def count_layer_rows(lake: Lake) -> DataFrame:
    """Count the rows in bronze and silver, and the machines for which silver yields an availability row."""
    silver_df = lake.silver.read()
    layers = {
        "bronze": lake.bronze.read(),
        "silver": silver_df,
        "gold": silver_df.groupBy("tag").count().filter(F.col("count") > 1),
    }
    bronze_count, silver_count, gold_count = (
        df.agg(F.lit(name).alias("layer"), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )
    return bronze_count.union(silver_count).union(gold_count)


def _open_source(source: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """Return the normalized source readings, fetching one row first to fail fast before anything is written."""
    try:
        readings = normalize_readings(
            source if isinstance(source, DataFrame) else source()
        )
        readings.head()
    except (Py4JJavaError, PySparkException) as error:
        raise SourceError(
            "The source cannot be read as time, tag, value and unit"
        ) from error
    return readings
