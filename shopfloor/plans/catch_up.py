"""Propagate new, late or corrected readings to gold, at a cost proportional to the affected dates.

These jobs keep no log of pending work. Each layer is compared with its upstream layer: first by file names, then by
checksums of the dates whose files changed. Whatever wrote to bronze, and wherever an earlier run stopped, the next
run does only the remaining work. The jobs preserve the time zone and thresholds of the stored layers.
"""

import logging
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.days import Day, as_day, collect_date_strings, is_in_dates
from shopfloor.model import BRONZE_SCHEMA, Thresholds
from shopfloor.operators.quality import compare_checksums_by_date, compare_by_date
from shopfloor.operators.readings import enrich_readings, normalize_readings
from shopfloor.plans.incremental import (
    DEFAULT_LOOKBACK,
    Source,
    extract_increment,
    renewed_dates,
)
from shopfloor.plans.refresh import (
    Lake,
    StageCounts,
    record_silver_lineage,
    read_silver_thresholds,
    write_gold,
)
from shopfloor.session import bounded_tasks
from shopfloor.sources.layer import (
    Layer,
    as_partitioned,
    find_changed_dates,
    gather_if_scattered,
)
from shopfloor.workspace import (
    materialize,
    materialize_with_metric,
    new_temp_path,
    scratch_space,
)

log = logging.getLogger(__name__)


def incremental_refresh(
    source: Source, lake: Lake, lookback: timedelta = DEFAULT_LOOKBACK
) -> StageCounts:
    """Extract new readings from the source, then update silver, gold and the report.

    Returns the counts of extracted readings, rows in the rewritten silver dates, and machines in gold.
    """
    with scratch_space(lake.spark):
        extracted_count = extract_increment(source, lake.bronze, lookback)
    return StageCounts(extracted_count, *catch_up(lake))


def reconcile(source: DataFrame, lake: Lake) -> DataFrame:
    """Re-extract each date on which bronze differs from the source, then update silver and gold.

    This recovers late-arriving readings that fell outside the lookback window. Only mismatched dates are extracted,
    and dates with no source rows are left unchanged. Returns one row per source date with ``source_rows``,
    ``missing_rows``, the ``tags_affected`` by them, whether it was ``reloaded``, and its final ``bronze_rows``.
    """
    bronze = lake.bronze
    source_df = bronze.dated(normalize_readings(source))
    comparison_df, mismatched_dates = materialize_with_metric(
        compare_checksums_by_date(bronze.read(), source_df).filter("expected_rows > 0"),
        collect_date_strings(F.when(F.col("differs"), F.col("date"))),
    )
    staging = Layer.create(
        lake.spark, new_temp_path(lake.spark, "extract"), BRONZE_SCHEMA
    )
    if mismatched_dates:
        staging.overwrite_dates(
            source_df.filter(is_in_dates(mismatched_dates)), gather_if_scattered
        )
    with bounded_tasks(lake.spark):
        missing_counts_df = materialize(
            _count_missing_rows(bronze.read_dates(mismatched_dates), staging.read())
        )
    if mismatched_dates:
        bronze.update(staging.read(), arrange=as_partitioned)
    log.info("reloaded %d dates of bronze", len(mismatched_dates))
    catch_up(lake)
    bronze_counts_df = materialize(
        bronze.read().groupBy("date").agg(F.count("*").alias("bronze_rows"))
    )
    return (
        comparison_df.join(missing_counts_df, "date", "left")
        .join(bronze_counts_df, "date", "left")
        .withColumnsRenamed({"expected_rows": "source_rows", "differs": "reloaded"})
        .select(
            "date",
            "source_rows",
            "missing_rows",
            "tags_affected",
            "reloaded",
            "bronze_rows",
        )
        .fillna(0)
    )


def catch_up(lake: Lake) -> tuple[int, int]:
    """Incrementally update silver and gold to match a full refresh from the stored bronze.

    Returns the number of rows in the rewritten silver dates and the number of machines in gold.
    """
    bronze = lake.bronze
    silver = lake.silver
    rewritten_count = 0
    thresholds = read_silver_thresholds(silver)
    lineage = silver.notes()
    silver.folder.create()
    silver.choose_zone(bronze.zone)
    candidate_dates = find_changed_dates(
        lineage.get("bronze_versions", {}), bronze.versions()
    )
    candidate_dates |= find_changed_dates(
        lineage.get("silver_versions", {}), silver.versions()
    )
    with scratch_space(lake.spark):
        if candidate_dates:
            comparison_df = compare_checksums_by_date(
                silver.read_dates(candidate_dates),
                bronze.read_dates(candidate_dates),
                per_tag=True,
            )
            stale_df, changed_dates = materialize_machine_days(
                comparison_df.filter("differs")
            )
            if changed_dates:
                rewritten_count = _apply_changes(
                    lake, changed_dates, stale_df, thresholds
                )
            record_silver_lineage(bronze, silver, thresholds)
        log.info("silver: %d readings rewritten", rewritten_count)
        return rewritten_count, write_gold(lake)


def get_last_reading_times(readings: DataFrame) -> DataFrame:
    """Return the time of each machine's last reading on each date, as ``last_us``."""
    return readings.groupBy("tag", "date").agg(
        F.max(F.unix_micros("time")).alias("last_us")
    )


def materialize_machine_days(df: DataFrame) -> tuple[DataFrame, list[Day]]:
    """Materialize the ``tag`` and ``date`` columns, and return them with the distinct dates in ascending order."""
    machine_days_df, dates = materialize_with_metric(
        df.select("tag", "date"), collect_date_strings()
    )
    return machine_days_df, sorted(map(as_day, dates))


def rebuild_dates(
    bronze: Layer,
    silver: Layer,
    dates: Collection[Day],
    stale_df: DataFrame,
    last_times_df: DataFrame,
    thresholds: Thresholds,
) -> int:
    """Rewrite the silver ``dates`` that contain the machine-days in ``stale_df``, and return their row count.

    Dates missing from bronze are emptied. No other date is read: ``last_times_df``, the result of
    ``get_last_reading_times`` for all of bronze, supplies the times of the immediately preceding readings.
    """
    last_times_df = last_times_df.withColumn("time", F.timestamp_micros("last_us"))
    rebuilt_df = renewed_dates(
        silver, dates, bronze.read_dates(dates), stale_df, last_times_df, thresholds
    )
    return silver.update(
        rebuilt_df, arrange=as_partitioned, replaced=silver.files(dates)
    )


def _apply_changes(
    lake: Lake, changed_dates: list[Day], stale_df: DataFrame, thresholds: Thresholds
) -> int:
    """Rebuild the machine-days in ``stale_df``, plus those whose preceding reading time has changed."""
    write_gold(lake)
    old_last_times = lake.gold.read("days").select("tag", "date", "last_us")
    new_last_times = materialize(
        old_last_times.filter(~is_in_dates(changed_dates)).union(
            get_last_reading_times(lake.bronze.read_dates(changed_dates))
        )
    )
    previous_last_us = F.lag("last_us").over(Window.partitionBy("tag").orderBy("date"))
    old_df, new_df = (
        df.select("tag", "date", previous_last_us)
        for df in (old_last_times, new_last_times)
    )
    successors_df, successor_dates = materialize_machine_days(new_df.subtract(old_df))
    return rebuild_dates(
        lake.bronze,
        lake.silver,
        {*changed_dates, *successor_dates},
        stale_df.union(successors_df),
        new_last_times,
        thresholds,
    )


def _count_missing_rows(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count, per date, the source rows missing from ``stored_df`` (including duplicates) and the tags affected."""
    missing_df = compare_by_date(stored_df, source_df, per_tag=True).filter(
        "missing_rows > 0"
    )
    return missing_df.groupBy("date").agg(
        F.sum("missing_rows").alias("missing_rows"),
        F.count("tag").alias("tags_affected"),
    )
