"""Maintenance jobs for stored layers: compact small files, and detect and rebuild stale date partitions."""

import logging
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.days import Day, get_distinct_dates, epoch_day
from shopfloor.operators.quality import compare_by_date
from shopfloor.operators.readings import enrich_readings
from shopfloor.plans.catch_up import (
    get_last_reading_times,
    rebuild_dates,
    materialize_machine_days,
)
from shopfloor.plans.refresh import record_silver_lineage, read_silver_thresholds
from shopfloor.session import bounded_tasks
from shopfloor.sources.layer import Layer, day_of_folder
from shopfloor.workspace import materialize

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

# Files below this fraction of the target size count as small.
_SMALL_FILE_RATIO = 0.75

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileCounts:
    """The number of data files in a date partition before and after compaction."""

    date: Day
    files_before: int
    files_after: int


def compact(layer: Layer, target_bytes: int = DEFAULT_FILE_BYTES) -> list[FileCounts]:
    """Compact each date partition's small files into files of about ``target_bytes``, without changing any rows.

    Files of at least 75% of the target size are skipped, unless the whole partition fits in one file. The compacted
    files are read back and their row counts validated before they replace the originals.
    """
    layer.prepare()
    files_before = layer.files()
    to_compact = {
        folder: small_files
        for folder, files in files_before.items()
        if len(small_files := _find_small_files(files, target_bytes)) > 1
    }
    if to_compact:
        rows = layer.read_files(to_compact)
        file_counts = {
            day_of_folder(folder): ceil(sum(sizes.values()) / target_bytes)
            for folder, sizes in to_compact.items()
        }
        layer.update(
            rows,
            verify=lambda staged_df: _validate_row_counts(rows, staged_df),
            arrange=lambda df: _deal_into_files(df, file_counts),
            replaced=to_compact,
        )
    log.info("compacted %d of %d dates", len(to_compact), len(files_before))
    files_after = layer.files()
    return [
        FileCounts(day_of_folder(folder), len(files), len(files_after.get(folder, ())))
        for folder, files in files_before.items()
    ]


def audit_silver(bronze: Layer, silver: Layer, per_tag: bool = False) -> DataFrame:
    """Compare, per date, the stored silver with silver recomputed from bronze using the same thresholds.

    With ``per_tag``, returns one row per machine and date.
    """
    expected_df = enrich_readings(
        bronze.read(), read_silver_thresholds(silver), bronze.zone
    )
    return compare_by_date(silver.read(), expected_df, per_tag)


def repair_silver(bronze: Layer, silver: Layer) -> list[Day]:
    """Rebuild the silver partitions that ``audit_silver`` reports as stale, and return their dates.

    Dates missing from bronze are emptied. Unlike ``catch_up``, this detects mismatches in any column of any date.
    """
    silver.choose_zone(bronze.zone)
    with bounded_tasks(silver.spark):
        stale_df, stale_dates = materialize_machine_days(
            audit_silver(bronze, silver, per_tag=True).filter("needs_rebuild")
        )
    if stale_dates:
        rebuild_dates(
            bronze,
            silver,
            stale_dates,
            stale_df,
            materialize(get_last_reading_times(bronze.read())),
            read_silver_thresholds(silver),
        )
    record_silver_lineage(bronze, silver, read_silver_thresholds(silver))
    log.info("rebuilt %d dates of silver", len(stale_dates))
    return stale_dates


def _find_small_files(sizes: dict[str, int], target_bytes: int) -> dict[str, int]:
    fits_one_file = sum(sizes.values()) < target_bytes
    small_files = {
        name: size
        for name, size in sizes.items()
        if fits_one_file or size < _SMALL_FILE_RATIO * target_bytes
    }
    # Also skip the largest candidates, as long as compacting them would not reduce the file count.
    total_bytes = sum(small_files.values())
    for name in sorted(small_files, key=small_files.get, reverse=True):
        if ceil((total_bytes - small_files[name]) / target_bytes) == ceil(
            total_bytes / target_bytes
        ):
            break
        total_bytes -= small_files.pop(name)
    return small_files


def _validate_row_counts(stored_df: DataFrame, staged_df: DataFrame) -> None:
    deltas_df = stored_df.select("date", F.lit(1).alias("rows")).union(
        staged_df.select("date", F.lit(-1))
    )
    if mismatched_dates := get_distinct_dates(
        deltas_df.groupBy("date").agg(F.sum("rows").alias("rows")).filter("rows != 0")
    ):
        raise RuntimeError(
            f"Compaction would change the row count of {', '.join(map(str, mismatched_dates))}"
        )


def _deal_into_files(rows: DataFrame, file_counts: dict[Day, int]) -> DataFrame:
    """Assign each date its own range of partitions, one per output file, and hash its rows across that range."""
    partition_ranges = [
        list(pair)
        for pair in zip(
            accumulate(file_counts.values(), initial=0), file_counts.values()
        )
    ]
    ranges_by_date = F.map_from_arrays(
        F.lit(list(map(epoch_day, file_counts))), F.lit(partition_ranges)
    )
    first_partition, num_partitions = (
        ranges_by_date[F.unix_date("date")][index] for index in (0, 1)
    )
    partition_id = first_partition + F.pmod(
        F.hash(*rows.columns, F.spark_partition_id()), num_partitions
    )
    return rows.withColumn("_file", partition_id).repartitionById(
        sum(file_counts.values()), "_file"
    )
