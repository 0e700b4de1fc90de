"""Check that every write path to an existing lake matches a full refresh, for any time zone or point of failure."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from shopfloor.model import Thresholds
from shopfloor.operators.availability import availability
from shopfloor.operators.readings import enrich_readings
from shopfloor.plans import refresh as full
from shopfloor.plans.catch_up import catch_up, incremental_refresh
from shopfloor.plans.maintenance import audit_silver, compact, repair_silver
from shopfloor.plans.recovery import backfill, ingest_spool
from shopfloor.plans.refresh import Lake, refresh, reprocess, write_silver
from shopfloor.sources.layer import Layer
from shopfloor.sources.spool import parse_spool
from tests.builders import (
    DAY,
    HOUR,
    at,
    data_files,
    readings,
    collect_rows,
    make_readings,
    stopping_at,
    table,
)

# Midnight in this time zone is 18:30 UTC, so the date boundary is not aligned to a UTC hour.
ZONE = "Asia/Kolkata"
MIDNIGHT = 6.5 * HOUR
OWN = Thresholds(45, 60)
INITIAL_ROWS = make_readings(
    (-5 * DAY, 55), (-DAY, 55), (MIDNIGHT - 20, 42), (MIDNIGHT + 20, 55)
)
INITIAL_ROWS += make_readings((-4 * DAY, 55), (-2 * DAY, 55), tag="seldom")
NEW_ROWS = make_readings((MIDNIGHT + 30, 25), (MIDNIGHT + 30, 25)) + make_readings(
    (2 * DAY, 55), tag="seldom"
)


@pytest.fixture
def lake(spark, tmp_path):
    test_lake = Lake.under(spark, tmp_path / "lake")
    refresh(readings(spark, INITIAL_ROWS), test_lake, OWN, ZONE)
    return test_lake


def get_rewritten_partitions(files_before, layer):
    return {
        day
        for day, files in data_files(layer.path).items()
        if files != files_before.get(day)
    }


def spool(spark, *lines):
    """Parse synthetic spool lines into a DataFrame."""
    return parse_spool(
        table(spark, "spool_lines", [(n, "file", line) for n, line in enumerate(lines)])
    )


@pytest.mark.parametrize("mend", [write_silver, repair_silver])
def test_clears_silver_partition_missing_from_bronze(lake, mend):
    lake.silver.append(lake.silver.read().withColumn("date", F.lit(date(2020, 1, 1))))
    mend(lake.bronze, lake.silver)
    assert lake.silver.dates() == lake.bronze.dates()
    assert audit_silver(lake.bronze, lake.silver).filter("needs_rebuild").isEmpty()


def test_catch_up_raises_after_interrupted_rebuild(lake):
    with stopping_at(Layer, "overwrite_dates"):
        write_silver(lake.bronze, lake.silver)
    with pytest.raises(ValueError, match="did not finish"):
        catch_up(lake)


def test_extreme_timestamps_are_ingested_without_blocking_incremental_refresh(
    spark, lake
):
    extreme_times_df = spool(
        spark, "0001-01-01T00:00:00+14:00;a;1;C", "9999-12-31T23:59:59-03:00;a;1;C"
    )
    assert [
        collect_rows(backfill(extreme_times_df, lake.bronze), "inserted_rows")
        for _ in range(2)
    ] == [[(2,)], [(0,)]]
    incremental_refresh(readings(spark, INITIAL_ROWS + NEW_ROWS), lake)
    assert lake.silver.read().count() == len(INITIAL_ROWS + NEW_ROWS) + 2
    first, *_, last = compact(lake.silver)
    assert (str(first.date), str(last.date)) == ("0000-12-31", "10000-01-01")


def test_reingesting_spool_appends_only_new_lines(spark, tmp_path):
    bronze = Lake.under(spark, tmp_path).bronze
    quarantine_path = f"{tmp_path}/quarantine"
    lines = [
        "9999-12-31T23:59:59-03:00;a;1;C",
        *["2026-06-08T12:00:00Z;M1;55;C", "cut;", None] * 2,
    ]
    for input_lines, expected_counts in (
        (lines, (3, 4)),
        (lines, (3, 4)),
        (lines[1:3] + lines, (4, 5)),
    ):
        ingest_spool(spool(spark, *input_lines), bronze, quarantine_path)
        assert (
            bronze.read().count(),
            spark.read.parquet(quarantine_path).count(),
        ) == expected_counts
