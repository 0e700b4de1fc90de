"""End-to-end tests for the batch jobs: reruns, restarts, reprocessing, publishing and the CLI."""

from datetime import date
from unittest import mock

import pytest

from shopfloor import cli
from shopfloor.model import DEFAULT_THRESHOLDS, Thresholds
from shopfloor.operators.readings import enrich_readings, with_partition_date
from shopfloor.plans import refresh as jobs
from shopfloor.plans.maintenance import repair_silver
from shopfloor.plans.refresh import Lake, StageCounts, refresh
from shopfloor.plans.run_log import RunLog
from shopfloor.sources.tables import SourceError
from tests.builders import (
    DAY,
    at,
    data_files,
    readings,
    collect_rows,
    make_readings,
    collect_sorted_rows,
    stopping_at,
    table,
)
from tests.parity import assert_same_rows

ROWS = make_readings(
    (0, 55), (10, 42), (20, 25), (30, 55), (330, 55), (340, 25)
) + make_readings((DAY, 1), tag="once")
EXPECTED_GOLD_ROWS = [("M1", 30, 10, 300, 75)]
EXPECTED_REPORT_LINE = "M1: disponibilidade 75.0% (rodando 30s, parada 10s, gap 300s)"


@pytest.fixture
def lake(spark, tmp_path):
    populated_lake = Lake.under(spark, tmp_path / "lake")
    assert refresh(readings(spark, ROWS), populated_lake) == StageCounts(
        bronze=7, silver=7, gold=1
    )
    return populated_lake


def test_refresh_is_idempotent_and_empty_source_leaves_files_unchanged(spark, lake):
    assert refresh(readings(spark, ROWS), lake) == StageCounts(7, 7, 1)
    files_before = data_files(lake.bronze.path), data_files(lake.silver.path)
    assert refresh(readings(spark, []), lake) == StageCounts(0, None, None)
    assert (data_files(lake.bronze.path), data_files(lake.silver.path)) == files_before
    assert collect_rows(lake.availability()) == EXPECTED_GOLD_ROWS
    assert collect_rows(spark.read.text(lake.report_path)) == [(EXPECTED_REPORT_LINE,)]


def test_partition_dates_use_given_time_zone(spark, tmp_path):
    auckland_lake = Lake.under(spark, tmp_path)
    refresh(readings(spark, ROWS), auckland_lake, zone="Pacific/Auckland")
    assert (
        auckland_lake.bronze.dates()
        == auckland_lake.silver.dates()
        == [date(2026, 6, 9), date(2026, 6, 10)]
    )


def test_refresh_writes_nothing_when_source_is_unreachable(spark, tmp_path):
    with pytest.raises(SourceError):
        refresh(
            mock.Mock(side_effect=SourceError),
            Lake.under(spark, tmp_path),
            run_log_path=f"{tmp_path}/run",
        )
    assert list(tmp_path.iterdir()) == []


def test_resumed_run_does_not_reread_source(spark, tmp_path):
    source = mock.Mock(return_value=readings(spark, ROWS))
    with stopping_at(jobs, "write_silver"):
        refresh(source, Lake.under(spark, tmp_path), run_log_path=f"{tmp_path}/run")
    assert refresh(
        source, Lake.under(spark, tmp_path), run_log_path=f"{tmp_path}/run"
    ) == StageCounts(7, 7, 1)

    source.assert_called_once()
    assert (
        collect_rows(Lake.under(spark, tmp_path).availability()) == EXPECTED_GOLD_ROWS
    )
    assert collect_sorted_rows(
        RunLog(spark, f"{tmp_path}/run").entries(),
        "attempt",
        "stage",
        "outcome",
        "error",
    ) == [
        (1, "bronze", "done", None),
        (1, "silver", "failed", "Stop"),
        (2, "bronze", "skipped", None),
        (2, "gold", "done", None),
        (2, "silver", "done", None),
    ]


def test_reprocess_matches_fresh_build_and_leaves_bronze_unchanged(spark, lake):
    bronze_files = data_files(lake.bronze.path)
    changes_df = jobs.reprocess(lake, DEFAULT_THRESHOLDS, Thresholds(45, 300))
    assert collect_rows(changes_df) == [("M1", 320, 20, 0, 320 / 340 * 100, 75, 1)]
    assert_same_rows(
        lake.silver.read(), enrich_readings(readings(spark, ROWS), Thresholds(45, 300))
    )
    assert data_files(lake.bronze.path) == bronze_files


def test_repair_rebuilds_partitions_of_late_row_and_next_row(spark, lake):
    lake.bronze.append(
        with_partition_date(readings(spark, make_readings((-DAY, 1), tag="once")))
    )
    assert repair_silver(lake.bronze, lake.silver) == [
        date(2026, 6, 7),
        date(2026, 6, 9),
    ]
    assert_same_rows(lake.silver.read(), enrich_readings(lake.bronze.read()))


def test_cli_runs_backfill_and_stream_commands(spark, lake, tmp_path, capsys):
    # Synthetic spool line.
    (tmp_path / "spool.txt").write_text("2026-06-08T12:01:00Z;M1;55;C\n")
    for _ in range(2):
        assert (
            cli.main(
                [
                    "backfill",
                    "--lake",
                    f"{tmp_path}/lake",
                    "--spool",
                    f"{tmp_path}/spool.txt",
                ]
            )
            == 0
        )
        assert lake.bronze.read().count() == len(ROWS) + 1

    table(spark, "sensor_readings", ROWS).write.parquet(f"{tmp_path}/feed")
    assert (
        cli.main(
            [
                "stream",
                "silver",
                "--feed",
                f"{tmp_path}/feed",
                "--folder",
                f"{tmp_path}/job",
                "--finish",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.endswith("rows: 7\n")


def test_cli_reports_invalid_paths_without_traceback(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["refresh", "--parquet", f"{tmp_path}/absent", "--lake", f"{tmp_path}/lake"]
        )
        == 1
    )
    assert "error: There are no readable Parquet files" in capsys.readouterr().err
    assert cli.main(["report", "--lake", f"{tmp_path}/lake"]) == 1
    assert "error: There is no gold" in capsys.readouterr().err
