"""Tests for layers, snapshots and the shared folder, including crash recovery."""

import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shopfloor import workspace
from shopfloor.model import BRONZE_SCHEMA
from shopfloor.operators.readings import with_partition_date
from shopfloor.plans import maintenance
from shopfloor.plans.maintenance import compact
from shopfloor.sources.folder import Folder
from shopfloor.sources.layer import Layer
from shopfloor.sources.snapshot import Snapshot
from tests.builders import (
    DAY,
    Stop,
    counting_records,
    corrupt_date_partitions,
    data_files,
    readings,
    make_readings,
    collect_sorted_rows,
    stopping_at,
)


@pytest.fixture
def dated(spark):
    return lambda *points: with_partition_date(readings(spark, make_readings(*points)))


@pytest.fixture
def layer(spark, tmp_path, dated):
    populated_layer = Layer(spark, tmp_path / "layer", BRONZE_SCHEMA)
    assert (
        populated_layer.overwrite_dates(dated((0, 1), (DAY, 2), (DAY, 2), (2 * DAY, 3)))
        == 4
    )
    return populated_layer


def values(df):
    return [value for (value,) in collect_sorted_rows(df, "value")]


def test_overwrite_replaces_only_partitions_in_input(layer, dated):
    files_before = data_files(layer.path)
    layer.overwrite_dates(dated((DAY + 1, 9)))
    assert layer.overwrite_dates(dated()) == 0
    assert values(layer.read()) == [1, 3, 9]
    assert {
        day
        for day, files in data_files(layer.path).items()
        if files != files_before[day]
    } == {"2026-06-09"}


def test_date_range_read_prunes_other_partitions(layer):
    corrupt_date_partitions(layer.path, "2026-06-08")
    assert (values(layer.read_newest()), values(layer.read_newest(3))) == (
        [3],
        [2, 2, 3],
    )
    assert (
        collect_sorted_rows(layer.read(date(2026, 6, 9), date(2026, 6, 9)), "date")
        == [(date(2026, 6, 9),)] * 2
    )
    assert layer.read(date(2027, 1, 1)).count() == 0


def test_empty_layer_returns_no_rows_and_missing_layer_raises(spark, tmp_path):
    assert Layer.create(spark, tmp_path / "empty", BRONZE_SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError, match="missing"):
        Layer(spark, tmp_path / "missing", BRONZE_SCHEMA).read()


def test_put_batch_is_idempotent(spark, tmp_path, dated):
    batched_layer = Layer(spark, tmp_path, BRONZE_SCHEMA)
    for batch_id in (0, 1, 1):
        batched_layer.put_batch(batch_id, dated((0, batch_id), (DAY, batch_id)))
    with pytest.raises(ValueError, match="batch by batch"):
        compact(batched_layer)
    assert values(batched_layer.read()) == [0, 0, 1, 1]
    assert values(batched_layer.read(date(2026, 6, 9))) == [0, 1]


def test_update_interrupted_between_partitions_loses_no_data(spark, layer, dated):
    with stopping_at(Layer, "_publish"):
        layer.update(
            layer.read(date(2026, 6, 9)).withColumn("value", F.col("value") * 10),
            note={"step": 1},
        )
    # Simulate the worst case: a crash after a partition's old files are removed but before the new ones are moved in.
    shutil.rmtree(Path(layer.path, "date=2026-06-09"))

    reopened_layer = Layer(spark, layer.path, BRONZE_SCHEMA)
    assert (values(reopened_layer.read()), reopened_layer.notes()) == (
        [1, 20, 20, 30],
        {"step": 1},
    )
    reopened_layer.update(
        reopened_layer.read(date(2026, 6, 10)).union(dated((2 * DAY, 4)))
    )
    assert values(spark.read.parquet(layer.path)) == [1, 4, 20, 20, 30]


@pytest.mark.parametrize("renames_done", range(4))
def test_update_recovers_from_crash_after_any_rename(spark, layer, renames_done):
    original_rename = Folder._rename
    remaining_renames = iter(range(renames_done))

    def rename_or_fail(source, target):
        if next(remaining_renames, None) is None:
            raise Stop
        original_rename(source, target)

    with mock.patch.object(Folder, "_rename", rename_or_fail), pytest.raises(Stop):
        layer.update(
            layer.read(date(2026, 6, 9)).withColumn("value", F.col("value") * 10)
        )
    assert values(layer.read()) == [1, 20, 20, 30]
    layer.finish_update()
    assert values(spark.read.parquet(layer.path)) == [1, 20, 20, 30]
    assert values(spark.read.parquet(f"{layer.path}/_replaced/1")) == [2, 2, 3]


def test_update_writes_each_row_once(spark, layer):
    with counting_records(spark) as record_counts:
        layer.update(layer.read())
    assert record_counts["written"] == 4


def test_failed_verification_leaves_layer_unchanged(layer, dated):
    with pytest.raises(Stop):
        layer.update(
            dated((0, 9)), note={"step": 1}, verify=mock.Mock(side_effect=Stop)
        )
    assert (values(layer.read()), layer.notes()) == ([1, 2, 2, 3], {})


def test_completed_update_removes_staging_files(layer, dated):
    layer.upsert(dated((0, 7), (1, 8)), ["time", "tag"])
    assert values(layer.read()) == [2, 2, 3, 7, 8]
    assert list(Path(layer.path, "_updates").rglob("*.parquet")) == []


def test_compaction_rewrites_only_partitions_with_files_to_merge(layer, dated):
    layer.append(dated((DAY, 2)))
    layer.append(dated((DAY, 5), (2 * DAY, 6)))
    untouched_files = data_files(layer.path)["2026-06-08"]

    assert [(counts.files_before, counts.files_after) for counts in compact(layer)] == [
        (1, 1),
        (3, 1),
        (2, 1),
    ]
    assert values(layer.read()) == [1, 2, 2, 2, 3, 5, 6]
    compacted_files = data_files(layer.path)
    assert compacted_files["2026-06-08"] == untouched_files
    compact(layer)
    assert data_files(layer.path) == compacted_files


def test_partition_above_target_size_compacts_to_multiple_files(spark, tmp_path, dated):
    large_layer = Layer(spark, tmp_path, BRONZE_SCHEMA)
    for part in range(4):
        large_layer.append(dated(*[(second, part) for second in range(100)]))
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert [
        counts.files_after
        for counts in compact(large_layer, target_bytes=total_bytes // 2 + 1)
    ] == [2]
    assert large_layer.read().count() == 400


def test_compaction_skips_files_near_target_size(spark, tmp_path, dated):
    large_layer = Layer(spark, tmp_path, BRONZE_SCHEMA)
    for part in range(6):
        large_layer.append(
            dated(*[(second, second + part / 7) for second in range(2000)])
        )
    (file_sizes,) = large_layer.files().values()
    for second in range(3):
        large_layer.append(dated((second, 0)))
    (counts,) = compact(large_layer, target_bytes=int(max(file_sizes.values()) / 0.8))
    assert (counts.files_before, counts.files_after) == (9, 7)
    assert file_sizes.keys() < data_files(tmp_path)["2026-06-08"]
    assert large_layer.read().count() == 12_003


def test_compaction_verifies_row_counts_of_staged_files(layer, dated):
    layer.append(dated((DAY, 5)))
    with mock.patch.object(
        maintenance, "_deal_into_files", lambda df, _: df.filter("value < 5")
    ):
        with pytest.raises(RuntimeError, match="2026-06-09"):
            compact(layer)
    assert values(layer.read()) == [1, 2, 2, 3, 5]


def test_scratch_space_cleans_up_only_its_own_files(spark):
    outside_df = workspace.materialize(spark.range(3))
    with workspace.scratch_space(spark):
        scratch_file, *_ = workspace.materialize(spark.range(3)).inputFiles()
        assert Path(scratch_file.removeprefix("file://")).exists()
    assert not Path(scratch_file.removeprefix("file://")).exists()
    assert outside_df.count() == 3


def test_snapshot_replace_is_atomic(spark, tmp_path):
    snapshot = Snapshot(spark, tmp_path, {"a": "id BIGINT", "b": "id BIGINT"})
    assert (snapshot.read("a").count(), snapshot.notes()) == (0, {})
    for step in (1, 2, 3):
        snapshot.replace(
            {"a": snapshot.read("a").union(spark.range(1)), "b": spark.range(step)},
            step=step,
        )

    unwritable_df = mock.Mock(**{"write.mode.side_effect": Stop})
    with pytest.raises(Stop):
        snapshot.replace({"a": spark.range(99), "b": unwritable_df}, step=4)
    assert (
        snapshot.read("a").count(),
        snapshot.read("b").count(),
        snapshot.notes(),
    ) == (3, 3, {"step": 3})


def test_snapshot_ignores_partially_written_commit_record(spark, tmp_path):
    snapshot = Snapshot(spark, tmp_path, {})
    snapshot.replace({}, step=1)
    (tmp_path / "slot-1.json").write_text('{"version": 1, "notes": {"st')
    assert snapshot.notes() == {"step": 1}


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_file, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in materialized_file


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
