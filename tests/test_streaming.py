"""Tests for streaming jobs on file sources. A new job processes each input batch, so every step also tests a restart."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import StorageLevel

from shopfloor.operators.availability import availability
from shopfloor.operators.readings import (
    classify_status,
    enrich_readings,
    normalize_readings,
)
from shopfloor.sources.snapshot import Snapshot
from shopfloor.streaming.alerts import ProductionCheck
from shopfloor.streaming.layers import AvailabilityStream
from shopfloor.workspace import materialize, get_shared_folder
from tests.builders import (
    HOUR,
    at,
    counting_records,
    readings,
    collect_rows,
    make_readings,
    collect_sorted_rows,
    stopping_at,
    table,
)

SHORT_WATERMARK_DELAY = timedelta(seconds=10)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


def load(batch_no, rows, first_id=0):
    return [
        (batch_no * 100 + first_id + n, batch_no, at(0), *row)
        for n, row in enumerate(rows)
    ]


def test_idle_report_stream_keeps_writes_per_batch_constant_without_data_loss(
    spark, path
):
    orders_df = table(spark, "work_orders", [(1, "M1", None, None, None, None)])
    job = ProductionCheck(
        spark, path, lambda: orders_df, lateness=SHORT_WATERMARK_DELAY
    )
    write_counts = []

    def process_batch(batch_id, report_rows, reading_rows):
        batch_df = ProductionCheck.combine(
            table(spark, "production_reports", report_rows),
            readings(spark, reading_rows),
        )
        job.process(batch_df, batch_id)

    for batch_id in range(20):
        with counting_records(spark) as record_counts:
            process_batch(
                batch_id,
                [],
                make_readings(
                    *[(batch_id * 4 * HOUR + second, 55) for second in range(100)]
                ),
            )
        write_counts.append(record_counts["written"])
    assert set(write_counts[1:]) == {141}

    reports = [(n, 1, at(n * 4 * HOUR + 70), 1, 0) for n in range(20)]
    last_readings = make_readings((19 * 4 * HOUR + 500, 55))
    process_batch(20, reports[:5], [])
    with stopping_at(Snapshot, "replace"):
        process_batch(
            21, [*reports[5:], (20, 1, at(19 * 4 * HOUR + 200), 1, 0)], last_readings
        )
    process_batch(
        21, [*reports[5:], (20, 1, at(19 * 4 * HOUR + 200), 1, 0)], last_readings
    )
    job.finish()
    assert collect_sorted_rows(job.table(), "report_id", "readings") == [
        *[(n, 31) for n in range(20)],
        (20, 0),
    ]


def test_micro_batch_is_read_once_and_not_left_cached(spark, path):
    batch_df = materialize(
        readings(spark, make_readings(*[(second, 55) for second in range(5000)]))
    )
    job = AvailabilityStream(spark, path, lateness=SHORT_WATERMARK_DELAY)
    with counting_records(spark) as record_counts:
        job.process(batch_df, 0)
    assert 5000 <= record_counts["read"] < 5100
    assert normalize_readings(batch_df).storageLevel == StorageLevel.NONE
    job.finish()
    assert collect_rows(job.table(), "running_seconds") == [(4999,)]
