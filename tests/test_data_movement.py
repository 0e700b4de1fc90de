"""Check that jobs on stored layers avoid unnecessary shuffles, even when a batch is too large to broadcast."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from shopfloor.operators.availability import summarize_by_day, summarize_by_slice
from shopfloor.operators.quality import clean_readings, compare_by_date
from shopfloor.operators.readings import (
    classify_status,
    enrich_readings,
    with_partition_date,
)
from shopfloor.operators.timeline import MAX_SLICE_ROWS_KEY
from shopfloor.plans.catch_up import catch_up, reconcile
from shopfloor.plans.maintenance import compact, repair_silver
from shopfloor.plans.marts import write_clean_readings
from shopfloor.plans.recovery import backfill
from shopfloor.plans.refresh import refresh, write_bronze, write_gold
from shopfloor.queries import layers
from shopfloor.queries.common import (
    create_lake_with_bronze,
    create_lake_with_silver,
    load_source_with_arrivals,
    create_empty_lake,
    load_readings,
)
from shopfloor.session import MAX_TASK_ROWS_KEY
from shopfloor.sources.spool import parse_spool
from shopfloor.sources.tables import read_table
from tests.builders import (
    DAY,
    HOUR,
    at,
    counting_records,
    readings,
    make_readings,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.parity import assert_same_rows

# Twenty machines over two dates, each reporting in a different hour.
INITIAL_ROWS = [
    (
        at(day * DAY + (machine - 10) * HOUR + second),
        f"M{machine}",
        20 + second % 40,
        "C",
    )
    for day in range(2)
    for machine in range(20)
    for second in range(500)
]
ROW_COUNT = len(INITIAL_ROWS)
# This late row becomes the machine's last reading on day one, so it changes the first interval of day two.
LATE_ROWS = make_readings((510, 55), tag="M10")


@pytest.fixture
def session(spark):
    """Return a new session with automatic broadcast joins disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


@pytest.fixture(scope="module")
def plant(tmp_path_factory):
    arrivals = [(1, 1, at(2 * DAY), *LATE_ROWS[0])]
    return write_tables(
        tmp_path_factory.mktemp("plant"),
        sensor_readings=INITIAL_ROWS,
        reading_arrivals=arrivals,
    )


@contextmanager
def shuffling_under(session, rows):
    with counting_records(session) as record_counts:
        yield
    assert record_counts["shuffled"] < rows


def test_repair_shuffles_bronze_once_and_fixes_any_column(session, plant):
    lake = create_lake_with_silver(session, plant)
    # Deliberately corrupt the status column for one machine.
    lake.silver.update(
        lake.silver.read().withColumn("status", F.expr("if(tag = 'M3', NULL, status)"))
    )
    lake.bronze.append(lake.bronze.dated(readings(session, LATE_ROWS)))
    with shuffling_under(session, 1.2 * ROW_COUNT):
        assert len(repair_silver(lake.bronze, lake.silver)) == 2
    assert_same_rows(
        lake.silver.read(), enrich_readings(load_source_with_arrivals(session, plant))
    )


def test_reconcile_shuffles_full_partitions_only_for_gold(session, plant):
    lake = create_empty_lake(session)
    refresh(load_readings(session, plant), lake)
    with shuffling_under(session, 1.2 * ROW_COUNT):
        actual = collect_sorted_rows(
            reconcile(load_source_with_arrivals(session, plant).coalesce(1), lake)
        )
    assert [row[1:] for row in actual] == [
        (10_001, 1, 1, True, 10_001),
        (10_000, 0, 0, False, 10_000),
    ]


def test_write_bronze_writes_one_file_per_date_from_repartitioned_source(
    session, plant
):
    bronze = create_empty_lake(session).bronze
    assert (
        write_bronze(load_readings(session, plant).repartition(8), bronze) == ROW_COUNT
    )
    assert [len(files) for files in bronze.files().values()] == [1, 1]


def test_audit_compares_rows_only_for_mismatched_hours(session, plant):
    with shuffling_under(session, 2.2 * ROW_COUNT):
        actual = collect_sorted_rows(layers.audit_silver(session, plant))
    assert [row[1:] for row in actual] == [
        (10_000, 10_001, 1, 0, True),
        (10_000, 10_000, 1, 1, True),
    ]


def test_compare_by_date_distinguishes_nulls_in_different_columns(spark):
    df = readings(spark, make_readings((0, 1), (0, 1))).withColumn(
        "date", F.to_date("time")
    )
    stored_df = df.withColumns({"a": F.lit(1), "b": F.lit(None).cast("int")})
    expected_df = stored_df.withColumns({"a": F.col("b"), "b": F.col("a")})
    assert [
        row[1:] for row in collect_sorted_rows(compare_by_date(stored_df, expected_df))
    ] == [(2, 2, 2, 2, True)]


def test_late_rows_propagate_to_gold_with_one_shuffle_of_affected_partitions(
    session, plant
):
    lake = create_empty_lake(session)
    refresh(load_readings(session, plant), lake)
    lake.bronze.append(lake.bronze.dated(readings(session, LATE_ROWS)))
    with shuffling_under(session, 1.2 * ROW_COUNT):
        assert catch_up(lake) == (ROW_COUNT + 1, 20)
    assert_same_rows(
        lake.silver.read(), enrich_readings(load_source_with_arrivals(session, plant))
    )


def test_daily_summary_breaks_timestamp_ties_without_value_column(spark):
    silver_df = enrich_readings(
        readings(
            spark,
            make_readings((0, 55), (0, 25), (10, None), (10, 41), (15, 25), (35, 55)),
        )
    )
    assert_same_rows(
        summarize_by_day(silver_df.drop("value")), summarize_by_day(silver_df)
    )


def test_ingestion_and_compaction_shuffle_once_and_write_well_compressed_files(
    session, plant
):
    with shuffling_under(session, 0.6 * ROW_COUNT):
        bronze = create_lake_with_bronze(session, plant).bronze
        bronze.append(bronze.dated(readings(session, LATE_ROWS)))
        assert [counts.files_after for counts in compact(bronze)] == [1, 1]
    assert (
        sum(size for files in bronze.files().values() for size in files.values())
        < 2 * ROW_COUNT
    )


def test_reprocessing_shuffles_readings_once_per_silver_and_gold_build(session, plant):
    with shuffling_under(session, 4.1 * ROW_COUNT):
        changes = collect_sorted_rows(
            layers.reprocess_from_bronze(session, plant), "changed_statuses"
        )
    assert changes == [(120,)] * 20


def test_backfill_shuffles_only_affected_machines(session, plant):
    bronze = create_lake_with_bronze(session, plant).bronze
    lines = [
        (1, "a.txt", "2026-06-08T12:08:19Z;M10;1;C"),
        (2, "a.txt", "2026-06-08T12:08:30Z;M10;1;C"),
    ]
    with shuffling_under(session, ROW_COUNT / 8):
        actual = collect_sorted_rows(
            backfill(parse_spool(table(session, "spool_lines", lines)), bronze)
        )
    assert actual == [("M10", 1, DAY - 499, DAY - 510)]


def test_refresh_shuffles_twice_and_scales_tasks_with_row_count(session, plant):
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(MAX_TASK_ROWS_KEY, "4000")
    original_max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    lake = create_empty_lake(session)
    with shuffling_under(session, 2.1 * ROW_COUNT):
        refresh(load_readings(session, plant), lake)
    assert len(lake.silver.read().inputFiles()) >= ROW_COUNT / 4000
    assert (
        session.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_gold_shuffles_slices_instead_of_readings(session, plant):
    lake = create_lake_with_silver(session, plant)
    with shuffling_under(session, ROW_COUNT / 50):
        assert write_gold(lake) == 20
    totals = collect_sorted_rows(
        lake.availability(), "running_seconds", "stopped_seconds", "gap_seconds"
    )
    assert totals == [(456, 542, DAY - 499)] * 20


@pytest.mark.parametrize(
    "slice_rows", [1000, 20, 2], ids=["wide", "crowded", "flooded"]
)
def test_summaries_from_timestamp_arrays_match_summaries_from_full_rows(
    session, slice_rows
):
    session.conf.set(MAX_SLICE_ROWS_KEY, str(slice_rows))
    points = [
        (-31, 55),
        (-1e-6, 25),
        (0, 55),
        (0, 25),
        (0, 25),
        (30, None),
        (35, None),
        (35, 25),
        (45, 55),
    ]
    boundaries = (-21_000 * DAY, 0, HOUR / 2, HOUR, 12 * HOUR)
    rows = [
        (at(boundary + offset), tag, value, "C")
        for boundary in boundaries
        for offset, value in points
        for tag in ("M1", "", None)
    ]
    rows += [
        *make_readings((0, 55), tag="alone"),
        (None, "M1", 55, "C"),
        (None, "M1", 25, "C"),
    ]
    silver_df = with_partition_date(
        classify_status(readings(session, rows).repartition(3))
    )
    silver_df = silver_df.withColumn(
        "status", F.when(F.col("value").isNotNull(), F.col("status"))
    )
    assert collect_sorted_rows(
        summarize_by_day(silver_df.drop("value"))
    ) == collect_sorted_rows(summarize_by_day(silver_df))


def test_summarizing_full_rows_scales_tasks_with_row_count(session, plant):
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(MAX_TASK_ROWS_KEY, "4000")
    with shuffling_under(session, 1.1 * ROW_COUNT):
        summaries_df = summarize_by_slice(
            classify_status(load_readings(session, plant))
        )
        actual = collect_sorted_rows(
            summaries_df.select(F.spark_partition_id(), "readings")
        )
    assert len({partition_id for partition_id, _ in actual}) >= ROW_COUNT / 4000
    assert sum(count for _, count in actual) == ROW_COUNT


def test_cleaning_shuffles_readings_once(spark, plant, tmp_path):
    source_df = read_table(spark, plant, "sensor_readings")
    with shuffling_under(spark, 1.1 * ROW_COUNT):
        clean_layer = write_clean_readings(
            source_df, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
        )
    assert clean_layer.read().count() == ROW_COUNT


def test_cleaning_counts_all_readings_for_heavily_duplicated_timestamp(strained_spark):
    rows = make_readings(*[(0, i % 7) for i in range(100)], (5, 1), (60, 2), (60, 3))
    cleaned_df, _ = clean_readings(table(strained_spark, "sensor_readings", rows))
    assert collect_sorted_rows(cleaned_df) == [
        ("M1", at(0), 6, 100),
        ("M1", at(5), 1, 1),
        ("M1", at(60), 3, 2),
    ]
