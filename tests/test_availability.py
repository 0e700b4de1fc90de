"""Tests for the silver and gold transformations against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shopfloor.model import Thresholds
from shopfloor.operators.availability import (
    SUMMARY_SCHEMA,
    availability,
    split_durations_by_state,
)
from shopfloor.operators.fleet import compute_availability_rollup
from shopfloor.operators.readings import classify_status, enrich_readings
from shopfloor.plans.foreign import ColumnMapping, compute_mapped_availability
from tests.builders import (
    HOUR,
    at,
    readings,
    collect_rows,
    make_readings,
    collect_sorted_rows,
    table,
)

MIXED_STATE_POINTS = [(0, 55), (10, 55), (20, 25), (30, 55), (330, 55), (340, 25)]

# Series name -> (input points, expected (running seconds, stopped seconds, gap seconds, availability percent)).
SERIES = {
    "gap excluded": ([(0, 55), (10, 25), (20, 55), (320, 55)], (10, 10, 300, 50)),
    "mixed flow": (MIXED_STATE_POINTS, (30, 10, 300, 75)),
    "never stops": ([(0, 55), (10, 55), (20, 55), (30, 55)], (30, 0, 0, 100)),
    "alternates": ([(1, 55), (11, 25), (21, 55), (31, 25)], (20, 10, 0, 20 / 30 * 100)),
    "only gaps": ([(0, 55), (300, 55)], (0, 0, 300, 0)),
    "always stopped": ([(0, 25), (10, 25), (20, 25)], (0, 20, 0, 0)),
    "single reading": ([(0, 55)], None),
    "one instant": ([(0, 55), (0, 55)], (0, 0, 0, 0)),
    "exact edges": (
        [(0, 40), (30, 40.01), (60.000001, 55), (70.000001, 25)],
        (10, 30, 30.000001, 25),
    ),
    "midnight": (
        [(12 * HOUR - 5, 55), (12 * HOUR + 5, 25), (12 * HOUR + 15, 25)],
        (10, 10, 0, 50),
    ),
    "ties": ([(0, 55), (0, 25), (10, 25)], (10, 0, 0, 100)),
    "null and NaN": (
        [(0, None), (10, float("nan")), (10, 25), (40, 25)],
        (30, 10, 0, 75),
    ),
}


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        row
        for name, (points, _) in SERIES.items()
        for row in make_readings(*points, tag=name)
    ]
    return spark.createDataFrame(enrich_readings(readings(spark, rows)).toArrow())


@pytest.fixture(scope="module")
def gold(silver):
    return {tag: tuple(metrics) for tag, *metrics in collect_rows(availability(silver))}


def filter_by_tag(df, tag):
    return df.filter(F.col("tag") == tag)


@pytest.mark.parametrize("name", SERIES)
def test_availability(gold, name):
    assert gold.get(name) == SERIES[name][1]


def test_silver_flags_reading_after_gap(spark):
    enriched_df = enrich_readings(
        readings(spark, make_readings((302, 30), (0, 25), (2, 55)))
    )
    assert collect_sorted_rows(
        enriched_df, "time", "interval_seconds", "is_gap", "status"
    ) == [
        (at(0), None, False, "stopped"),
        (at(2), 2.0, False, "running"),
        (at(302), 300.0, True, "stopped"),
    ]


def test_silver_preserves_row_count(silver):
    assert silver.count() == sum(len(points) for points, _ in SERIES.values())


def test_intervals_span_date_boundaries(silver):
    assert collect_sorted_rows(
        filter_by_tag(silver, "midnight"), "date", "interval_seconds"
    ) == [
        (date(2026, 6, 8), None),
        (date(2026, 6, 9), 10.0),
        (date(2026, 6, 9), 10.0),
    ]


def test_gold_applies_its_own_gap_threshold(silver):
    assert collect_rows(
        availability(filter_by_tag(silver, "mixed flow"), gap_seconds=300)
    ) == [("mixed flow", 330, 10, 0, 330 / 340 * 100)]


def test_gold_uses_stored_status(spark):
    all_stopped_df = classify_status(
        readings(spark, make_readings(*MIXED_STATE_POINTS)),
        Thresholds(running_above_value=100),
    )
    assert collect_rows(availability(all_stopped_df)) == [("M1", 0, 40, 300, 0)]


def test_gap_duration_is_attributed_to_preceding_reading(silver):
    durations_df = split_durations_by_state(filter_by_tag(silver, "gap excluded"))
    assert collect_sorted_rows(
        durations_df, "time", "running_seconds", "stopped_seconds", "gap_seconds"
    ) == [
        (at(0), 10, 0, 0),
        (at(10), 0, 10, 0),
        (at(20), 0, 0, 300),
    ]


def test_fleet_rollup_avoids_bigint_overflow_of_microsecond_totals(spark):
    large_duration_us = 5 * 10**18
    summaries = [
        (tag, 2, 0, large_duration_us, True, 30, 3, 1, large_duration_us)
        for tag in ("a", "b")
    ]
    rollup_df = compute_availability_rollup(
        spark.createDataFrame(summaries, SUMMARY_SCHEMA), table(spark, "machines", [])
    )
    assert (
        collect_rows(rollup_df, "machines", "gap_seconds", "availability_percent")
        == [pytest.approx((2, 1e13, 75))] * 3
    )


def test_column_mapping_rejects_rows_with_null_time_or_tag(spark):
    rows = [(1, 7, None), (5, 7, 90), (None, 7, 1), (2, None, 1)]
    events_df = spark.createDataFrame(rows, "second INT, source INT, level INT")
    mapping = ColumnMapping(
        F.timestamp_seconds("second"),
        F.col("source").cast("string"),
        F.col("level"),
        F.lit("C"),
    )
    result = compute_mapped_availability(events_df, mapping, Thresholds())
    assert (collect_rows(result.availability), result.rejected_rows) == (
        [("7", 0, 4, 0, 0)],
        2,
    )
