"""Tests that the sliced timeline matches a sorted list per machine, regardless of slice boundaries."""

from collections import Counter
from itertools import groupby, pairwise

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros
from shopfloor.operators.availability import availability
from shopfloor.operators.readings import classify_status, enrich_readings
from shopfloor.operators.timeline import Timeline
from tests.builders import (
    DAY,
    HOUR,
    at,
    readings,
    collect_rows,
    make_readings,
    collect_sorted_rows,
)

BEFORE_1970 = -21_000 * DAY

READINGS = st.lists(
    st.tuples(
        st.sampled_from(
            [
                at(base + offset)
                for base in (0, HOUR, 9 * DAY, BEFORE_1970)
                for offset in range(-40, 50, 10)
            ]
        ),
        st.sampled_from(["a", "A", ""]),
        st.sampled_from([25.0, 40.0, 55.0]),
        st.sampled_from(["C", ""]),
    ),
    min_size=1,
    max_size=40,
)


def group_rows_by_tag(rows):
    return [
        list(tag_rows)
        for _, tag_rows in groupby(
            sorted(rows, key=lambda r: (r[1], r)), key=lambda r: r[1]
        )
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=READINGS, copies=st.sampled_from([0, 100]))
@example(
    rows=make_readings(
        (BEFORE_1970 - 5, 55), (BEFORE_1970 + 5, 25), (BEFORE_1970 + 5, 55), (0, 25)
    ),
    copies=100,
)
def test_lag_lead_and_totals_match_sorted_list_reference(strained_spark, rows, copies):
    rows = rows + rows[:1] * copies
    df = readings(strained_spark, rows)
    timeline = Timeline(df)
    expected_previous = []
    expected_next = []
    expected_totals = {}
    for tag_rows in group_rows_by_tag(rows):
        times = [to_micros(row[0]) for row in tag_rows]
        expected_previous += [
            (*row, time) for row, time in zip(tag_rows, [None, *times])
        ]
        expected_next += [
            (*row, time) for row, time in zip(tag_rows, [*times[1:], None])
        ]
        for row, (start, end) in zip(tag_rows, pairwise(times)):
            state_index = 2 if end - start > 30e6 else 0 if row[2] > 40 else 1
            expected_totals.setdefault(row[1], [0, 0, 0])[state_index] += (
                end - start
            ) / 1e6

    assert Counter(collect_rows(timeline.with_previous("us"))) == Counter(
        expected_previous
    )
    assert Counter(collect_rows(timeline.with_next("us"))) == Counter(expected_next)
    assert {
        tag: sums for tag, *sums, _ in collect_rows(availability(classify_status(df)))
    } == expected_totals


def test_skewed_tag_or_timestamp_produces_small_slices(strained_spark):
    dense_rows = make_readings(*[(second, 55) for second in range(600)], tag="dense")
    same_time_rows = make_readings(
        *[(0, value % 200) for value in range(600)], tag="echo"
    )
    timeline = Timeline(
        readings(
            strained_spark,
            dense_rows + same_time_rows + make_readings((0, 55), (10, 55)),
        )
    )

    sliced_df = timeline.sliced()
    tag_counts_df = sliced_df.groupBy("tag").agg(
        F.count_distinct("slice"), F.count("*")
    )
    assert collect_sorted_rows(tag_counts_df) == [
        ("M1", 1, 2),
        ("dense", 60, 600),
        ("echo", 1, 1),
    ]
    assert (
        sliced_df.groupBy("tag", "slice").count().agg(F.max("count")).first()[0] == 10
    )
    assert collect_sorted_rows(sliced_df.groupBy("tag").sum("copies")) == [
        ("M1", 2),
        ("dense", 600),
        ("echo", 600),
    ]


def test_many_skewed_tags_stay_within_slice_limit(strained_spark):
    rows = [
        row
        for tag in range(300)
        for row in make_readings(*[(0, 55)] * 50, (5, 25), (20, 25), tag=f"M{tag}")
    ]
    sliced_df = Timeline(readings(strained_spark, rows)).sliced()
    slice_counts_df = sliced_df.groupBy("tag", "slice").agg(
        F.count("*"), F.sum("copies")
    )
    assert Counter(row[2:] for row in collect_rows(slice_counts_df)) == {
        (2, 51): 300,
        (1, 1): 300,
    }


def test_non_orderable_columns_are_preserved_under_skew(strained_spark):
    rows = make_readings((-50, 0), *[(0, number % 7) for number in range(100)])
    labeled_df = readings(strained_spark, rows).withColumn(
        "labels", F.create_map(F.lit("value"), "value")
    )
    enriched_rows = collect_rows(
        enrich_readings(labeled_df), "value", "interval_seconds", "labels"
    )
    assert all(labels == [("value", value)] for value, _, labels in enriched_rows)
    expected = [(0, None), (0, 50), *[(number % 7, 0) for number in range(1, 100)]]
    assert Counter(row[:2] for row in enriched_rows) == Counter(expected)
