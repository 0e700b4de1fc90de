"""Tests for running aggregates, as-of joins, interval grouping and graph algorithms against brute-force results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import floor_to_multiple
from shopfloor.operators.cumulative import (
    with_running_aggregates,
    as_of_join,
    with_event_slice,
    with_global_row_number,
)
from shopfloor.operators.graph import find_connected_components, find_roots
from shopfloor.operators.incidents import group_gaps_into_incidents
from tests.builders import make_arrow_table, collect_rows, collect_sorted_rows
from tests.parity import assert_same_rows


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def components_from_edges(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def components_from_labels(labeled_nodes):
    return {
        frozenset(node for node, node_label in labeled_nodes if node_label == label)
        for _, label in labeled_nodes
    }


def test_running_aggregates_match_unsliced_window(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", None]),
            rng.randint(-40, 40),
            rng.choice([None, -3, 1, 9]),
            None,
        )
        for _ in range(200)
    ]
    rows += [("a", position, None, position) for position in (-33, 0, 14)]
    df = create_dataframe(
        spark, "key STRING, place BIGINT, amount BIGINT, setting BIGINT", rows
    )
    key_window = Window.partitionBy("key").orderBy("place")
    expected_df = df.withColumns(
        {
            "total": F.sum("amount").over(key_window),
            "peak": F.max("amount").over(key_window),
            "current": F.last("setting", True).over(key_window),
        }
    )
    actual_df = with_running_aggregates(
        df,
        ["key"],
        "place",
        floor_to_multiple("place", 7),
        sums={"total": F.col("amount")},
        maxima={"peak": F.col("amount")},
        latest={"current": F.col("setting")},
    )
    assert_same_rows(actual_df.drop("slice"), expected_df)


def test_oversized_event_slices_are_split_and_preserve_order(strained_spark):
    steps_us = {"calm": 60_000_000, "busy": 1_000_000, "flickering": 5_000}
    rows = [
        (tag, (n - 100) * step_us)
        for tag, step_us in steps_us.items()
        for n in range(300)
    ]
    sliced_df = with_event_slice(
        create_dataframe(strained_spark, "tag STRING, at_us BIGINT", rows),
        ["tag"],
        "at_us",
    )
    running_counts_df = with_running_aggregates(
        sliced_df, ["tag"], "at_us", F.col("slice"), sums={"so_far": F.lit(1)}
    )
    actual = collect_sorted_rows(running_counts_df, "tag", "at_us", "slice", "so_far")
    assert [row[3] for row in actual] == list(range(1, 301)) * 3
    slice_sizes = Counter((tag, start_us) for tag, _, start_us, _ in actual)
    assert set(slice_sizes.items()) >= {
        (("calm", 0), 10),
        (("busy", 0), 10),
        (("flickering", 0), 20),
    }
    assert max(slice_sizes.values()) == 20


def test_as_of_join_ignores_future_facts_and_keeps_all_left_rows(spark):
    far_future_us = 10**12
    facts_df = create_dataframe(
        spark,
        "tag STRING, at_us BIGINT, value INT",
        [("a", 10, 1), ("a", 10, 2), ("a", far_future_us, 3)],
    )
    left_rows = [
        ("a", 9),
        ("a", 10),
        ("a", 10),
        ("a", far_future_us - 1),
        ("b", 10),
        (None, 10),
    ]
    joined_df = as_of_join(
        create_dataframe(spark, "tag STRING, at_us BIGINT", left_rows), facts_df
    )
    assert collect_sorted_rows(joined_df, "tag", "at_us", "fact.value") == [
        (None, 10, None),
        ("a", 9, None),
        ("a", 10, 2),
        ("a", 10, 2),
        ("a", far_future_us - 1, 2),
        ("b", 10, None),
    ]


def test_global_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values_df = session.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 > 0, id, 7) AS v"
    )
    expected = sorted(n if n % 3 else 7 for n in range(3000))
    assert collect_rows(with_global_row_number(values_df, ["v"])) == list(
        enumerate(expected, start=1)
    )


def test_find_roots_resolves_long_chain(spark):
    edges = [(n, n - 1) for n in range(1, 40)] + [(101, 100), (102, 100)]
    roots_df = find_roots(create_dataframe(spark, "node BIGINT, parent BIGINT", edges))
    expected = [(n, 0, n) for n in range(1, 40)] + [(101, 100, 1), (102, 100, 1)]
    assert collect_sorted_rows(roots_df, "node", "root", "depth") == expected


def test_connected_components_of_chain_star_and_cycle(spark):
    edges = [
        *pairwise(range(60)),
        *((100, leaf) for leaf in range(101, 130)),
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    actual = collect_rows(
        find_connected_components(
            create_dataframe(spark, "node BIGINT, other BIGINT", edges)
        ),
        "node",
        "component",
    )
    assert components_from_labels(actual) == components_from_edges(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("gap_count", [120, 300])
def test_incidents_match_brute_force_pairwise_grouping(spark, gap_count):
    rng = random.Random(gap_count)
    gaps = {
        f"m{n}": (rng.randrange(-40, 40), rng.randrange(100, 180))
        for n in range(gap_count)
    }
    edges = [
        (a, b)
        for a, b in combinations(gaps, 2)
        if all(abs(x - y) <= 3 for x, y in zip(gaps[a], gaps[b]))
    ]
    gaps_df = create_dataframe(
        spark,
        "tag STRING, start_us BIGINT, end_us BIGINT",
        [(tag, *bounds) for tag, bounds in gaps.items()],
    )
    actual = collect_rows(
        group_gaps_into_incidents(gaps_df, timedelta(microseconds=3)),
        "tag",
        "incident_tag",
    )
    assert components_from_labels(actual) == components_from_edges(gaps, edges)
