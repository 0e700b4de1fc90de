"""Test entropy balancing: per-source targets, sampling rates, and rounding of rates to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopfloor.llm.mixing import balance_sources, expand_copies, assign_cyclic_weights
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    collect_dicts,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    find_words,
)


def run_balance_sources(spark, sizes, weights, num_partitions=3, **kwargs):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "doc_id LONG, source STRING, n LONG"
    )
    weights_df = spark.createDataFrame(
        list(weights.items()), "source STRING, weight INT"
    )
    return balance_sources(
        docs.repartition(num_partitions),
        weights_df,
        size=F.col("n"),
        identity=("doc_id",),
        **kwargs
    )


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in collect_dicts(plan_df):
        groups[row["source"]].append(row)
    return groups


def test_rates_are_exponential_tilts_that_meet_capped_targets(strained_spark):
    rng = random.Random(6)
    counts = {"hot": 900, "raised": 300, "capped": 30, None: 100}
    sizes = {
        source: [round(rng.lognormvariate(4, 1.3)) for _ in range(count)]
        for source, count in counts.items()
    }
    groups = group_by_source(
        run_balance_sources(
            strained_spark,
            sizes,
            {"hot": 1, "raised": 4, "capped": 9, None: 1},
            budget=0.6,
        )
    )

    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    scale = (0.6 * sum(totals.values()) - 2 * totals["capped"]) / 6
    targets = {
        "hot": scale,
        "raised": 4 * scale,
        "capped": 2 * totals["capped"],
        None: scale,
    }
    assert (
        targets["hot"] < totals["hot"] / 4
        and 1.3 * totals["raised"] < targets["raised"] < 2 * totals["raised"]
    )
    for source, rows in groups.items():
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            totals[source],
            pytest.approx(targets[source]),
        )
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            targets[source], rel=2e-5
        )
        assert (
            abs(sum(row["copies"] * row["size"] for row in rows) - targets[source])
            <= max(sizes[source]) / 2 + 1
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
            for row in rows
        )
    for source in ("hot", "raised"):
        tilts = [
            math.log(r["rate"]) / r["size"]
            for r in groups[source]
            if r["size"] > 9 and 0.05 < r["rate"] < 2
        ]
        assert len(tilts) > 20 and tilts == pytest.approx(
            [tilts[0]] * len(tilts), rel=1e-3
        )


def test_sampling_is_deterministic_and_seed_breaks_size_ties(spark):
    def get_copy_counts(num_partitions, seed):
        plan_df = run_balance_sources(
            spark, {"a": [10] * 200}, {"a": 1}, num_partitions, budget=1.25, seed=seed
        )
        return [count for _, count in collect_sorted_rows(plan_df, "doc_id", "copies")]

    baseline = get_copy_counts(1, seed=0)
    assert Counter(baseline) == {1: 150, 2: 50}
    assert baseline == get_copy_counts(5, seed=0) != get_copy_counts(1, seed=1)


def test_excludes_sources_without_weight_or_tokens_and_caps_copies_despite_excess_budget(
    spark,
):
    sizes = {"weighed": [5, None, -4], "unnamed": [7], "zero": [7], "hollow": [0]}
    plan_df = run_balance_sources(
        spark,
        sizes,
        {"weighed": 1, "zero": 0, "hollow": 3, "absent": 2},
        budget=9,
        max_copies=3,
    )
    assert [count for _, count in collect_sorted_rows(plan_df, "doc_id", "copies")] == [
        3,
        1,
        1,
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(expand_copies(plan_df), "doc_id", "copy") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, "the same row")] * 40, []],
    ids=["odd", "repeated", "none"],
)
def test_edge_case_inputs_preserve_rows_and_columns(spark, rows):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "size", "copies", "weight", "tilt"
    )
    plan_rows = collect_dicts(
        balance_sources(docs, assign_cyclic_weights(docs, [1]), budget=1.5)
    )
    expected = [
        (doc_id, len(find_words(text or "")), "my tilt") for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["tilt"]) for row in plan_rows
    ) == Counter(expected)
    sizes = [row["size"] for row in plan_rows]
    assert (
        abs(sum(row["size"] * row["copies"] for row in plan_rows) - 1.5 * sum(sizes))
        <= max(sizes, default=0) / 2 + 1
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "\uff5e", "\U0001f600", None]
    docs = make_documents_df(
        spark, [(n, "", source) for n, source in enumerate(sources * 2)]
    )
    assert dict(collect_rows(assign_cyclic_weights(docs, [5, 2, 1]))) == dict(
        zip(sources, [5, 2, 1, 5, 2, 1, 5])
    )
