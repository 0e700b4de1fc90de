"""Test sharding by stratified interleaving against an in-memory global sort."""

from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

SOURCE_SIZES = {"hot": 601, "b": 200, "c": 200, "tiny": 3, None: 37}
ROWS = [
    (n, f"text {n}", source)
    for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def test_rows_are_ordered_by_fractional_rank_and_shards_are_stratified_by_source(
    strained_spark,
):
    docs = make_documents_df(strained_spark, ROWS)
    ids_by_source = defaultdict(list)
    for _, doc_id, source in collect_sorted_rows(
        docs.select(F.xxhash64(F.lit(5), "doc_id", "text"), "doc_id", "source")
    ):
        ids_by_source[source].append(doc_id)
    expected = sorted(
        (Fraction(2 * rank + 1, 2 * len(ids)), source or "", doc_id)
        for source, ids in ids_by_source.items()
        for rank, doc_id in enumerate(ids)
    )

    assignments = collect_sorted_rows(
        assign_shards(docs, 8, seed=5), "shard", "slot", "doc_id", "source"
    )
    assert [row[2] for row in assignments] == [row[2] for row in expected]
    counts = Counter(row[0] for row in assignments)
    assert set(counts.values()) == {130, 131}
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]
    shard_source_counts = Counter((row[0], row[3]) for row in assignments)
    assert all(
        abs(shard_source_counts[shard, source] - size / 8) <= 2
        for shard in range(8)
        for source, size in SOURCE_SIZES.items()
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")

    def get_assignments(session, num_partitions, seed):
        return collect_sorted_rows(
            assign_shards(make_documents_df(session, ROWS, num_partitions), 4, seed),
            "doc_id",
            "shard",
            "slot",
        )

    assert (
        get_assignments(spark, 1, seed=0)
        == get_assignments(other_session, 7, seed=0)
        != get_assignments(spark, 1, seed=1)
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, "same")] * 20, [(1, "a"), (2, "b")], []]
)
def test_assigns_unique_slots_for_edge_case_duplicate_small_and_empty_inputs(
    spark, rows
):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "slot", "rank", "total", "lot"
    )
    sharded_df = assign_shards(docs, 3)
    assert sharded_df.columns == [
        *(name for name in docs.columns if name != "slot"),
        "shard",
        "slot",
    ]
    actual = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text", "rank")
    assert Counter(row[2:] for row in actual) == Counter(
        (*row, "my rank") for row in rows
    )
    counts = [sum(row[0] == shard for row in actual) for shard in range(3)]
    assert max(counts) - min(counts) <= 1
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(3) for slot in range(counts[shard])
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, ROWS[:600]), 2), str(tmp_path / "out")
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(300))
