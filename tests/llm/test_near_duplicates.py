"""Test weighted MinHash clustering against a brute-force pairwise reference, and test its components."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
import pytest

from shopfloor.llm.frequencies import (
    KEY_COUNTS_SCHEMA,
    lookup_totals,
    count_repeated_keys,
    join_totals_to_blocks,
)
from shopfloor.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shopfloor.llm.weighted_minhash import consistent_weighted_sample
from tests.builders import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    find_words,
)


def mutate_text(text, seed, num_edits):
    rng = random.Random(str(seed))
    words = find_words(text)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def brute_force_clusters(rows, threshold=0.8):
    def count_shingles(text):
        words = find_words(text.lower())
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )

    counts = {text: count_shingles(text) for _, text in rows}
    doc_freqs = Counter(
        shingle for term_freqs in counts.values() for shingle in term_freqs
    )
    idf = {
        shingle: 1 + math.log(len(counts) / count, max(len(counts), 2))
        for shingle, count in doc_freqs.items()
    }
    vectors = {
        text: {s: (1 + math.log(tf)) * idf[s] for s, tf in term_freqs.items()}
        for text, term_freqs in counts.items()
    }
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}
    clusters = {text: {text} for text in vectors}
    for (left_text, left), (right_text, right) in combinations(vectors.items(), 2):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if (
            overlap
            and overlap / (totals[left_text] + totals[right_text] - overlap)
            >= threshold
        ):
            merged = clusters[left_text] | clusters[right_text]
            clusters |= dict.fromkeys(merged, merged)
    min_doc_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    return {
        doc_id: min(min_doc_ids[member] for member in clusters[text])
        for doc_id, text in rows
    }


def make_near_duplicate_texts():
    texts = [generate_text(n, 40 + n) for n in range(60)]
    texts += (
        [mutate_text(texts[n], n, 1 + n % 3) for n in range(60)]
        + texts[:5]
        + [texts[7].upper()]
    )
    chain = [generate_text("chain", 200)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], step, 2))
    base_text = generate_text("family", 300)
    variants = [mutate_text(base_text, n, 1 + n % 6) for n in range(70)]
    second_order_variants = [mutate_text(text, text, 1) for text in variants[5::6]]
    boilerplate = [
        f"{generate_text('license', 100)} {generate_text(('own', n), 25)}"
        for n in range(30)
    ]
    repetitive_texts = [
        f"{'la la la di da ' * repeats}{generate_text('verse', 12)}"
        for repeats in (2, 3, 9, 40, 45)
    ]
    return [
        *texts,
        *chain,
        *variants,
        *second_order_variants,
        *boilerplate,
        *repetitive_texts,
        "Two words",
        "two  WORDS",
        "two words more",
    ]


@pytest.mark.parametrize(
    "settings",
    [
        MinHashSettings(),
        MinHashSettings(block_bytes=20_000, fan_out=3, tile_shingles=3000),
    ],
    ids=["whole neighborhoods", "many blocks and tiles"],
)
def test_clusters_match_brute_force(strained_spark, settings):
    texts = make_near_duplicate_texts()
    rows = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    expected = brute_force_clusters(rows)
    cluster_sizes = Counter(expected.values())
    assert max(cluster_sizes.values()) > 12 and Counter(cluster_sizes.values())[1] > 60
    assert (
        dict(
            collect_rows(
                cluster_near_duplicates(
                    make_documents_df(strained_spark, rows), settings
                )
            )
        )
        == expected
    )


def test_cluster_spanning_half_the_corpus_is_not_split(spark):
    original = generate_text("popular", 150)
    near_duplicates = [original, *(mutate_text(original, n, 2) for n in range(999))]
    rows = list(
        enumerate(near_duplicates + [generate_text(n, 30) for n in range(1000)])
    )
    assert dict(
        collect_rows(cluster_near_duplicates(make_documents_df(spark, rows)))
    ) == {n: n * (n >= 1000) for n, _ in rows}


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    duplicates = [
        (20, mutate_text(EDGE_CASE_TEXTS[-1], 0, 300)),
        (None, EDGE_CASE_TEXTS[4]),
        (21, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + duplicates),
        "digest",
        "keeper",
        "class_id",
        "block",
    )
    duplicate_assignments = Counter([(1, 0), (21, 0), (20, 14), (None, 4)])
    assert Counter(
        collect_rows(cluster_near_duplicates(docs))
    ) == duplicate_assignments + Counter(
        (n, n) for n, _ in make_edge_case_rows() if n != 1
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(
        {row for row in make_edge_case_rows() if row[0] != 1}
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, " ")], [(1, "alone")]],
    ids=["no rows", "no words", "one text"],
)
def test_inputs_without_candidate_pairs_yield_singleton_clusters(spark, rows):
    assert sorted(
        collect_rows(cluster_near_duplicates(make_documents_df(spark, rows)))
    ) == [(n, n) for n, _ in rows]


@pytest.mark.parametrize("size", [3, 2000])
def test_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size, np.uint64)
    left = rng.gamma(2, 3, size)
    right = left * rng.choice([0.1, 1, 3], size)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    collision_rate = np.mean(
        consistent_weighted_sample(keys, left, 4000, 0)
        == consistent_weighted_sample(keys, right, 4000, 0)
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("salts", [1, 3, 100])
def test_salted_join_returns_exact_key_totals_for_each_block(strained_spark, salts):
    rng = random.Random(5)
    blocks = [*range(7), 63, 64]
    keys = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(300))]
    occurrences = [(rng.choice(blocks), rng.choice(keys)) for _ in range(2000)]
    occurrences += [(block, key) for block in blocks for key in (0, block + 1)]
    key_counts_df = strained_spark.createDataFrame(
        [(*pair, count) for pair, count in Counter(occurrences).items()],
        KEY_COUNTS_SCHEMA,
    )

    repeated_keys_df = count_repeated_keys(key_counts_df, salts)
    assert sorted(collect_rows(repeated_keys_df.filter("key = 0"), "salt")) == sorted(
        {(n % min(salts, 64),) for n in blocks}
    )
    joined = join_totals_to_blocks(key_counts_df, repeated_keys_df, salts).toArrow()
    totals = Counter(key % 2**64 for _, key in occurrences)
    for block in blocks:
        block_totals = joined.filter(pc.field("block") == block)
        block_keys = sorted(
            {key % 2**64 for block_id, key in occurrences if block_id == block}
        )
        joined_keys = {key % 2**64 for key in block_totals["key"].to_pylist()}
        assert (
            joined_keys & set(block_keys)
            == {key for key in block_keys if totals[key] > 1}
            != set(block_keys)
        )
        assert lookup_totals(
            block_totals, np.array(block_keys, np.uint64)
        ).tolist() == [totals[key] for key in block_keys]
