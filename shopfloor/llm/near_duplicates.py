"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

A shingle with term frequency tf and document frequency df among the corpus's N distinct texts has weight
(1 + ln tf) * (1 + ln(N / df) / ln N), so boilerplate contributes less to similarity than a rare passage. Dividing by
ln N keeps the IDF between 1 and 2 at any corpus size; otherwise one new word could outweigh a widely copied text.
Texts share an edge if their weighted Jaccard similarity reaches the threshold, and clusters are connected components.

1. Remove exact duplicates, hash-partition the texts into blocks, and join the exact df of each shingle to its blocks.
2. Compute each text's signature by consistent weighted sampling and split it into LSH bands. Shingles unique to a text
   cannot match, so only their total weight is kept. Texts with too much unique weight to reach the threshold are pruned.
3. Texts that share a band bucket are candidates. Group them by the bucket's hub (its smallest node), split each group
   into tiles of bounded size, and compute exact similarities per tile. A tile emits a spanning forest, not all pairs.
4. If a multi-tile group still has several clusters, compare the texts outside its largest cluster with all its tiles.
   No candidate is skipped, and a cluster of near duplicates takes linear time regardless of its size.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopfloor.llm.columns import align_key_type, pack_row, text_digest, normalize_text
from shopfloor.llm.frequencies import (
    KEY_COUNTS_SCHEMA,
    lookup_totals,
    count_repeated_keys,
    join_totals_to_blocks,
)
from shopfloor.llm.texts import to_byte_buffer
from shopfloor.llm.weighted_minhash import (
    hash_bands,
    consistent_weighted_sample,
    hash_shingles,
    pairwise_weighted_jaccard,
)
from shopfloor.llm.workers import map_batches, get_shuffle_partitions
from shopfloor.operators.graph import find_connected_components
from shopfloor.session import setting
from shopfloor.workspace import materialize, materialize_with_metric

_VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "total": pa.float64(),
        "elements": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
# Fixed cost added to each row's size, which bounds the number of rows in a block or tile.
_ROW_OVERHEAD = 256
_MIN_TILE_SIZE = 1 << 14
# Weights are float32, so allow for rounding error when a similarity is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold, LSH parameters and per-task size limits for near-duplicate detection.

    A pair with similarity s shares a band with probability 1 - (1 - s ** band_samples) ** bands, which by default is
    99.995% at the threshold. ``block_bytes``, ``fan_out`` and ``tile_shingles`` do not affect results. ``fan_out`` is
    the number of blocks that share a salt when document frequencies are joined back to them.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    seed: int = 0
    block_bytes: int = 4 << 20
    fan_out: int = 1024
    tile_shingles: int = 1 << 18


DEFAULT_SETTINGS = MinHashSettings()


def cluster_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = DEFAULT_SETTINGS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``doc_id`` and ``class_id`` of each row of ``docs``. ``class_id`` is the smallest id in the cluster.

    Texts are compared in full. Null texts are treated as empty, and texts with no words are clustered only if equal.
    Duplicate rows are preserved. ``class_id`` is null only if every id in the cluster is null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    doc_digests, canonical_docs = _find_canonical_docs(docs, settings, doc_id, text)
    class_id = F.coalesce("keeper.doc_id", "doc_id")
    return doc_digests.join(canonical_docs, "digest", "left").select(
        "doc_id", class_id.alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = DEFAULT_SETTINGS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, preserving all columns regardless of their names.

    The row with the smallest id is kept, with nulls last. Ties are broken by text digest, and arbitrarily if the
    digests are also equal.
    """
    doc_digests, canonical_docs = _find_canonical_docs(docs, settings, doc_id, text)
    canonical_keys = doc_digests.join(canonical_docs, "digest", "anti").select(
        _canonical_sort_key(F.col("doc_id"), F.col("digest")).alias("keeper")
    )
    canonical_keys = canonical_keys.union(canonical_docs.select("keeper").distinct())
    keyed_docs = pack_row(
        docs,
        keeper=_canonical_sort_key(F.col(doc_id), text_digest(normalize_text(text))),
    )
    return (
        align_key_type(keyed_docs, canonical_keys, "keeper")
        .dropDuplicates(["keeper"])
        .join(canonical_keys, "keeper")
        .select("row.*")
    )


def _canonical_sort_key(doc_id: Column, digest: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("is_unnamed"),
        doc_id.alias("doc_id"),
        digest.alias("digest"),
    )


def _find_canonical_docs(
    docs: DataFrame, settings: MinHashSettings, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and the canonical key (``keeper``) per digest in a multi-row cluster."""
    docs = docs.select(
        F.col(doc_id).alias("doc_id"), normalize_text(text).alias("text")
    )
    digest = text_digest(F.col("text"))
    size = F.octet_length("text").cast("long") + _ROW_OVERHEAD
    doc_digests = materialize(
        docs.select("doc_id", digest.alias("digest"), size.alias("size"))
    )
    distinct_texts, corpus_stats = materialize_with_metric(
        doc_digests.groupBy("digest", "size").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        ),
        F.struct(
            F.count("*").alias("texts"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("size"),
        ),
    )
    vectors = _sketch_texts(
        docs.select("text"), corpus_stats["texts"], corpus_stats["size"], settings
    )
    components = vectors.select("node", "digest").join(
        _find_duplicate_components(vectors, settings), "node"
    )

    sort_key = _canonical_sort_key(F.col("doc_id"), F.col("digest"))
    duplicates = distinct_texts.join(components, "digest", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.select("digest", "component", sort_key.alias("first"))
    )
    canonical_keys = materialize(
        duplicates.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    canonical_docs = duplicates.join(canonical_keys, "component", "left").select(
        "digest", F.coalesce("keeper", "first").alias("keeper")
    )
    return doc_digests, canonical_docs


def _sketch_texts(
    texts: DataFrame, n_texts: int, corpus_bytes: int, settings: MinHashSettings
) -> DataFrame:
    """Return a ``_VECTOR_SCHEMA`` row for each distinct text with enough shared weight to have a near duplicate."""
    spark = texts.sparkSession
    n_blocks = max(
        math.ceil(corpus_bytes / settings.block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    n_salts = math.ceil(n_blocks / settings.fan_out)
    block_id = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    batch_deduplicated = map_batches(
        texts, _deduplicate_batches, "text STRING"
    ).withColumn("block", block_id)
    # Remove duplicates from different tasks as they stream in, before a whole block is loaded into memory.
    blocks = batch_deduplicated.repartition("block").distinct()

    def count_shingles(group_key: tuple, held: pa.Table) -> pa.Table:
        shingles, counts = _ShingleBlock(held, settings).tally()
        return pa.table(
            {
                "block": np.full(len(counts), group_key[0].as_py()),
                "key": shingles.view(np.int64),
                "count": counts,
            }
        )

    def sketch_block(group_key: tuple, held: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        if len(doc_freqs) == 0:
            return _VECTOR_SCHEMA.empty_table()
        vectors = sorted(
            _ShingleBlock(held, settings).vectors(doc_freqs, n_texts),
            key=lambda row: row["digest"],
        )
        for index, vector in enumerate(vectors):
            # Node ids are unique and increase with a text's fraction of unique weight, so the smallest is most central.
            vector["node"] = (
                int(vector["own_share"] * (1 << 14)) << 48
                | index * n_blocks + group_key[0].as_py()
            )
        return pa.Table.from_pylist(vectors, _VECTOR_SCHEMA)

    block_counts = blocks.groupBy("block").applyInArrow(
        count_shingles, KEY_COUNTS_SCHEMA
    )
    with setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        # Materialize the totals first so that their shuffle files are freed before the join writes its own.
        doc_freqs = join_totals_to_blocks(
            block_counts,
            materialize(count_repeated_keys(block_counts, n_salts)),
            n_salts,
        )
        cogrouped = blocks.groupBy("block").cogroup(doc_freqs.groupBy("block"))
        return materialize(
            cogrouped.applyInArrow(sketch_block, from_arrow_schema(_VECTOR_SCHEMA))
        )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, so that a heavily duplicated text does not skew its block."""
    return (pa.record_batch({"text": pc.unique(batch["text"])}) for batch in batches)


class _ShingleBlock:
    """The distinct texts of one block and all their shingle occurrences."""

    def __init__(self, held: pa.Table, settings: MinHashSettings):
        self._settings = settings
        self._texts = held["text"].combine_chunks()
        self._shingles, self._offsets = hash_shingles(
            self._texts, settings.shingle_words
        )
        is_first = np.ones(len(self._shingles) + 1, bool)
        is_first[1:-1] = self._shingles[1:] != self._shingles[:-1]
        is_first[self._offsets] = True
        self._is_first = is_first[:-1]

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles in ascending order and their document frequencies within this block."""
        return np.unique(self._shingles[self._is_first], return_counts=True)

    def vectors(self, repeated_counts: pa.Table, n_texts: int) -> Iterator[dict]:
        """Yield a vector for each text that may have a near duplicate, given corpus-wide counts of repeated shingles."""
        settings = self._settings
        distinct_shingles, inverse_indices = np.unique(
            self._shingles, return_inverse=True
        )
        doc_freqs = lookup_totals(repeated_counts, distinct_shingles)[inverse_indices]
        # Each occurrence of a shingle is a separate element, weighted by its increment to 1 + ln tf. The minimum of
        # two texts' weights for a shingle then equals the total weight of the elements they share.
        positions = np.arange(len(self._shingles))
        occurrence_indices = positions - np.maximum.accumulate(
            positions * self._is_first
        )
        weights = (1 + np.log(n_texts / doc_freqs) / math.log(max(n_texts, 2))).astype(
            np.float32
        )
        weights[~self._is_first] *= np.log1p(1 / occurrence_indices[~self._is_first])
        elements = self._shingles + occurrence_indices.view(np.uint64)
        is_shared = doc_freqs > 1

        text_indices = np.repeat(np.arange(len(self._texts)), np.diff(self._offsets))
        total_weights, unique_weights = (
            np.bincount(text_indices, w, len(self._texts))
            for w in (weights, weights * ~is_shared)
        )
        can_match = (total_weights > 0) & (
            total_weights - unique_weights
            >= (settings.threshold - _ROUNDING_TOLERANCE) * total_weights
        )
        for row in np.flatnonzero(can_match).tolist():
            shared_indices = self._offsets[row] + np.flatnonzero(
                is_shared[self._offsets[row] : self._offsets[row + 1]]
            )
            digest = hashlib.sha256(self._texts[row].as_buffer()).digest()
            run_starts = np.flatnonzero(self._is_first[shared_indices])
            keys = self._shingles[shared_indices[run_starts]]
            tf_idf = np.add.reduceat(weights[shared_indices], run_starts)
            if unique_weights[row]:
                # Represent the unique shingles by one text-specific key, sampled as often as all of them combined.
                keys = np.append(keys, np.frombuffer(digest, np.uint64, 1))
                tf_idf = np.append(tf_idf, unique_weights[row])
            signature = consistent_weighted_sample(
                keys, tf_idf, settings.bands * settings.band_samples, settings.seed
            )
            yield {
                "digest": digest,
                "own_share": unique_weights[row] / total_weights[row],
                "size": len(shared_indices) + _ROW_OVERHEAD,
                "total": total_weights[row],
                "elements": elements[shared_indices].tobytes(),
                "weights": weights[shared_indices].tobytes(),
                "bands": hash_bands(signature, settings.bands),
            }


def _find_duplicate_components(
    vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified edge."""
    candidates, n_multi_tile_rows = materialize_with_metric(
        _build_candidate_groups(vectors, settings), F.count_if(F.col("tiles") > 1)
    )
    tile_ids = F.expr(
        "if(node = hub, sequence(0L, tiles - 1), array(pmod(xxhash64(node), tiles)))"
    )
    assignments = candidates.select(
        "hub", "node", F.col("node").alias("label"), tile_ids.alias("meetings")
    )
    components = find_connected_components(
        _verify_candidates(assignments, vectors, settings)
    )
    if not n_multi_tile_rows:
        return components

    components = materialize(components)
    labeled = candidates.where("tiles > 1").join(components, "node", "left")
    labeled = materialize(
        labeled.select(
            "hub", "node", "size", F.coalesce("component", "node").alias("label")
        )
    )
    if (assignments := _assign_tile_pairs(labeled, settings)) is None:
        return components
    merges = find_connected_components(
        _verify_candidates(assignments, vectors, settings)
    )
    relabeled = components.join(merges.toDF("component", "merged"), "component", "left")
    relabeled = relabeled.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabeled.union(merges.join(components, "node", "anti"))


def _build_candidate_groups(vectors: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Group each ``node`` by ``hub``, the smallest node in an LSH bucket, and add the group's number of ``tiles``."""
    buckets = vectors.select("node", "size", F.explode("bands").alias("bucket"))
    hubs = (
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("texts"))
        .where("texts > 1")
    )
    candidates, total_size = materialize_with_metric(
        buckets.join(materialize(hubs), "bucket")
        .select("hub", "node", "size")
        .distinct(),
        F.sum("size"),
    )
    tile_size = _choose_tile_size(
        (total_size or 0) / get_shuffle_partitions(vectors.sparkSession), settings
    )
    n_tiles = F.least(F.count("*") - 1, F.ceil(F.sum("size") / tile_size))
    multi_tile_hubs = materialize(
        candidates.groupBy("hub").agg(n_tiles.alias("tiles")).where("tiles > 1")
    )
    return candidates.join(multi_tile_hubs, "hub", "left").fillna({"tiles": 1})


def _choose_tile_size(size_per_task: float, settings: MinHashSettings) -> float:
    """Choose a bounded tile size that spreads work over all tasks, so that one large cluster causes no stragglers."""
    return min(max(size_per_task, _MIN_TILE_SIZE), settings.tile_shingles)


def _assign_tile_pairs(
    labeled: DataFrame, settings: MinHashSettings
) -> DataFrame | None:
    """Re-tile each candidate group, with separate tiles for its largest cluster, and assign nodes to tile pairs.

    Pairs within the largest cluster are skipped. Returns None if every group is already a single cluster.
    """
    clusters = labeled.groupBy("hub", "label").agg(
        F.sum("size").alias("size"), F.count("*").alias("texts")
    )
    group_stats = clusters.groupBy("hub").agg(
        F.max(F.struct("size", "texts", "label")).alias("largest"),
        F.struct(F.sum("size").alias("size"), F.sum("texts").alias("texts")).alias(
            "whole"
        ),
    )
    largest = F.col("largest")
    group_totals = F.col("whole")
    other_size, other_texts = (
        group_totals[name] - largest[name] for name in ("size", "texts")
    )
    group_stats, comparison_cost = materialize_with_metric(
        group_stats.where(other_texts > 0),
        F.sum(1.0 * other_size * group_totals["size"]),
    )
    if comparison_cost is None:
        return None
    tile_size = _choose_tile_size(
        math.sqrt(comparison_cost / get_shuffle_partitions(labeled.sparkSession)),
        settings,
    )
    n_largest_tiles = F.least(largest["texts"], F.ceil(largest["size"] / tile_size))
    n_other_tiles = F.least(other_texts, F.ceil(other_size / tile_size))
    is_in_largest = F.col("label") == largest["label"]
    node_hash = F.xxhash64("node")
    tile = F.when(
        is_in_largest, n_other_tiles + F.pmod(node_hash, n_largest_tiles)
    ).otherwise(F.pmod(node_hash, n_other_tiles))
    paired_tiles = F.sequence(
        F.lit(0),
        F.when(is_in_largest, n_other_tiles).otherwise(n_other_tiles + n_largest_tiles)
        - 1,
    )
    pair_ids = F.transform(
        paired_tiles,
        lambda paired_tile: F.greatest(tile, paired_tile) * n_other_tiles
        + F.least(tile, paired_tile),
    )
    return labeled.join(group_stats, "hub").select(
        "hub", "node", "label", pair_ids.alias("meetings")
    )


def _verify_candidates(
    assignments: DataFrame, vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges (``node``, ``other``) between labels connected by similar texts within each tile or tile pair."""
    assigned_vectors = assignments.join(
        vectors.select("node", "total", "elements", "weights"), "node"
    )
    comparison_groups = (
        assigned_vectors.withColumn("meeting", F.explode("meetings"))
        .drop("meetings")
        .groupBy("hub", "meeting")
    )
    return comparison_groups.applyInArrow(
        lambda group: _find_spanning_edges(group, settings.threshold),
        "node BIGINT, other BIGINT",
    )


def _find_spanning_edges(vectors: pa.Table, threshold: float) -> pa.Table:
    elements, offsets = to_byte_buffer(vectors["elements"].combine_chunks())
    weights, _ = to_byte_buffer(vectors["weights"].combine_chunks())
    text_indices = np.repeat(np.arange(len(vectors)), np.diff(offsets) // 8)
    similarities = pairwise_weighted_jaccard(
        text_indices,
        elements.view(np.uint64),
        weights.view(np.float32),
        vectors["total"].to_numpy(),
    )
    labels = vectors["label"].to_numpy()
    adjacency = (similarities >= threshold - _ROUNDING_TOLERANCE) | (
        labels[:, None] == labels
    )
    roots = labels.copy()
    visited = np.zeros(len(labels), bool)
    for root in np.argsort(labels).tolist():
        frontier = adjacency[root] & ~visited
        while frontier.any():
            roots[frontier] = labels[root]
            visited |= frontier
            frontier = adjacency[frontier].any(axis=0) & ~visited
    labels, first_indices = np.unique(labels, return_index=True)
    is_relabeled = roots[first_indices] != labels
    return pa.table(
        {"node": labels[is_relabeled], "other": roots[first_indices][is_relabeled]}
    )
