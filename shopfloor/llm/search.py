"""Exact top-k search by integer inner product.

Candidates and queries are each hash-partitioned into blocks of bounded size. Every candidate block is indexed with an
M-tree and searched by every query block, and the per-block results are merged per query. Nothing is broadcast or
collected, so both sides can scale. The more clustered the vectors are, the more work the trees prune.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shopfloor.llm.metric_tree import MetricTree
from shopfloor.llm.workers import ship_package, get_value_sizes
from shopfloor.workspace import materialize_with_metric

_MATCH_COLUMNS = ("query_id", "query_hash", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) of each component as a double, clamped to a long; null if any is null or not finite."""
    components = vector.cast("array<double>")
    is_valid = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_valid, F.transform(components, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
    page_size: int = 256,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and an integer vector; see ``quantize``. Ties are broken by the smaller id. With
    ``exclude_self``, candidates with the query's id are excluded. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    Duplicate candidates are ranked separately, while duplicate queries are deduplicated. Other columns are ignored,
    and the result is empty if either input is.
    """
    if k < 1 or page_size < 2:
        raise ValueError(
            "k must be at least 1, and a page must hold at least two entries"
        )
    ship_package(candidates.sparkSession)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    query_df, n_query_blocks = _assign_blocks(
        queries, id_col, vector_col, block_components // 4, 1
    )
    candidate_df, n_tree_blocks = _assign_blocks(
        candidates, id_col, vector_col, block_components, parallelism
    )

    def search_block(block_queries: pa.Table, block_candidates: pa.Table) -> pa.Table:
        matches = [np.zeros((0, len(_MATCH_COLUMNS)), np.int64)]
        if len(block_queries) and len(block_candidates):
            vectors = _as_matrix(
                pa.concat_arrays(
                    block_queries["vector"].chunks + block_candidates["vector"].chunks
                )
            )
            # At most k duplicates of a row can appear in the top k.
            rows = np.repeat(
                np.arange(len(block_candidates)),
                np.minimum(block_candidates["count"].to_numpy(), k),
            )
            tree = MetricTree(
                block_candidates["id"].to_numpy()[rows],
                vectors[len(block_queries) + rows],
                page_size,
            )
            for i, query in enumerate(block_queries.select(["id", "hash"]).to_pylist()):
                ids, scores = tree.search(
                    vectors[i], k, query["id"] if exclude_self else None
                )
                matches.append(
                    np.column_stack(
                        np.broadcast_arrays(query["id"], query["hash"], ids, scores)
                    )
                )
        return pa.table(list(np.concatenate(matches).T), _MATCH_COLUMNS)

    matches_df = (
        _replicate_for_block_join(query_df, "query_block", "tree_block", n_tree_blocks)
        .cogroup(
            _replicate_for_block_join(
                candidate_df, "tree_block", "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            search_block, ", ".join(f"{name} BIGINT" for name in _MATCH_COLUMNS)
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame, id_col: str, vector_col: str, block_components: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated valid rows with their ``count``, ``hash`` and ``block``, and the number of blocks."""
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    distinct_df, total_size = materialize_with_metric(
        valid_df.groupBy("id", "vector").count(), F.sum(F.size("vector") + 8)
    )
    n_blocks = max(math.ceil((total_size or 0) / block_components), min_blocks)
    hashed_df = distinct_df.withColumn("hash", F.xxhash64("id", "vector"))
    return hashed_df.withColumn("block", F.pmod("hash", F.lit(n_blocks))), n_blocks


def _replicate_for_block_join(
    df: DataFrame, block_col: str, other_block_col: str, n_other_blocks: int
) -> GroupedData:
    """Replicate one side's rows for each block of the other side, and group them by block pair."""
    other_block_ids = F.explode(F.expr(f"sequence(0L, {n_other_blocks - 1}L)"))
    return (
        df.withColumnRenamed("block", block_col)
        .withColumn(other_block_col, other_block_ids)
        .groupBy("query_block", "tree_block")
    )


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = get_value_sizes(vectors)
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
