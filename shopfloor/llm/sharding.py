"""Sharding that preserves the corpus's source distribution in every shard, using proportional stratified interleaving.

The rows of each source are shuffled with a seed and ranked. Row r of n gets the fractional rank (r + 1/2) / n, so every
source is spread evenly between 0 and 1. All rows are sorted by that fraction and split into equal-sized shards.
Any contiguous range of slots within a shard therefore preserves the source distribution too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.columns import unpack_row
from shopfloor.llm.ranking import (
    add_shuffle_keys,
    get_bucket_bits,
    compute_bucket_offsets,
    with_rank,
)
from shopfloor.workspace import materialize_with_metric


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its contiguous 0-based ``slot`` in it. Shard sizes differ by at most one row.

    ``identity`` lists the columns hashed for the shuffle; they may contain nulls and text of any length. A null source
    is treated as its own source. Duplicate rows get distinct slots, and ties between sources are broken by source
    order. With fewer rows than shards, some shards are empty. An existing ``shard`` or ``slot`` column is replaced,
    and all other columns are preserved.

    Rows are shuffled twice, into evenly sized buckets regardless of source skew or duplicate rows. Copies of an
    upsampled document are therefore spread across the shards. The result does not depend on partitioning.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = add_shuffle_keys(
        docs, F.struct(F.col(source_col).alias("source")), seed, identity
    )
    offsets, n_rows = materialize_with_metric(
        compute_bucket_offsets(keyed_df), F.sum("count")
    )
    n_rows = n_rows or 1
    n_buckets = 1 << get_bucket_bits(docs.sparkSession)
    fractions_df = with_rank(keyed_df, offsets, "lot", "tie").select(
        "row",
        "group.source",
        F.expr("(2 * rank + 1) / (2 * total) AS fraction"),
        F.lit(0).alias("group"),
        F.expr(f"(2 * rank + 1) * {n_buckets} DIV (2 * total) AS stretch"),
    )
    sharded_df = (
        with_rank(
            fractions_df,
            _count_rows_below_fractions(offsets, n_buckets),
            "fraction",
            "source",
        )
        .withColumn("shard", F.expr(f"int(rank * {n_shards} DIV {n_rows}L)"))
        .withColumn(
            "slot",
            F.expr(f"rank - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}"),
        )
    )
    return unpack_row(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to ``shard=N`` partitions. Reading files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _count_rows_below_fractions(offsets: DataFrame, n_buckets: int) -> DataFrame:
    """Count the rows whose fraction is below each multiple of 1 / ``n_buckets``, using only the source sizes."""
    source_sizes = (
        offsets.filter("before = 0").groupBy("total").agg(F.count("*").alias("sources"))
    )
    n_rows_below = F.expr(
        f"(2 * total * stretch + {n_buckets - 1}) DIV {2 * n_buckets}"
    )
    return (
        source_sizes.withColumn(
            "stretch", F.explode(F.expr(f"sequence(0L, {n_buckets - 1}L)"))
        )
        .groupBy(F.lit(0).alias("group"), "stretch")
        .agg(F.sum(F.col("sources") * n_rows_below).alias("before"))
    )
