"""Exact distributed ranking within groups of any size.

Each group's sort order is split into range buckets (the ``stretch`` column). Rows are numbered within each bucket,
and an offsets table with one row per bucket gives the number of preceding rows. Ranks do not depend on the number
of buckets.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfloor.llm.columns import align_key_type, pack_row
from shopfloor.llm.workers import get_shuffle_partitions
from shopfloor.operators.registry import look_up
from shopfloor.workspace import materialize, materialize_with_metric


def get_bucket_bits(spark: SparkSession) -> int:
    """Return log2 of the number of buckets needed to spread a group evenly over the session's shuffle partitions."""
    return get_shuffle_partitions(spark).bit_length() + 2


def add_shuffle_keys(
    df: DataFrame, group: Column, seed: int, identity: tuple[str, ...]
) -> DataFrame:
    """Return each packed ``row`` with its ``group`` and deterministic shuffle keys: order by ``lot``, then ``tie``.

    ``lot`` is a hash of only the seed and the ``identity`` columns, and the bucket ``stretch`` increases with it. Rows
    that share an identity are rehashed individually, so duplicates are spread over the order like any other rows.
    """
    row_hash = F.xxhash64(*_hashable_fields(df.schema))
    keyed_df = pack_row(
        df, group=group, lot=F.xxhash64(F.lit(seed), *identity), tie=row_hash
    )
    sort_key = F.when(F.col("repeat").isNull(), F.col("lot")).otherwise(
        F.xxhash64("lot", "tie", "repeat")
    )
    bucket = F.shiftright(sort_key, 64 - get_bucket_bits(df.sparkSession))
    return (
        with_duplicate_index(keyed_df, "lot", "group", "tie")
        .withColumns({"lot": sort_key, "stretch": bucket})
        .drop("repeat")
    )


def with_duplicate_index(
    df: DataFrame, key: str, *extra_cols: str, keys: DataFrame | None = None
) -> DataFrame:
    """Add ``repeat``, an index that distinguishes duplicate rows without shuffling them into a single task.

    It is null for rows with a unique ``key``. The rest are numbered from 0 within each combination of ``key`` and
    ``extra_cols``, and only those rows are materialized. Pass ``keys`` if every row's key is cheaper to read from there.
    """
    key_counts = (df if keys is None else keys).groupBy(key).count()
    dup_keys, n_dup_keys = materialize_with_metric(
        key_counts.filter("count > 1").select(key), F.count("*")
    )
    unindexed_df = df.withColumn("repeat", F.lit(None).cast("long"))
    if not n_dup_keys:
        return unindexed_df
    # These values are nondeterministic; materializing them keeps them stable across task retries.
    position_cols = {
        "stretch": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    dup_df = materialize(
        pack_row(
            look_up(df, dup_keys, [key], "left_semi"),
            group=F.struct(key, *extra_cols),
            **position_cols,
        )
    )
    indexed_df = with_rank(dup_df, compute_bucket_offsets(dup_df), "number").select(
        "row.*", F.col("rank").alias("repeat")
    )
    return look_up(unindexed_df, dup_keys, [key], "left_anti").unionByName(indexed_df)


def compute_bucket_offsets(df: DataFrame) -> DataFrame:
    """Return the row ``count``, offset in the group (``before``) and group ``total`` per ``group`` and ``stretch``."""
    group_window = Window.partitionBy("group")
    return (
        df.groupBy("group", "stretch")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(group_window.orderBy("stretch")) - F.col("count"),
        )
        .withColumn("total", F.sum("count").over(group_window))
    )


def with_rank(df: DataFrame, offsets: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add each row's 0-based ``rank`` in its group and the other columns of ``offsets``. Join keys must not be null."""
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("group", "stretch").orderBy(*order_by)
    )
    joined_df = align_key_type(df, offsets, "group").join(offsets, ["group", "stretch"])
    return joined_df.withColumn("rank", F.col("before") + rank_in_bucket - 1).drop(
        "stretch", "count", "before"
    )


def _hashable_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = f"{prefix}`{field.name.replace('`', '``')}`"
        data_type = field.dataType
        if isinstance(data_type, StructType):
            yield from _hashable_fields(data_type, f"{path}.")
        elif (
            "map<" not in data_type.simpleString()
            and "variant" not in data_type.simpleString()
        ):
            yield path
