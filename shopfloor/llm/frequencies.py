"""Exact corpus-wide counts of 64-bit keys, joined back to the row blocks that contain them.

Keys are pre-aggregated per block and then summed across blocks. Most keys occur only once in the corpus, so only the
totals of repeated keys are stored and joined back. The join is salted to avoid skew on hot keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COUNTS_SCHEMA = "block BIGINT, key BIGINT, count BIGINT"

# The salts that a key occurs with are aggregated into a 64-bit bitmask.
_MAX_SALTS = 64


def count_repeated_keys(key_counts: DataFrame, num_salts: int) -> DataFrame:
    """Return the ``total`` of each ``key`` that occurs more than once, with one row per ``salt`` of its blocks.

    ``key_counts`` must match ``KEY_COUNTS_SCHEMA``.
    """
    salt_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _block_salt(num_salts)
    )
    totals = key_counts.groupBy("key").agg(
        F.sum("count").alias("total"), F.bit_or(salt_bit).alias("salts")
    )
    all_salts = F.sequence(F.lit(0), F.lit(min(num_salts, _MAX_SALTS) - 1))
    key_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    return totals.filter("total > 1").select(
        "key", "total", F.explode(key_salts).alias("salt")
    )


def join_totals_to_blocks(
    key_counts: DataFrame, repeated_keys: DataFrame, num_salts: int
) -> DataFrame:
    """Return (``block``, ``key``, ``total``) rows for the repeated keys in each block, for use by ``lookup_totals``.

    ``repeated_keys`` is the output of ``count_repeated_keys``. Hashes do not compress, so the join uses only each
    key's leading bits. This never misses a total. At most about 1 in 256 lookups also matches another key, and
    ``lookup_totals`` ignores these false positives.
    """
    prefix = F.shiftrightunsigned(
        "key", max(56 - repeated_keys.count().bit_length(), 0)
    )
    lookups = key_counts.select(
        "block", prefix.alias("prefix"), _block_salt(num_salts).alias("salt")
    )
    return lookups.join(
        repeated_keys.withColumn("prefix", prefix), ["prefix", "salt"]
    ).select("block", "key", "total")


def lookup_totals(totals: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the corpus-wide count for each of a block's ``keys``, which must be distinct and sorted ascending."""
    joined_keys = totals["key"].to_numpy().view(keys.dtype)
    indices = np.minimum(np.searchsorted(keys, joined_keys), len(keys) - 1)
    is_match = keys[indices] == joined_keys
    counts = np.ones(len(keys), np.int64)
    counts[indices[is_match]] = totals["total"].to_numpy()[is_match]
    return counts


def _block_salt(num_salts: int) -> Column:
    return F.pmod("block", F.lit(min(num_salts, _MAX_SALTS))).cast("int")
