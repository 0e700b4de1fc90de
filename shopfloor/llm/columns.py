"""Column expressions for documents, and helpers that pass input columns through without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def normalize_text(col_name: str) -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def text_digest(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a join or grouping key."""
    return F.unhex(F.sha2(text, 256))


def align_key_type(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Cast a struct ``key`` to its exact type in ``other``, whose fields became nullable when the table was stored.

    Otherwise a join would partition by a cast of the key, and adjacent steps could not reuse that shuffle.
    """
    return rows.withColumn(key, F.col(key).cast(other.schema[key].dataType))


def pack_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a single ``row`` struct and add ``extra_cols`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()]
    )


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )
