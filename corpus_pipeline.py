"""Pipeline from raw documents to training token ids: filter, deduplicate, mask PII, mix and tokenize.

Each stage is a function of (spark, docs, sf_dir) that processes the full output of the previous stage. Every stage
except the last returns the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import bpe, mixing, near_duplicates, personal_data, quality
from shopfloor.llm.columns import pack_row, normalize_text, word_count
from shopfloor.llm.pre_tokens import resolve_tokenizer_path
from shopfloor.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    MAX_COPIES,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_documents,
)
from shopfloor.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy. Null and empty texts are dropped."""
    return quality.keep_passing(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the one row with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them. Rows without matches are returned unchanged."""
    sanitized_df = personal_data.sanitize(pack_row(docs), text="row.text")
    n_chars = F.when(F.size("spans") > 0, F.length("sanitized")).otherwise(
        F.col("row.n_chars")
    )
    row = (
        F.col("row").withField("text", F.col("sanitized")).withField("n_chars", n_chars)
    )
    return sanitized_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times. Copies keep their ``doc_id``."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    sampling_plan_df = mixing.balance_sources(
        pack_row(docs),
        weights,
        MIX_BUDGET,
        MAX_COPIES,
        size=word_count(normalize_text("row.text")),
        source="row.source",
        identity=("row.doc_id", "row.text"),
    )
    return mixing.expand_copies(sampling_plan_df).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and flag whether they decode back to the normalized text (``is_lossless``)."""
    encoded_df = bpe.encode_and_decode(
        docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    n_tokens = F.size("ids").cast("long")
    is_lossless = F.col("decoded") == normalize_text("text")
    result_df = encoded_df.withColumns(
        {"n_tokens": n_tokens, "is_lossless": is_lossless}
    )
    return result_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "is_lossless"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_copies),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
