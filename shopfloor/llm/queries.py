"""Queries that run each corpus operator on a full table. Each takes (spark, data_dir) and returns a compact result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import bpe, mixing, quality, search, sharding, token_records, warc
from shopfloor.llm.columns import normalize_text, word_count
from shopfloor.llm.identifiers import IDENTIFIER_KINDS
from shopfloor.llm.near_duplicates import cluster_near_duplicates
from shopfloor.llm.personal_data import sanitize
from shopfloor.llm.pre_tokens import resolve_tokenizer_path
from shopfloor.llm.token_counts import count_tokens
from shopfloor.sources.tables import table_path
from shopfloor.workspace import materialize, new_temp_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
SHARDS = 8

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), judged AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER equal > 1 AS is_revisit, first(page_id) OVER equal AS first_id
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM judged
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id % 100 = 0 AND asked.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's smallest id."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read back each record's start, token count and checksum."""
    path = new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    token_records.write_token_records(
        read_documents(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    return token_records.read_token_records(spark, path, as_bytes=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) DIV 4 AS n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, data_dir)
    sizes_df = materialize(
        docs.select(
            "doc_id", "source", word_count(normalize_text("text")).alias("size")
        )
    )
    weights = mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    mix_df = mixing.balance_sources(
        sizes_df,
        weights,
        MIX_BUDGET,
        MAX_COPIES,
        size=F.col("size"),
        identity=("doc_id",),
    )
    n_sampled = F.col("size") * F.col("copies")
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality metrics table and return each document's metrics and filter results under both policies."""
    metrics_df = quality.write_quality_metrics(
        read_documents(spark, data_dir), new_temp_path(spark, "ledger")
    )
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failed_rules"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(metrics_df).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back the record metadata for each page."""
    path = new_temp_path(spark, "archives")
    warc.write_warc(spark.read.parquet(table_path(data_dir, "pages")), path)
    records = warc.read_warc(spark, path).filter(F.col("record_type") != "warcinfo")
    return records.select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("refers_to_page").alias("refers_to"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards, balanced by row count and stratified by source."""
    text = normalize_text("text")
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(
        materialize(docs), SHARDS, identity=("doc_id", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(SENTENCEPIECE_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(normalize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product, excluding itself, of each embedding whose id is divisible by 100."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), 1024).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all spans changed by sanitizing."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return sanitize(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
