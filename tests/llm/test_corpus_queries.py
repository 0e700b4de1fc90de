"""Test the corpus queries and pipeline against Python or SQL references on typical, edge-case and empty tables."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shopfloor.llm import queries
from shopfloor.llm.pre_tokens import resolve_tokenizer_path
from shopfloor.sources.tables import table_path
from shopfloor.workspace import materialize
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    find_words,
)
from tests.llm.test_near_duplicates import brute_force_clusters, mutate_text
from tests.llm.test_personal_data import find_pii_reference
from tests.llm.test_quality import compute_reference_metrics
from tests.parity import assert_same_rows

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Synthetic test data, including the email address.
TEXTS = [
    *EDGE_CASE_TEXTS[:-3],
    *[f"{generate_text(1, 90)} me@example.org"] * 2,
    generate_text(2, 5000),
]
VECTORS = [
    [0.5, 0.25],
    None,
    [math.nan, 1],
    [1, None],
    [0.5, 0.25],
    [0, 0],
    [-1e3, math.inf],
    [0.1, -0.7],
]
EDGE_CASE_TABLES = {
    "documents": [
        {"doc_id": n, "text": text, "source": [None, "a", "B"][n % 3]}
        for n, text in enumerate(TEXTS)
    ],
    "pages": [{"page_id": n % 20, "html": text} for n, text in enumerate(TEXTS * 2)],
    "embeddings": [
        {"vec_id": 50 * n - 100, "embedding": vector}
        for n, vector in enumerate(VECTORS)
    ],
}


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def tables(request, tmp_path_factory):
    if request.param == "ordinary":
        return request.getfixturevalue("small_plant")
    data_dir = str(tmp_path_factory.mktemp(request.param))
    for name, schema in SCHEMAS.items():
        rows = EDGE_CASE_TABLES[name] if request.param == "odd" else []
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def texts(tables):
    rows = pq.read_table(table_path(tables, "documents")).to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_duplicate_classes(spark, tables, texts):
    assert dict(
        collect_rows(queries.duplicate_classes(spark, tables))
    ) == brute_force_clusters(texts)


def test_stored_token_records(spark, tables, texts, encode):
    expected, start = [], 0
    for doc_id, text in texts:
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_token_records(spark, tables)) == expected


def test_source_mix(spark, tables, texts):
    rows = collect_dicts(queries.source_mix(spark, tables))
    assert sorted((row["doc_id"], row["size"]) for row in rows) == [
        (n, len(find_words(text))) for n, text in texts
    ]
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["source"] is None, row["source"] or "")
    ):
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights, targets = dict(zip(rows_by_source, [5, 2, 1] * len(rows_by_source))), {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for source, source_rows in rows_by_source.items():
        expected = (sizes[source], pytest.approx(targets[source]))
        assert all(
            (row["source_size"], row["target"]) == expected for row in source_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1
        )


def test_quality_verdicts(spark, tables, texts):
    rows = sorted(
        collect_dicts(queries.quality_verdicts(spark, tables)),
        key=lambda row: row["doc_id"],
    )
    for row, (_, text) in zip(rows, texts, strict=True):
        assert all(
            row.get(name, value) == value
            for name, value in compute_reference_metrics(text).items()
        )
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL, "embeddings"),
    ],
    ids=["archived pages", "nearest embeddings"],
)
def test_query_matches_reference_sql(spark, tables, query, sql, table):
    with connect() as conn:
        conn.read_parquet(table_path(tables, table)).create_view(table)
        assert_same_rows(query(spark, tables), conn.sql(sql).to_arrow_table())


def test_shard_layout(spark, tables, texts):
    rows = collect_sorted_rows(queries.shard_layout(spark, tables))
    assert [row[:4] for row in rows] == [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows") for n, t in texts
    ]
    counts = [sum(row[4] == shard for row in rows) for shard in range(8)]
    assert max(counts) - min(counts) <= 1
    assert sorted(row[4:6] for row in rows) == [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]


def test_token_lengths(spark, tables, texts):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_TOKENIZER)
    )
    expected = [
        (n, len(text.encode()), len(model.encode(text)), len(model.encode(text)) > 4096)
        for n, text in texts
    ]
    assert collect_sorted_rows(queries.token_lengths(spark, tables)) == expected


def test_encoding_round_trip(spark, tables, texts, encode):
    expected = [
        (n, len(encode(text)), sha256(",".join(map(str, encode(text)))), sha256(text))
        for n, text in texts
    ]
    assert collect_sorted_rows(queries.encoding_round_trip(spark, tables)) == expected


def test_personal_data_spans(spark, tables, texts):
    for row, (doc_id, text) in zip(
        collect_sorted_rows(queries.personal_data_spans(spark, tables)),
        texts,
        strict=True,
    ):
        spans = find_pii_reference(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[:-1] == (doc_id, *counts, sha256(serialized_spans))
        assert row[-1].startswith(serialized_spans) and bool(row[-1]) == bool(spans)


def test_pipeline_outputs_token_ids_of_filtered_deduplicated_sanitized_documents(
    spark, tables, texts
):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    )
    rows = collect_rows(corpus_pipeline.run(spark, tables), "doc_id", "ids")
    copy_counts = Counter((doc_id, tokenizer.decode(ids)) for doc_id, ids in rows)
    assert bool(copy_counts) == bool(texts) and set(copy_counts.values()) <= {1, 2}
    assert len({text for _, text in copy_counts}) == len(copy_counts)
    for doc_id, text in copy_counts:
        original = dict(texts)[doc_id]
        assert len(find_words(original)) >= 20 and not find_pii_reference(text)
        assert text == original or find_pii_reference(original)


def test_each_stage_transforms_rows_and_preserves_extra_columns(spark, encode):
    clean_text = generate_text("good", 200)
    # The email address is synthetic.
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, mutate_text(clean_text, 0, 1)),
        (4, clean_text.upper()),
        (5, None),
        (1, clean_text),
    ]
    rows += [
        (None, f"{generate_text(6, 199)} me@example.org"),
        (7, generate_text(7, 200), None),
        (8, generate_text(8, 200), None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "kept",
        "spans",
        "sanitized",
        "size",
        "copies",
        "copy",
        "ids",
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(collect_dicts(docs))

    filtered, deduplicated, masked, mixed, encoded = stage_outputs
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [1, 1, 2, 3, None, 7, 8]
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter([1, None, 7, 8])
    texts = {row["doc_id"]: row["text"] for row in masked}
    assert (texts[1], texts[None]) == (clean_text, f"{generate_text(6, 199)} [EMAIL]")
    assert all(
        (row["n_chars"], row["copies"]) == (len(row["text"]), "my copies")
        for row in mixed
    )
    assert Counter(row["source"] for row in mixed) == {"web": 4, None: 2}
    assert len(encoded) == 6 and all(
        row["ids"] == encode(texts[row["doc_id"]]) for row in encoded
    )
    assert all(row["is_lossless"] for row in encoded)
