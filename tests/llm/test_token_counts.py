"""Test two-tier token counting against full-text tokenization with the reference libraries."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopfloor.llm.pre_tokens import resolve_tokenizer_path
from shopfloor.llm.token_counts import LengthTable, count_tokens, build_length_table
from tests.builders import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def make_token_counter(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(2)
    path = resolve_tokenizer_path(name)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices("ab  ▁.\n\r\t1é\xa0", k=n % 25)))
        for n in range(100, 2100)
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"), path
    )
    reference_count = make_token_counter(path)
    expected = [
        (doc_id, text, reference_count(text), "my row") for doc_id, text in rows
    ]
    assert Counter(
        collect_rows(counts_df, "doc_id", "text", "n_tokens", "row")
    ) == Counter(expected)


def test_length_table_caches_frequent_pre_tokens_and_is_reusable_without_shuffle(
    spark, capsys
):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    docs = make_documents_df(
        spark,
        [(n, f"everywhere {generate_text(n, 10)} unbelievablyy") for n in range(50)],
    )
    table = build_length_table(docs, path, entries=2)
    lengths = table.look_up(
        pa.array([b" everywhere", b" unbelievablyy", b" other", b" " * 40])
    )
    assert lengths.tolist() == [1, make_token_counter(path)("unbelievablyy"), 0, 0]

    counts_df = count_tokens(
        spark.sql("SELECT 'everywhere else' AS text"), path, table=table
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_rows(counts_df, "n_tokens") == [(2,)]


def test_length_table_lookup_has_no_key_collisions():
    cached_keys = [b"a", b"a\0", b"\0", *(b"%d" % number for number in range(500))]
    lengths = [number % 15 + 1 for number in range(len(cached_keys))]
    missing_keys = [b"a\0\0", *(b"%d" % number for number in range(500, 5000))]
    assert LengthTable(pa.array(cached_keys), lengths).look_up(
        pa.array(cached_keys + missing_keys)
    ).tolist() == lengths + [0] * len(missing_keys)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_inputs_have_zero_tokens(spark, rows):
    assert collect_rows(
        count_tokens(
            make_documents_df(spark, rows), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
        ),
        "n_tokens",
    ) == [(0,)] * len(rows)
