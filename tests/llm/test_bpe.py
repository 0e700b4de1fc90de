"""Test the backtracking BPE encoder and its decoder against the tokenizers library and a naive merge loop."""

import json
import random
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shopfloor.llm import bpe
from shopfloor.llm.pre_tokens import PreTokenCache, resolve_tokenizer_path
from tests.builders import collect_rows
from tests.llm.corpora import (
    collect_dicts,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ab sStT'1.,|<>\n\r\té\xa0\x85\u2003\u180e\x1c字",
    "<|endoftext|>",
    "'ll",
    "  ",
]
EDGE_CASE_TEXT_STRATEGY = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return bpe.BacktrackingEncoder(json.loads(Path(path).read_text()))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_encode_matches_tokenizers_library(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choices(tokens[:8], k=2)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            dict.fromkeys([*tokens, *ByteLevel.alphabet()])
        )
    }
    model = {"vocab": vocabulary, "merges": merges}
    encoder = bpe.BacktrackingEncoder(
        {"model": model, "added_tokens": [], "pre_tokenizer": {"type": "ByteLevel"}}
    )

    def encode_naive(parts):
        while candidates := [
            (merges.index([*pair]), i)
            for i, pair in enumerate(pairwise(parts))
            if [*pair] in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [vocabulary[part] for part in parts]

    words = ["".join(letters) for letters in product("ab", repeat=9)]
    assert encoder.encode(pa.array(words)).to_pylist() == [
        encode_naive(list(word)) for word in words
    ]


@pytest.mark.parametrize("at_once", [False, True])
def test_edge_case_documents_round_trip_and_preserve_columns(
    spark, path, library, at_once
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "ids", "decoded"
    )
    rows = collect_dicts(
        bpe.encode_and_decode(docs_df, path)
        if at_once
        else bpe.decode(bpe.encode(docs_df, path), path)
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        make_edge_case_rows()
    )
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["row"]) == (row["text"] or "", "my row")


def test_decode_matches_library_on_invalid_utf8_and_unknown_ids(spark, path, library):
    rng = random.Random(1)
    id_lists = [rng.choices(range(256), k=12) for _ in range(300)] + [
        [50256, 99_999, 64],
        [],
    ]
    input_id_lists = [*id_lists, None, [None, -5, 64]]
    decoded_df = bpe.decode(
        spark.createDataFrame([(ids,) for ids in input_id_lists], "ids ARRAY<INT>"),
        path,
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [text for (text,) in collect_rows(decoded_df, "decoded")] == expected


def test_empty_input_returns_no_rows(spark, path):
    assert (
        collect_dicts(bpe.decode(bpe.encode(make_documents_df(spark, []), path), path))
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_full_cache_stays_bounded_and_returns_correct_values():
    cache = PreTokenCache(
        lambda misses: [len(pre_token) for pre_token in misses], entries=10
    )
    for start in range(0, 200, 7):
        pre_tokens = [b"x" * size for size in range(start % 90, start % 90 + 8)]
        assert cache.look_up(pre_tokens) == [len(pre_token) for pre_token in pre_tokens]
        assert len(cache) <= 10
