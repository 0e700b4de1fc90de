"""Byte-level BPE without a merge loop: a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's bytes alone would encode to those two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). The encoder therefore takes the longest matching token, tries shorter ones until one is compatible with the
previous token, and backtracks if none is. Each prefix has only one valid sequence, so no position is visited twice
and encoding runs in linear time.

Encoding and decoding are both map-only. The vocabulary is broadcast, and each worker builds its lookup tables once.
"""

import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shopfloor.llm.columns import pack_row, unpack_row, normalize_text
from shopfloor.llm.pre_tokens import (
    PreTokenCache,
    get_split_table,
    encode_with_cache,
    is_plain_byte_level,
    get_token_bytes,
)
from shopfloor.llm.texts import (
    as_list,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
)
from shopfloor.llm.workers import make_arrow_udf, get_value_sizes

_NO_TOKEN = -1
_NO_MERGE_RANK = 1 << 62
_PAIR_TABLE_ENTRIES = 1 << 18


def encode(
    docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, matching the ``tokenizers`` library for the same file.

    No special tokens are added and there is no truncation or padding; a special token that appears in the text is
    encoded as its id. Null or empty text produces an empty array. All rows are kept, including duplicates, and an
    existing ``ids`` column is replaced. Raises ValueError if the file is not a plain byte-level BPE tokenizer.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        _read_definition(tokenizer_path)
    )
    to_ids = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _load_encoder(broadcast.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn(ids, to_ids(normalize_text(text)))


def decode(
    df: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded"
) -> DataFrame:
    """Add a ``text`` column decoded from each array of token ids, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 is replaced with
    U+FFFD. All rows are kept, and an existing ``text`` column is replaced.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(_read_definition(tokenizer_path))
    to_text = make_arrow_udf(
        df.sparkSession,
        lambda batch: _load_decoder(broadcast.value).decode(batch),
        "string",
    )
    return df.withColumn(text, to_text(F.col(ids)))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns in a single UDF, so each task needs one Python worker instead of two."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        _read_definition(tokenizer_path)
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _load_encoder(broadcast.value).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _load_decoder(broadcast.value).decode(ids)], ["ids", "decoded"]
        )

    result = make_arrow_udf(
        docs.sparkSession, round_trip, "ids ARRAY<INT>, decoded STRING"
    )(normalize_text(text))
    return unpack_row(
        pack_row(docs, both=result).select("row", "both.*"), "ids", "decoded"
    )


class BacktrackingEncoder:
    """BPE encoder with lookup tables precomputed from a ``tokenizers`` definition."""

    def __init__(self, definition: dict):
        vocabulary = definition["model"]["vocab"]
        vocab_size = max(vocabulary.values()) + 1
        self._ranks: dict[int, int] = {}
        self._made_at = [-1] * vocab_size
        self._halves = [(_NO_TOKEN, _NO_TOKEN)] * vocab_size
        self._compatible: dict[int, bool] = {}
        reachable = self._learn_merges(vocabulary, _parse_merges(definition))

        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = [0] * vocab_size
        self._next_shorter = [_NO_TOKEN] * vocab_size
        for piece, token in reachable.items():
            self._matcher.add_word(piece, token)
            self._lengths[token] = len(piece)
            prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self._next_shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), _NO_TOKEN
            )
        self._matcher.make_automaton()

        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Split words with the library's own pattern, because what counts as a letter depends on the Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cuts = get_split_table(definition)
        self._cache = PreTokenCache(
            lambda pre_tokens: [
                self._encode_pre_token(pre_token) for pre_token in pre_tokens
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_with_cache(texts, self._cuts, self._cache)

    def _learn_merges(
        self, vocabulary: dict[str, int], merges: list[list[str]]
    ) -> dict[str, int]:
        """Record each token's merge rank and source pair, and return the tokens that are reachable by merging."""
        reachable = {
            piece: token for piece, token in vocabulary.items() if len(piece) == 1
        }
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if (
                first in reachable
                and second in reachable
                and self._stay_apart(left, right)
            ):
                reachable[first + second] = token
                self._made_at[token], self._halves[token] = rank, (left, right)
                self._ranks[left << 32 | right] = rank
        return reachable

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens while they are being built.

        Merges are undone in reverse rank order. The two sub-tokens at the boundary exist until the merge that was
        just undone, so they would be joined if their own merge ranked earlier. Ties go to the leftmost merge.
        """
        rank_limit = _NO_MERGE_RANK
        while self._ranks.get(left << 32 | right, _NO_MERGE_RANK) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check a token pair, caching lazily because a full table would be quadratic in the vocabulary size."""
        is_compatible = self._compatible.get(pair := left << 32 | right)
        if is_compatible is None:
            is_compatible = self._stay_apart(left, right)
            if len(self._compatible) < _PAIR_TABLE_ENTRIES:
                self._compatible[pair] = is_compatible
        return is_compatible

    def _encode_pre_token(self, pre_token: bytes) -> bytes:
        ids = array("i")
        for part in self._added_pattern.split(pre_token.decode()):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids.extend(self._encode_word(word))
        return ids.tobytes()

    def _encode_word(self, word: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        longest_match_at = [_NO_TOKEN] * (len(word) + 1)
        for end_index, token in self._matcher.iter(word):
            longest_match_at[end_index + 1 - lengths[token]] = token
        tokens: list[int] = []
        position, candidate = 0, longest_match_at[0]
        while position < len(word):
            if candidate == _NO_TOKEN:
                rejected_token = tokens.pop()
                position -= lengths[rejected_token]
                candidate = next_shorter[rejected_token]
            elif not tokens or self._are_compatible(tokens[-1], candidate):
                tokens.append(candidate)
                position += lengths[candidate]
                candidate = longest_match_at[position]
            else:
                candidate = next_shorter[candidate]
        return tokens


class OffsetTableDecoder:
    """Decoder that stores all token bytes in one buffer, with an offset per id and an empty entry for unknown ids."""

    def __init__(self, definition: dict):
        token_bytes = get_token_bytes(definition)
        self._unknown = max(token_bytes) + 1
        entries = [token_bytes.get(token, b"") for token in range(self._unknown + 1)]
        offsets = lengths_to_offsets(np.array([len(entry) for entry in entries]))
        self._table = from_byte_buffer(
            np.frombuffer(b"".join(entries), np.uint8), offsets
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(_NO_TOKEN).to_numpy()
        indices = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, token_offsets = to_byte_buffer(self._table.take(indices))
        texts = from_byte_buffer(
            data, token_offsets[lengths_to_offsets(get_value_sizes(sequences))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in as_list(texts)], pa.string()
        )


def _parse_merges(definition: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    ]


def _read_definition(path: str) -> bytes:
    content = Path(path).read_bytes()
    definition = json.loads(content)
    if not is_plain_byte_level(definition):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    known_tokens = set(ByteLevel.alphabet())
    if not known_tokens <= definition["model"]["vocab"].keys():
        raise ValueError(f"{path} lacks tokens for some bytes")
    for first, second in _parse_merges(definition):
        if first not in known_tokens or second not in known_tokens:
            raise ValueError(
                f"{path} merges {first!r} and {second!r} before both are made"
            )
        known_tokens.add(first + second)
    return content


@lru_cache(maxsize=1)
def _load_encoder(content: bytes) -> BacktrackingEncoder:
    return BacktrackingEncoder(json.loads(content))


@lru_cache(maxsize=1)
def _load_decoder(content: bytes) -> OffsetTableDecoder:
    return OffsetTableDecoder(json.loads(content))
