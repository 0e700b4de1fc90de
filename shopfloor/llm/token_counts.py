"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' counts. The first tier is a compact broadcast hash table of counts
for frequent pre-tokens. Misses fall through to the second tier, a bounded per-worker cache, and only cache misses
are encoded. Pre-tokens are never grouped or joined across tasks, and neither tier affects the result.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopfloor.llm.columns import normalize_text
from shopfloor.llm.libraries import HuggingFaceEncoder, SentencePieceEncoder
from shopfloor.llm.pre_tokens import PreTokenCache
from shopfloor.llm.texts import as_list, to_byte_buffer, lengths_to_offsets, splitmix64
from shopfloor.llm.workers import (
    make_arrow_udf,
    map_batches,
    get_value_sizes,
    slice_batches,
    get_shuffle_partitions,
)

TABLE_ENTRIES = 1 << 16
MAX_KEY_BYTES = 15

_SUMMARY_SCHEMA = "pre_tokens ARRAY<BINARY>, counts ARRAY<BIGINT>"
_SUMMARIES_PER_MERGE = 32


class LengthTable:
    """An open-addressing hash table from short pre-tokens to token counts, with a load factor of at most 0.5.

    Each slot is 17 bytes: the full pre-token and its size, so that keys are unambiguous, plus its token count.
    """

    def __init__(self, pre_tokens: pa.Array, lengths: list[int]):
        self._keys = np.zeros(
            (1 << max(2 * len(pre_tokens) - 1, 1).bit_length(), 2), np.uint64
        )
        self._lengths = np.zeros(len(self._keys), np.uint8)
        keys = _pack_keys(pre_tokens)
        for key, slot, length in zip(
            keys, self._first_slots(keys).tolist(), lengths, strict=True
        ):
            if 0 < length < 256:
                while self._lengths[slot]:
                    slot = (slot + 1) % len(self._keys)
                self._keys[slot], self._lengths[slot] = key, length

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        lengths = np.zeros(len(pre_tokens), np.int64)
        pending = np.flatnonzero(get_value_sizes(pre_tokens) <= MAX_KEY_BYTES)
        keys = _pack_keys(pre_tokens.take(pending))
        slots = self._first_slots(keys)
        while len(pending):
            found = (self._keys[slots] == keys).all(axis=1)
            lengths[pending[found]] = self._lengths[slots[found]]
            collided = ~found & (self._lengths[slots] > 0)
            pending = pending[collided]
            keys = keys[collided]
            slots = (slots[collided] + 1) % len(self._keys)
        return lengths

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            splitmix64(splitmix64(keys[:, 0]) + keys[:, 1])
            & np.uint64(len(self._keys) - 1)
        ).astype(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    table: LengthTable | None = None,
) -> DataFrame:
    """Add ``n_tokens``, each text's token count, using ``sentencepiece`` for a .model file and ``tokenizers`` otherwise.

    No BOS, EOS or other special tokens are added, and nothing is truncated or padded. A null or empty text counts as 0.
    All rows are preserved, including duplicates, and an existing ``n_tokens`` column is replaced. Pass a ``table`` built
    with the same tokenizer on any similar corpus to skip the pass that builds one from ``docs``.
    """
    spark = docs.sparkSession
    table_bc = spark.sparkContext.broadcast(
        table or build_length_table(docs, tokenizer_path, text_col)
    )
    tokenizer_bc = spark.sparkContext.broadcast(_read(tokenizer_path))

    def count_batch(texts: pa.Array) -> pa.Array:
        encoder, cache = _load_encoder_with_cache(*tokenizer_bc.value)
        pre_tokens, text_offsets = encoder.split(texts)
        lengths = table_bc.value.look_up(pre_tokens.dictionary)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = cache.look_up(as_list(pre_tokens.dictionary.take(misses)))
        return pa.array(
            np.diff(
                lengths_to_offsets(lengths[pre_tokens.indices.to_numpy()])[text_offsets]
            )
        )

    return docs.withColumn(
        "n_tokens", make_arrow_udf(spark, count_batch, "long")(normalize_text(text_col))
    )


def build_length_table(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    entries: int = TABLE_ENTRIES,
) -> LengthTable:
    """Build a table of at most ``entries`` frequent pre-tokens; 2.2 MB by default, regardless of corpus size.

    Each task aggregates its texts into one summary row of bounded size, and the summaries are merged by tree reduction.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def count_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        encoder, _ = _load_encoder_with_cache(*tokenizer_bc.value)
        for batch in slice_batches(batches, "text"):
            pre_tokens, _ = encoder.split(batch["text"])
            fits_key = get_value_sizes(pre_tokens.dictionary) <= MAX_KEY_BYTES
            yield pre_tokens.dictionary.filter(fits_key), np.bincount(
                pre_tokens.indices.to_numpy()
            )[fits_key]

    def unpack_summaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for pre_tokens, counts in zip(
                batch["pre_tokens"], batch["counts"], strict=True
            ):
                yield pre_tokens.values, counts.values.to_numpy()

    texts_df = docs.select(normalize_text(text_col).alias("text"))
    summaries = map_batches(
        texts_df,
        lambda batches: _summarize(count_pre_tokens(batches), entries),
        _SUMMARY_SCHEMA,
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    while True:
        n_partitions = math.ceil(n_partitions / _SUMMARIES_PER_MERGE)
        summaries = map_batches(
            summaries.repartition(n_partitions),
            lambda batches: _summarize(unpack_summaries(batches), entries),
            _SUMMARY_SCHEMA,
        )
        if n_partitions == 1:
            break
    top_pre_tokens = [
        bytes(pre_token)
        for row in summaries.select("pre_tokens").collect()
        for pre_token in row.pre_tokens
    ]
    encoder, _ = _load_encoder_with_cache(*tokenizer_bc.value)
    return LengthTable(
        pa.array(top_pre_tokens, pa.binary()), encoder.count(top_pre_tokens)
    )


def _summarize(
    partial_counts: Iterator[tuple[pa.Array, np.ndarray]], entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge (pre-tokens, counts) pairs into one row, keeping only the ``entries`` most frequent after each merge."""
    pre_tokens, counts = pa.array([], pa.binary()), np.zeros(0, np.int64)
    for new_pre_tokens, new_counts in partial_counts:
        merged = pc.dictionary_encode(
            pa.concat_arrays([pre_tokens, new_pre_tokens.cast(pa.binary())])
        )
        totals = np.bincount(
            merged.indices.to_numpy(), np.concatenate([counts, new_counts])
        ).astype(np.int64)
        most_frequent = np.argsort(-totals)[:entries]
        pre_tokens, counts = (
            merged.dictionary.take(most_frequent),
            totals[most_frequent],
        )
    summary = {"pre_tokens": pre_tokens, "counts": counts}
    yield pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(counts)], values)
            for name, values in summary.items()
        }
    )


def _pack_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack each short pre-token into two 64-bit integers: its bytes, zero padding, then its size."""
    data, offsets = to_byte_buffer(pre_tokens)
    sizes = np.diff(offsets).astype(np.uint8)
    keys = np.zeros((len(sizes), MAX_KEY_BYTES + 1), np.uint8)
    keys[np.arange(MAX_KEY_BYTES + 1, dtype=np.uint8) < sizes[:, None]] = data
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def _read(path: str) -> tuple[str, bytes]:
    return Path(path).suffix, Path(path).read_bytes()


@lru_cache(maxsize=1)
def _load_encoder_with_cache(
    suffix: str, content: bytes
) -> tuple[HuggingFaceEncoder | SentencePieceEncoder, PreTokenCache]:
    encoder = (
        SentencePieceEncoder(content)
        if suffix == ".model"
        else HuggingFaceEncoder(content)
    )
    return encoder, PreTokenCache(encoder.count)
