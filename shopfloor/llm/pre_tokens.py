"""Split texts into pre-tokens (spans that no token can cross) so that each distinct one is encoded only once.

Missing a valid split point is slower but does not change the tokens. These rules therefore split only where two or
three adjacent bytes prove it safe, a check that can be vectorized over a whole batch of texts.
"""

import os
import string
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from shopfloor.llm.texts import (
    as_list,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
)

MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_TOKEN_BYTES = 64

# Non-ASCII characters that some tokenizers treat as whitespace, plus the SentencePiece space marker.
_MULTIBYTE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f▁\u3000" + "".join(
    map(chr, range(0x2000, 0x200C))
)
_VISIBLE_BYTES = bytes(range(0x21, 0x100))

# Vocabulary files map these bytes to the same code point, and the rest, in order, to code points starting at U+0100.
_IDENTITY_MAPPED_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_IDENTITY_MAPPED_BYTES)), start=0x100)
)


def _build_pair_table(*pairs: tuple[bytes, bytes]) -> np.ndarray:
    table = np.zeros((256, 256), bool)
    for left_bytes, right_bytes in pairs:
        table[np.ix_(list(left_bytes), list(right_bytes))] = True
    return table.ravel()


# Lookup tables that indicate whether there is a pre-token boundary between two adjacent bytes.
SPLITS_BEFORE_SPACES = _build_pair_table((_VISIBLE_BYTES, b" "))
BYTE_LEVEL_SPLITS = _build_pair_table(
    (_VISIBLE_BYTES, string.whitespace.encode()),
    (
        (string.ascii_letters + string.digits).encode(),
        string.punctuation.replace("|", "").encode(),
    ),
)
NO_SPLITS = _build_pair_table()

# Splitting between two characters that are neither whitespace nor apostrophes at most divides a run of letters, digits
# or symbols. These contractions are the only longer literals in the byte-level regex.
_SPLITS_WITHIN_RUNS = _build_pair_table(
    (
        _VISIBLE_BYTES.replace(b"'", b""),
        bytes([*range(0x21, 0x80), *range(0xC0, 0x100)]).replace(b"'", b""),
    )
)
_CONTRACTIONS = (b"'re", b"'ve", b"'ll")

_ENDS_MULTIBYTE_SPACE = _build_pair_table(
    *[(space.encode()[-2:-1], space.encode()[-1:]) for space in _MULTIBYTE_SPACES]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def split_pre_tokens(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all pre-tokens as dictionary-encoded bytes, and each text's start offset in them followed by the total."""
    data, text_offsets = to_byte_buffer(texts)
    byte_pairs = _pack_byte_pairs(data)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = split_table.take(byte_pairs)
    splits_after_multibyte = np.flatnonzero(is_start[2:] & (data[1:] >= 0x80))
    is_start[2:][splits_after_multibyte] = ~_ENDS_MULTIBYTE_SPACE[
        byte_pairs[splits_after_multibyte]
    ]
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    return from_byte_buffer(data, starts).dictionary_encode(), np.searchsorted(
        starts, text_offsets
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a ``tokenizers`` config is plain BPE with the standard byte-level regex and no normalization."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def get_split_table(config: dict) -> np.ndarray:
    """Return the table of safe split points for a ``tokenizers`` config, or ``NO_SPLITS`` if it is unsupported."""
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.string()
    )
    preserves_added_tokens = len(
        split_pre_tokens(added_tokens, BYTE_LEVEL_SPLITS)[0]
    ) == len(added_tokens)
    if not (is_plain_byte_level(config) and preserves_added_tokens):
        return NO_SPLITS
    # BPE cannot merge two bytes that are never adjacent in a token, so splitting between them is safe even mid-word.
    token_bytes = [*get_token_bytes(config).values(), *_CONTRACTIONS]
    data = np.frombuffer(b" ".join(token_bytes), np.uint8)
    unmergeable = _SPLITS_WITHIN_RUNS.copy()
    unmergeable[_pack_byte_pairs(data)] = False
    return BYTE_LEVEL_SPLITS | unmergeable


def get_token_bytes(config: dict) -> dict[int, bytes]:
    """Map each token id in a byte-level tokenizer config to its raw bytes."""
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return added_tokens | {
        token_id: token.translate(_UNICODE_TO_BYTE).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in added_tokens
    }


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class PreTokenCache:
    """Bounded per-worker cache of ``compute`` results, keyed by pre-token.

    When the cache is full, the newest half is evicted, since frequent pre-tokens tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list], entries: int = MAX_CACHE_ENTRIES
    ):
        self._compute = compute
        self._entries = entries
        self._known: dict[bytes, object] = {}

    def __len__(self) -> int:
        return len(self._known)

    def look_up(self, pre_tokens: list[bytes]) -> list:
        results = list(map(self._known.get, pre_tokens))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        misses = [pre_tokens[index] for index in miss_indices]
        cache = self._known
        for index, pre_token, result in zip(
            miss_indices, misses, self._compute(misses), strict=True
        ):
            results[index] = result
            if len(pre_token) <= MAX_CACHED_TOKEN_BYTES:
                cache[pre_token] = result
        if len(self._known) > self._entries:
            self._known = dict(islice(self._known.items(), self._entries // 2))
        return results


def encode_with_cache(
    texts: pa.Array, split_table: np.ndarray, cache: PreTokenCache
) -> pa.ListArray:
    """Return the token ids of each text. ``cache`` must return each pre-token's ids as packed 32-bit integers."""
    pre_tokens, text_offsets = split_pre_tokens(texts, split_table)
    encoded = cache.look_up(as_list(pre_tokens.dictionary))
    offsets = lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    )
    dictionary_token_ids = pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
    )
    token_ids = dictionary_token_ids.take(pre_tokens.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(text_offsets), token_ids.values
    )
