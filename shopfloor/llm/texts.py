"""Vectorized helpers for batches of texts, shared by several operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TextSegments(NamedTuple):
    """The dictionary-encoded words, lines or other segments of a batch of texts, in order."""

    owners: np.ndarray  # index of the text each segment belongs to
    ids: np.ndarray  # index of each segment in the vocabulary
    vocabulary: pa.Array


def flatten_segments(split_texts: pa.ListArray) -> TextSegments:
    """Flatten and dictionary-encode one list of segments per text, dropping empty segments."""
    segments = split_texts.flatten()
    non_empty = pc.binary_length(segments).to_numpy() > 0
    encoded = segments.dictionary_encode()
    text_indices = pc.list_parent_indices(split_texts).to_numpy()
    return TextSegments(
        text_indices[non_empty],
        encoded.indices.to_numpy()[non_empty],
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return flatten_segments(pc.ascii_split_whitespace(texts))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_texts(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(values.cast(pa.large_binary()))),
        np.uint64,
        len(values),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function that decorrelates 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
