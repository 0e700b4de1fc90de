"""Vectorized word shingling, weighted MinHash sketching and exact weighted Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopfloor.llm.texts import hash_texts, lengths_to_offsets, splitmix64, split_words

_SHINGLES_PER_STEP = 256
_ELEMENTS_PER_STEP = 2048


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased ``width``-word shingles, sorted within each text, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts)
    word_hashes = np.pad(
        hash_texts(pc.utf8_lower(words.vocabulary))[words.ids], (0, width)
    )
    n_words = np.bincount(words.owners, minlength=len(texts))
    multipliers = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    sums = sum(
        word_hashes[i : i + len(words.ids)] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    text_starts = lengths_to_offsets(n_words)[:-1]
    for length in range(1, width):
        short_text_starts = text_starts[n_words == length]
        sums[short_text_starts] = sum(
            word_hashes[short_text_starts + i] * multipliers[i] for i in range(length)
        )
    hashes = splitmix64(sums)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes_per_text = [
        np.sort(hashes[start : start + count])
        for start, count in zip(text_starts, n_shingles, strict=True)
    ]
    return np.concatenate(hashes_per_text), lengths_to_offsets(n_shingles)


def consistent_weighted_sample(
    keys: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Sketch a weighted set using improved consistent weighted sampling (Ioffe, 2010).

    Each sample encodes a key and its quantized weight. The collision probability for two sets equals their weighted
    Jaccard similarity. Random values are derived by hashing (key, sample index), so no lookup table is needed.
    """
    salts = splitmix64(
        np.arange((5 * num_samples + 3) // 4, dtype=np.uint64)
        + splitmix64(np.array([seed]).view(np.uint64))
    )
    sample_idx = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    sketch = np.zeros(num_samples, np.uint64)
    for start in range(0, len(keys), _SHINGLES_PER_STEP):
        chunk = slice(start, start + _SHINGLES_PER_STEP)
        bits = splitmix64(keys[chunk, None] ^ salts).view(np.uint16)
        u1, u2, u3, u4, beta = (
            (part + np.float32(0.5)) / 65536
            for part in np.hsplit(bits[:, : 5 * num_samples], 5)
        )
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(np.log(weights[chunk, None], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=0)
        is_new_min = log_a[min_idx, sample_idx] < min_log_a
        min_log_a[is_new_min] = log_a[min_idx, sample_idx][is_new_min]
        sketch[is_new_min] = (
            keys[chunk][min_idx]
            + level[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return sketch


def hash_bands(sketch: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band. Two sketches share a band's hash if all samples in that band match."""
    positional_hashes = splitmix64(
        splitmix64(sketch) + np.arange(len(sketch), dtype=np.uint64)
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def pairwise_weighted_jaccard(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    total_weights: np.ndarray,
) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarity matrix, assuming an element has the same weight in every set.

    ``total_weights`` holds each set's total weight, which may include unlisted elements that are unique to that set.
    """
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    set_ids = set_ids[order[is_shared]]
    sqrt_weights = np.sqrt(weights[order[is_shared]], dtype=np.float64)
    intersections = np.zeros((len(total_weights), len(total_weights)))
    chunk_starts = np.flatnonzero(np.diff(columns // _ELEMENTS_PER_STEP, prepend=-1))
    for chunk in np.split(np.arange(len(columns)), chunk_starts)[1:]:
        chunk_columns = columns[chunk] % _ELEMENTS_PER_STEP
        dense = np.zeros((len(total_weights), chunk_columns[-1] + 1))
        dense[set_ids[chunk], chunk_columns] = sqrt_weights[chunk]
        intersections += dense @ dense.T
    return intersections / (total_weights[:, None] + total_weights - intersections)
