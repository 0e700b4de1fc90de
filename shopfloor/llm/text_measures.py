"""Text metrics used by the quality rules, computed over full texts in a single pass.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds and counted only if they
contain a word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopfloor.llm.columns import WORD_PATTERN
from shopfloor.llm.texts import (
    TextSegments,
    from_byte_buffer,
    flatten_segments,
    split_words,
)

WINDOW_WORDS = 8

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": f"words in windows of {WINDOW_WORDS} that occur more than once, the first occurrence included",
    "n_lines": "lines",
    "n_bullet_lines": "lines that open with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_lettered_words": "words with a letter of any script",
    "n_capital_words": "words whose cased letters are all capitals",
    "n_broken_words": "words with a control character or U+FFFD",
    "n_top_word": "occurrences of the most frequent word",
}


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute every metric in ``MEASURES`` for each text."""
    words = split_words(texts)
    lines = _split_lines(texts)

    def sum_per_text(segments: TextSegments, vocab_values: pa.Array) -> np.ndarray:
        return np.bincount(
            segments.owners,
            vocab_values.to_numpy(zero_copy_only=False)[segments.ids],
            len(texts),
        )

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_segment_occurrences(words))
    metrics = {
        "n_words": count_per_text(words.owners),
        "word_chars": sum_per_text(words, pc.utf8_length(words.vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(),
        "n_dup_lines": count_per_text(lines.owners)
        - count_per_text(_count_segment_occurrences(lines)[0]),
        "n_repeat_words": count_per_text(words.owners[_in_repeated_window(words)]),
        "n_lines": count_per_text(lines.owners),
        "n_bullet_lines": sum_per_text(
            lines, pc.match_substring_regex(lines.vocabulary, r"^\s*[-*•‣◦▪●]")
        ),
        "n_ellipsis_lines": sum_per_text(
            lines, pc.match_substring_regex(lines.vocabulary, r"(\.\.\.|…)\s*$")
        ),
        "n_lettered_words": sum_per_text(
            words, pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": sum_per_text(words, pc.utf8_is_upper(words.vocabulary)),
        "n_broken_words": sum_per_text(
            words, pc.match_substring_regex(words.vocabulary, r"[\p{Cc}\x{FFFD}]")
        ),
        "n_top_word": top_word_counts,
    }
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in MEASURES], list(MEASURES)
    )


def _split_lines(texts: pa.Array) -> TextSegments:
    lines = flatten_segments(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines.vocabulary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[lines.ids]
    return TextSegments(lines.owners[has_word], lines.ids[has_word], lines.vocabulary)


def _count_segment_occurrences(segments: TextSegments) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, segment) pair."""
    unique_keys, counts = np.unique(
        segments.owners << 32 | segments.ids, return_counts=True
    )
    return unique_keys >> 32, counts


def _in_repeated_window(words: TextSegments) -> np.ndarray:
    """Return a mask of the words in an n-gram that repeats within its text. N-grams are compared exactly, not by hash."""
    is_repeated = np.zeros(len(words.ids), bool)
    starts = np.flatnonzero(
        words.owners[WINDOW_WORDS - 1 :] == words.owners[: 1 - WINDOW_WORDS]
    )
    ngrams = np.empty((len(starts), 1 + WINDOW_WORDS), np.int32)
    ngrams[:, -1] = words.owners[starts]
    for i in range(WINDOW_WORDS):
        ngrams[:, i] = words.ids[starts + i]
    offsets = np.arange(len(starts) + 1) * 4 * (1 + WINDOW_WORDS)
    ngram_ids = (
        from_byte_buffer(ngrams.ravel().view(np.uint8), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    for i in range(WINDOW_WORDS):
        is_repeated[repeated_starts + i] = True
    return is_repeated
