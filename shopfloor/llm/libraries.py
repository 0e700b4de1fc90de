"""Wrappers that apply the ``tokenizers`` and ``sentencepiece`` libraries to pre-tokens instead of whole texts."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopfloor.llm.pre_tokens import (
    SPLITS_BEFORE_SPACES,
    NO_SPLITS,
    PreTokenCache,
    get_split_table,
    encode_with_cache,
    split_pre_tokens,
)
from shopfloor.llm.texts import as_list, from_byte_buffer

_PRE_TOKENS_PER_CALL = 512


class HuggingFaceEncoder:
    """Encoder for a ``tokenizers`` file. Does not add special tokens, truncate or pad."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = get_split_table(json.loads(content))
        self._cache = PreTokenCache(self._packed_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_with_cache(texts, self._cuts, self._cache)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return split_pre_tokens(texts, self._cuts)

    def count(self, pre_tokens: list[bytes]) -> list[int]:
        return [len(ids) // 4 for ids in self._packed_ids(pre_tokens)]

    def _packed_ids(self, pre_tokens: list[bytes]) -> list[bytes]:
        packed = []
        for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
            words = [
                pre_token.decode()
                for pre_token in pre_tokens[start : start + _PRE_TOKENS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            packed += as_list(
                from_byte_buffer(
                    np.array(encoding.ids, np.int32).view(np.uint8), 4 * offsets
                )
            )
        return packed


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model. Does not add BOS or EOS tokens."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._cuts = SPLITS_BEFORE_SPACES if self._words_stand_alone() else NO_SPLITS

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into pre-tokens, prepending a space as the model does so the first word needs no special case."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return split_pre_tokens(prefixed, self._cuts)

    def count(self, pre_tokens: list[bytes]) -> list[int]:
        """Count the tokens in each pre-token.

        The leading space is stripped because the model adds it back. The model does not do so for empty input, so a
        lone space is counted as one token.
        """
        return [
            len(ids) or 1
            for ids in self._model.encode(
                [word[1:] for word in pre_tokens], num_threads=1
            )
        ]

    def _words_stand_alone(self) -> bool:
        """Return True if words can be tokenized independently.

        This requires that normalization only escapes spaces and prepends one, and that no piece spans from a word
        into the following space.
        """
        probe = " \uff21\tb  é "
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        return (
            self._model.normalize(probe) == f" {probe}".replace(" ", "▁")
            and "▁" in pieces
            and not any("▁" in piece.lstrip("▁") for piece in pieces)
        )


@lru_cache(maxsize=1)
def library_encoder(content: bytes) -> HuggingFaceEncoder:
    """Return this worker's encoder for the content of a ``tokenizers`` file. Its cache is reused across tasks."""
    return HuggingFaceEncoder(content)
