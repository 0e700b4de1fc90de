"""Vectorized CRC-32C for batches of messages. The Python standard library only provides CRC-32.

A CRC is the remainder of a polynomial division, so a group of sixteen 32-bit words at any position can be folded into
one word with the same remainder. Each pass folds all groups of all messages, until every message is a single word.
"""

from functools import cache
from itertools import accumulate, pairwise

import numpy as np

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum to mask it.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_GROUP_WORDS = 16
_GROUP_BYTES = 4 * _GROUP_WORDS


def crc32c(messages: list[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each message."""
    remainders = [_compute_initial_word() + message for message in messages]
    level = 0
    while any(len(remainder) > 4 for remainder in remainders):
        padded = [
            bytes(-len(remainder) % _GROUP_BYTES) + remainder
            for remainder in remainders
        ]
        folded, *columns = (
            np.frombuffer(b"".join(padded), "<u4").reshape(-1, _GROUP_WORDS).T
        )
        for column in columns:
            folded = _advance(folded, level) ^ column
        folded_bytes = folded.astype("<u4").tobytes()
        offsets = accumulate(
            (len(buffer) // _GROUP_WORDS for buffer in padded), initial=0
        )
        remainders = [folded_bytes[start:end] for start, end in pairwise(offsets)]
        level += 1
    return ~_advance(np.frombuffer(b"".join(remainders), "<u4"), 0)


def masked_crc32c(messages: list[bytes]) -> list[int]:
    """Return checksums masked by rotating and adding a constant, since a CRC over data containing its CRC is weak."""
    checksums = crc32c(messages)
    return ((checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)).tolist()


def _advance(registers: np.ndarray, level: int) -> np.ndarray:
    """Advance the CRC registers by 16 ** level zero words."""
    low_table, high_table = _build_crc_tables(level)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _build_crc_tables(level: int) -> np.ndarray:
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    if level == 0:
        for _ in range(32):
            registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    else:
        for _ in range(_GROUP_WORDS):
            registers = _advance(registers, level - 1)
    return registers


@cache
def _compute_initial_word() -> bytes:
    """Return the word that sets a zeroed register to the CRC's all-ones initial value. Leading zeros have no effect."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(4, "little")
