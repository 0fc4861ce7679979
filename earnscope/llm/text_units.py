"""Counts tokens or characters in UTF-8 texts and finds where the k-th ends, eight bytes at a time.

The bytes are read as 64-bit words, and SWAR (SIMD within a register) arithmetic sets the high bit
of every byte that ends a unit. Popcounts then answer rank and select queries without decoding
(Vigna, "Broadword implementation of rank/select queries", 2008).
"""

from typing import Literal

import numpy as np

# A token is a run of ASCII letters or any other single code point.
Unit = Literal["token", "character"]

# Small enough for a batch's intermediate results to fit in the CPU cache.
WORD_BATCH_SIZE = 2**14

_LOW_BITS_MASK = np.uint64(0x0101010101010101)
_HIGH_BITS_MASK = _LOW_BITS_MASK * 0x80


class UnitIndex:
    """Rank/select index of unit ends in ``content``, split into texts by zero-based ``offsets``."""

    def __init__(self, content: np.ndarray, offsets: np.ndarray, unit: Unit) -> None:
        # Each word is overwritten with its unit-end mask; a trailing padding word allows lookahead.
        words = np.zeros(len(content) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(content)] = content
        for start in range(0, len(words) - 1, WORD_BATCH_SIZE):
            block = words[start : start + WORD_BATCH_SIZE + 1]
            block[:-1] = _unit_end_mask(
                block[:-1], block[:-1] >> 8 | block[1:] << 56, unit
            )
        # Mark each text's last byte as a unit end so that units never cross text boundaries.
        words.view(np.uint8)[offsets[offsets > 0] - 1] = 0x80
        self._marks, self._starts = words, offsets[:-1]
        self._before = np.zeros(len(words), np.int64)
        np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64, out=self._before[1:])
        self._ranks = self._rank(offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self._ranks)

    def bytes_of_first(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte length of the first ``counts`` units of each text."""
        byte_lengths = np.zeros(len(counts), np.int64)
        nonzero = counts > 0
        byte_lengths[nonzero] = (
            self._select((self._ranks[:-1] + counts)[nonzero])
            + 1
            - self._starts[nonzero]
        )
        return byte_lengths

    def _rank(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units that end before each offset."""
        word_index, lane = np.divmod(offsets, 8)
        lower_lanes_mask = (np.uint64(1) << 8 * lane.astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & lower_lanes_mask
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the offset of the last byte of the unit at each 1-based rank."""
        word_index = np.searchsorted(self._before, ranks) - 1
        target_counts = (ranks - self._before[word_index]).astype(
            np.uint64
        ) * _LOW_BITS_MASK
        # The multiplication computes a prefix sum across lanes; the subtraction then clears the
        # high bit of each lane whose sum is below the target.
        prefix_sums = (self._marks[word_index] >> 7) * _LOW_BITS_MASK
        return (
            8 * word_index
            + 8
            - np.bitwise_count(
                ((prefix_sums | _HIGH_BITS_MASK) - target_counts) & _HIGH_BITS_MASK
            )
        )


def _unit_end_mask(words: np.ndarray, next_bytes: np.ndarray, unit: Unit) -> np.ndarray:
    # A continuation byte has the form 10xxxxxx.
    continuation_mask = next_bytes & ~(next_bytes << 1)
    if unit == "token":
        continuation_mask |= _ascii_letter_mask(words) & _ascii_letter_mask(next_bytes)
    return ~continuation_mask & _HIGH_BITS_MASK


def _ascii_letter_mask(words: np.ndarray) -> np.ndarray:
    """Set the high bit of each lane holding an ASCII letter. The sums never carry across lanes."""
    lowercased = (words | _LOW_BITS_MASK * 0x20) & ~_HIGH_BITS_MASK
    ge_a = lowercased + _LOW_BITS_MASK * (0x80 - ord("a"))
    gt_z = lowercased + _LOW_BITS_MASK * (0x7F - ord("z"))
    return ge_a & ~gt_z & ~words
