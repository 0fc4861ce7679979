"""Vectorized word tokenization and hashing for any script, with no per-word Python objects."""

import functools
import sys
import unicodedata
from typing import NamedTuple

import numpy as np

# Unicode blocks of scripts written without spaces. Each letter is tokenized as a separate word.
UNSPACED_BLOCKS = {
    "Thai, Lao, Tibetan and Myanmar": (0x0E00, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "Kana and Bopomofo": (0x3005, 0x312F),
    "Han": (0x3400, 0x9FFF),
    "Yi": (0xA000, 0xA48F),
    "Han, for compatibility": (0xF900, 0xFAFF),
    "Han, supplementary": (0x20000, 0x3FFFF),
}

_SPACED, _UNSPACED = 1, 2
# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """A text with the start offset, length and hash of each alphanumeric token."""

    text: str
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, text: str) -> "Words":
        """Tokenize a text that has already been normalized with :func:`folded`."""
        code_points = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
        char_classes = _build_char_class_table().take(code_points)
        positions = np.flatnonzero(char_classes[1:])
        is_word_start = (char_classes[1:] & char_classes[:-1] != _SPACED).take(
            positions
        )
        start_indices = np.flatnonzero(is_word_start)
        starts = positions.take(start_indices)
        lengths = np.diff(start_indices, append=len(positions))
        char_keys = (positions - starts.repeat(lengths)) << 32 | code_points[1:].take(
            positions
        )
        return cls(
            text,
            starts,
            lengths,
            np.add.reduceat(hash_uint64(hash_uint64(char_keys)), start_indices),
        )

    def between(self, first: int = 0, end: int | None = None) -> list[str]:
        """Return the words in the zero-based slice ``[first:end]``."""
        spans = zip(self.starts[first:end].tolist(), self.lengths[first:end].tolist())
        return [self.text[start : start + length] for start, length in spans]


def folded(text: bytes) -> str:
    """Decode UTF-8 text and apply NFKC normalization and case folding."""
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash an array of 64-bit integers element-wise."""
    hashes = values.view(np.uint64) * _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


@functools.cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to 0 (not alphanumeric), _SPACED or _UNSPACED."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.strings.isalnum(characters).view(np.uint8)
    for first, last in UNSPACED_BLOCKS.values():
        char_classes[first : last + 1] *= _UNSPACED
    return char_classes
