"""An array-backed cache from words to binary values, with vectorized lookup of a whole text.

A dict would need a Python object for every word in the text and four times the memory.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# Keys are words right-padded with spaces. Words of KEY_BYTES or more always miss the cache.
KEY_BYTES = 24
VALUE_BYTES_PER_WORD = 16

_KEY_DTYPE = np.dtype((np.void, KEY_BYTES))
_KEY_MASKS = np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)
# Indexed by word length: the bitmask that selects the word's bytes, and its space padding.
_MASKS = (0xFF * _KEY_MASKS).view(np.uint64)
_FILLERS = (0x20 * (1 - _KEY_MASKS)).view(np.uint64)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordCache:
    """Cache the results of ``compute`` for up to ``capacity`` words, at about 60 bytes per entry.

    Lookups compare the full key, so a hash collision causes a cache miss, never a wrong result.
    """

    def __init__(
        self, compute: Callable[[Sequence[bytes]], pa.Array], capacity: int
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._count = 0
        self._slot_bits = (4 * capacity).bit_length()
        self._slots = np.zeros(2**self._slot_bits, np.int32)
        self._keys = np.zeros((capacity, KEY_BYTES // 8), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._values = np.zeros(capacity * VALUE_BYTES_PER_WORD, np.uint8)

    def look_up(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and concatenated values for the words, which must not contain spaces."""
        # Evict the newest entries first, since frequent words tend to be cached early.
        while max(self._count, self._n_bytes // VALUE_BYTES_PER_WORD) >= self._capacity:
            self._count = 3 * self._count // 4
        lengths = ends - starts
        windows = np.ndarray(
            len(text), _KEY_DTYPE, text + bytes(KEY_BYTES), strides=(1,)
        )
        keys = windows[starts].view(np.uint64).reshape(-1, KEY_BYTES // 8)
        keys &= _MASKS.take(lengths, axis=0, mode="clip")
        keys |= _FILLERS.take(lengths, axis=0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> 64 - self._slot_bits).view(np.int64)
        entries = self._slots.take(slots)
        mismatch0, mismatch1, mismatch2 = (self._keys.take(entries, axis=0) != keys).T
        misses = np.flatnonzero(
            mismatch0
            | mismatch1
            | mismatch2
            | (entries >= self._count)
            | (lengths >= KEY_BYTES)
        )

        new_word_ids: dict[bytes, int] = {}
        entries[misses] = [
            new_word_ids.setdefault(text[start:end], len(new_word_ids))
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        entries[misses] += self._count
        self._append(self._compute(list(new_word_ids)))
        self._keys[entries[misses]], self._slots[slots[misses]] = (
            keys[misses],
            entries[misses],
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._values)]
        return _get_binary_buffers(
            pa.Array.from_buffers(pa.binary(), self._count, buffers).take(entries)
        )

    @property
    def _n_bytes(self) -> int:
        return int(self._offsets[self._count])

    def _append(self, values: pa.Array) -> None:
        (offsets, data), start = _get_binary_buffers(values), self._n_bytes
        old_count, self._count = self._count, self._count + len(values)
        self._keys = _grow_array(self._keys, self._count)
        self._offsets = _grow_array(self._offsets, self._count + 1)
        self._values = _grow_array(self._values, start + len(data))
        self._offsets[old_count : self._count + 1] = start + offsets
        self._values[start : start + len(data)] = data


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1)
    return offsets, np.frombuffer(data or b"", np.uint8, offsets[-1])


def _grow_array(array: np.ndarray, length: int) -> np.ndarray:
    """Grow ``array`` if needed: new words can exceed the cache's capacity until the next lookup."""
    return (
        array
        if length <= len(array)
        else np.resize(array, (length, *array.shape[1:])).copy()
    )
