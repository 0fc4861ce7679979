"""Executor-side routines for sampling suffixes from a text and verifying candidate matches.

Every window of ``length`` bytes has an anchor (minimizer): the start of its lowest-hash 8-gram,
among those that leave ``depth`` bytes inside the window (Schleimer et al., "Winnowing", 2003). The
anchor depends only on the window's content, so equal windows have equal suffixes at equal offsets,
and indexing only the anchors' suffixes misses no repeats. Adjacent windows usually share an anchor,
which gives about two suffixes per ``length - depth`` bytes. Grams that recur within their suffix
get the lowest priority, because in a periodic run the anchor would advance with every period.
"""

from collections.abc import Iterator, Sequence

import numpy as np

GRAM_BYTES = 8
# Small enough for a batch's hashes to fit in the CPU cache.
WINDOW_BATCH_SIZE = 15_000

# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Every period up to 10 bytes divides one of these.
_SHIFTS = (14, 18, 20, 24)
_POSITION_MASK = np.uint64(2**32 - 1)


def find_anchors(
    content: np.ndarray, offsets: np.ndarray, length: int, depth: int
) -> np.ndarray:
    """Find the anchors of concatenated texts, returning a matrix with one column per anchor.

    Each column holds the text index, the anchor's position in that text, and the half-open range of
    window starts that share the anchor.
    """
    anchor_batches = _iter_anchor_arrays(content, length, depth)
    positions, starts, ends = np.hstack([np.empty((3, 0), int), *anchor_batches])
    # Drop windows that cross a text boundary; the rest are unaffected by neighboring texts.
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(starts - offsets[text_indices], 0)
    ends = (
        np.minimum(ends, offsets[text_indices + 1] - length + 1) - offsets[text_indices]
    )
    return np.array([text_indices, positions - offsets[text_indices], starts, ends])[
        :, starts < ends
    ]


def find_repeated_offsets(
    prefixes: Sequence[bytes], suffixes: Sequence[bytes], length: int
) -> Iterator[tuple[int, int, int]]:
    """Find the windows around each anchor that equal a window around another anchor.

    Anchor ``i`` lies between ``prefixes[i]`` and ``suffixes[i]``. Yields ``(i, near, far)`` for each
    run of repeated windows, which start ``near`` to ``far`` bytes (inclusive) before the anchor.

    Two windows at offset ``d`` are equal if their suffixes match for ``length - d`` bytes and their
    reversed prefixes for ``d``. Each condition defines contiguous runs in sorted order, delimited
    using the longest common prefix (LCP) array.
    """
    right_rank, right_lcp = _compute_ranks_and_lcp(suffixes)
    left_rank, left_lcp = _compute_ranks_and_lcp([prefix[::-1] for prefix in prefixes])
    n_offsets = max(map(len, prefixes)) + 1
    is_repeated = np.zeros((len(suffixes), n_offsets + 2), bool)
    right_max_lcp = np.maximum(right_lcp[:-1], right_lcp[1:])[right_rank]
    left_max_lcp = np.maximum(left_lcp[:-1], left_lcp[1:])[left_rank]
    for offset in range(n_offsets):
        rows = np.flatnonzero(
            (right_max_lcp >= length - offset) & (left_max_lcp >= offset)
        )
        if len(rows):
            right_run = np.cumsum(right_lcp < length - offset)[right_rank[rows]]
            left_run = np.cumsum(left_lcp < offset)[left_rank[rows]]
            group_keys = right_run * (len(suffixes) + 1) + left_run
            _, group_ids, group_sizes = np.unique(
                group_keys, return_inverse=True, return_counts=True
            )
            is_repeated[rows, offset + 1] = group_sizes[group_ids] > 1
    rows, boundaries = np.nonzero(is_repeated[:, 1:] != is_repeated[:, :-1])
    return zip(
        rows[::2].tolist(), boundaries[::2].tolist(), (boundaries[1::2] - 1).tolist()
    )


def _iter_anchor_arrays(
    text: np.ndarray, length: int, depth: int
) -> Iterator[tuple[np.ndarray, ...]]:
    n_windows = len(text) - length + 1
    grams_per_window = length - depth + 1
    shifts = [i for i in _SHIFTS if i <= depth - GRAM_BYTES]
    for batch_start in range(0, n_windows, WINDOW_BATCH_SIZE):
        batch_size = min(WINDOW_BATCH_SIZE, n_windows - batch_start)
        n_grams = batch_size + grams_per_window - 1
        hashes = (
            ~np.ndarray(
                n_grams + depth - GRAM_BYTES, "<u8", text, batch_start, strides=1
            )
            * _HASH_MULTIPLIER
        )
        # Pack the position into the low 32 bits so that ties resolve to the leftmost gram.
        min_keys = hashes[:n_grams] >> 1 & ~_POSITION_MASK | np.arange(
            n_grams, dtype=np.uint64
        )
        is_periodic = np.zeros(n_grams, bool)
        for shift in shifts:
            is_periodic |= hashes[:n_grams] == hashes[shift : shift + n_grams]
        min_keys[is_periodic] |= 2**63
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width += step
        boundaries = np.concatenate(
            [[0], np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1, [batch_size]]
        )
        positions = (min_keys[boundaries[:-1]] & _POSITION_MASK).view(np.int64)
        yield batch_start + positions, batch_start + boundaries[
            :-1
        ], batch_start + boundaries[1:]


def _compute_ranks_and_lcp(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sort rank and the LCP array of the sorted texts, zero-padded at both ends."""
    lengths = np.fromiter(map(len, texts), np.intp)
    padded = np.array(texts, f"S{lengths.max() + 1}")
    order = np.lexsort((lengths, padded))
    sorted_bytes = padded[order].view(np.uint8).reshape(len(texts), -1)
    lengths = lengths[order]
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return np.argsort(order), np.pad(lcp, 1)
