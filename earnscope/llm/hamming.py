"""Multi-index hashing to find all indexed 64-bit fingerprints within a Hamming radius of a query.

Each fingerprint is split into eight blocks. Two fingerprints that differ in at most ``radius`` bits
differ in at most ``radius // 8`` bits of some block, so probing each block's hash table to that
distance finds every match (Norouzi, Punjani and Fleet, 2012).
"""

from collections.abc import Iterator

import numpy as np

NUM_BLOCKS = 8
CANDIDATE_BATCH_SIZE = 2**20


class HammingIndex:
    """Index of fingerprints partitioned by class id; queries match only within their own class."""

    def __init__(
        self, fingerprints: np.ndarray, class_ids: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        byte_values = np.arange(256)
        self._flips = byte_values[np.bitwise_count(byte_values) <= radius // NUM_BLOCKS]
        buckets = _compute_buckets(fingerprints, class_ids).ravel()
        self._entries = np.argsort(buckets, kind="stable") // NUM_BLOCKS
        self._sizes = np.bincount(
            buckets, minlength=(class_ids.max() + 1) * NUM_BLOCKS * 256
        )
        self._starts = np.cumsum(self._sizes) - self._sizes

    def search(
        self, queries: np.ndarray, class_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and fingerprint indices for pairs within the radius."""
        n_probes = NUM_BLOCKS * len(self._flips)
        batch_size = max(1, CANDIDATE_BATCH_SIZE // (n_probes * self._sizes.max()))
        for offset in range(0, len(queries), batch_size):
            batch = slice(offset, offset + batch_size)
            buckets = (
                _compute_buckets(queries[batch], class_ids[batch])[:, :, None]
                ^ self._flips
            ).ravel()
            probe_idx = np.flatnonzero(self._sizes[buckets])
            starts = self._starts[buckets[probe_idx]]
            sizes = self._sizes[buckets[probe_idx]]
            positions = np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(
                sizes.sum()
            )
            query_idx = np.repeat(offset + probe_idx // n_probes, sizes)
            entry_idx = self._entries[positions]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            n_entries = len(self._fingerprints)
            yield np.divmod(
                np.unique(query_idx[is_match] * n_entries + entry_idx[is_match]),
                n_entries,
            )


def _compute_buckets(fingerprints: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Return one row per fingerprint with its bucket id in each block's hash table."""
    blocks = np.ascontiguousarray(fingerprints).view(np.uint8).reshape(-1, NUM_BLOCKS)
    return (class_ids[:, None] * NUM_BLOCKS + np.arange(NUM_BLOCKS)) * 256 + blocks
