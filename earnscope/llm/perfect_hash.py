"""Minimal perfect hashing: maps n distinct 64-bit hashes one-to-one onto slots 0 to n - 1.

Hashes are grouped into small buckets. Each bucket, largest first, is assigned a pilot value that
displaces its keys into free slots; a singleton bucket encodes its slot directly (Belazzougui et
al., "Hash, displace, and compress", 2009). A lookup reads a single pilot.
"""

import numpy as np

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each hash."""
    return (hashes % np.uint64(bucket_count(n_keys))).astype(np.intp)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's slot given its bucket's pilot. Unknown hashes collide with known keys."""
    # SplitMix64 increment and finaliser.
    mixed = hashes + pilots.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    displaced = (mixed ^ mixed >> 31) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.intp))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for every bucket, vectorised over buckets of equal size."""
    n_keys, hashes = len(hashes), np.sort(hashes)
    if (hashes[1:] == hashes[:-1]).any():
        raise ValueError("Two keys have the same hash.")
    hashes = hashes[np.argsort(compute_buckets(hashes, n_keys), kind="stable")]
    sizes = np.bincount(compute_buckets(hashes, n_keys), minlength=bucket_count(n_keys))
    starts = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            bucket_hashes = hashes[starts[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_hashes, pilots[pending, None], n_keys)
            fits = ~occupied[slots].any(axis=1)
            _, inverse, counts = np.unique(
                slots[fits], return_inverse=True, return_counts=True
            )
            fits[fits] = (counts[inverse].reshape(-1, size) == 1).all(axis=1)
            occupied[slots[fits]] = True
            pending = pending[~fits]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
