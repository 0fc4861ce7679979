"""Exact maximum inner product search for a batch of anchors, using shared candidate lists.

Anchors are clustered by direction. The angle between a cluster member and a candidate is at least
the centroid's angle to that candidate minus the cluster's angular radius, which gives an upper
bound on the score. Candidates are sorted by this bound once per cluster. Each member scans the list
until the bound drops below its score threshold, so early termination keeps the result exact
(Abuzaid et al., "To index or not to index", 2019).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

KMEANS_ITERATIONS = 3
# Each stride of candidates is scored in one matrix product. The stride doubles up to LAST_STRIDE.
FIRST_STRIDE, LAST_STRIDE = 64, 2_048
MEMBER_BATCH_SIZE = 256
# Allows for floating-point error in the angles, which is largest near 0.
ANGLE_TOLERANCE = 1e-6

LOWEST, HIGHEST = -(2**63 - 1), 2**63 - 1


@dataclass(frozen=True)
class VectorBatch:
    """Ids, encoded labels and integer vectors. Inner products must fit in 63 bits."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        return _l2_normalize(self.vectors)


class BandedTopKSearch:
    """Tracks the top ``k`` candidates for each anchor in each of its score bands.

    ``low`` and ``high`` are inclusive bounds with one row per anchor and one column per band.
    ``same_label`` selects whether candidates must match or differ from the anchor's label; the
    anchor itself is always excluded. Candidates are ranked by descending score, then ascending id.
    """

    def __init__(
        self,
        anchors: VectorBatch,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
    ) -> None:
        self._anchors = anchors
        self._high = high
        self._same_label = same_label
        # Minimum score needed to enter each band. Empty bands get an unreachable threshold.
        self._floors = np.where(low <= high, low, HIGHEST)
        self._scores = np.full((*low.shape, k), LOWEST)
        self._ids = np.full((*low.shape, k), HIGHEST)
        self._clusters = list(_spherical_kmeans(anchors.directions))
        self.n_scored = 0

    def walk(self, candidates: VectorBatch) -> None:
        """Update the top-k with a batch of candidates. Earlier results allow more pruning."""
        for members, centroid, radius in self._clusters:
            min_angles = np.maximum(
                _compute_angles(candidates.directions, centroid) - radius, 0
            )
            bounds = candidates.norms * (np.cos(min_angles) + ANGLE_TOLERANCE)
            order = np.argsort(-bounds)
            for start in range(0, len(members), MEMBER_BATCH_SIZE):
                self._follow(
                    members[start : start + MEMBER_BATCH_SIZE],
                    candidates,
                    order,
                    bounds,
                )

    def found(self) -> tuple[np.ndarray, ...]:
        """Return the current top-k results as arrays of anchor id, band, candidate id and score."""
        indices = np.nonzero(self._scores > LOWEST)
        return (
            self._anchors.ids[indices[0]],
            indices[1],
            self._ids[indices],
            self._scores[indices],
        )

    def _follow(
        self,
        members: np.ndarray,
        candidates: VectorBatch,
        order: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        start, stride = 0, FIRST_STRIDE
        while start < len(order):
            score_bounds = self._anchors.norms[members] * bounds[order[start]]
            members = members[score_bounds >= self._floors[members].min(axis=1)]
            if not len(members):
                return
            self._score(members, candidates, order[start : start + stride])
            start = start + stride
            stride = min(2 * stride, LAST_STRIDE)

    def _score(
        self, members: np.ndarray, candidates: VectorBatch, rows: np.ndarray
    ) -> None:
        anchors = self._anchors
        # float64 represents every partial sum exactly unless the vectors are very large.
        fits_float64 = (
            anchors.norms[members].max() * candidates.norms[rows].max() < 2**52
        )
        left = anchors.vectors[members]
        right = candidates.vectors[rows]
        products = np.matmul(
            left, right.T, dtype=np.float64 if fits_float64 else np.int64
        )
        self.n_scored += products.size

        idx = np.flatnonzero(
            products >= self._floors[members].min(axis=1, keepdims=True)
        )
        member = members[idx // len(rows)]
        row = rows[idx % len(rows)]
        score = products.flat[idx]
        score = score.astype(np.int64)[:, None]
        ids = candidates.ids[row][:, None]
        allowed = (anchors.labels[member] == candidates.labels[row]) == self._same_label
        allowed &= anchors.ids[member] != candidates.ids[row]
        in_band = (
            allowed[:, None]
            & (score >= self._floors[member])
            & (score <= self._high[member])
        )
        hit, band = np.nonzero(
            in_band
            & ((score > self._scores[member, :, -1]) | (ids < self._ids[member, :, -1]))
        )
        if len(hit):
            self._keep(
                member[hit] * in_band.shape[1] + band, score[hit, 0], ids[hit, 0]
            )

    def _keep(self, bands: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top-k lists. ``bands`` holds flat (anchor, band) indices."""
        k = self._scores.shape[-1]
        updated = np.unique(bands)
        best_scores = self._scores.reshape(-1, k)
        best_ids = self._ids.reshape(-1, k)
        bands = np.append(bands, updated.repeat(k))
        scores = np.append(scores, best_scores[updated])
        ids = np.append(ids, best_ids[updated])
        order = np.lexsort((ids, -scores, bands))
        top_k = order[np.searchsorted(bands[order], updated)[:, None] + np.arange(k)]
        best_scores[updated], best_ids[updated] = scores[top_k], ids[top_k]
        self._floors.flat[updated] = np.maximum(
            self._floors.flat[updated], scores[top_k[:, -1]]
        )


def _spherical_kmeans(
    directions: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield (members, centroid, angular radius) for about sqrt(n) spherical k-means clusters.

    Centroids are initialised by farthest-first traversal, so outlying groups get their own.
    """
    seeds = []
    max_similarity = np.where(directions.any(axis=1), -2.0, 1.0)
    for _ in range(math.ceil(math.sqrt(len(directions)))):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, directions @ directions[seeds[-1]])
    centroids = directions[seeds]
    for _ in range(KMEANS_ITERATIONS):
        assignments = (directions @ centroids.T).argmax(axis=1)
        centroids = _l2_normalize(
            (assignments == np.arange(len(centroids))[:, None]) @ directions
        )
    for cluster_id in np.unique(assignments):
        members = np.flatnonzero(assignments == cluster_id)
        centroid = centroids[cluster_id]
        yield members, centroid, _compute_angles(directions[members], centroid).max()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _compute_angles(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centroid, -1, 1))
