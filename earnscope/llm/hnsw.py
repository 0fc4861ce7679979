"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Vectors are L2-normalised and similarity is their dot product. Queries are searched in batches so
that the work is vectorised in NumPy.
"""

import math
from collections.abc import Iterator

import numpy as np

DEGREE = 16
BUILD_BEAM_WIDTH = 48
# Upper bound on the vector components gathered in a single step.
MAX_VALUES_PER_BATCH = 2**21

_NO_NEIGHBOR = -1


class HnswIndex:
    """Layered adjacency lists over ``vectors``, which must be in random order.

    The input order replaces random level assignment: each layer holds the first ``1 / degree`` of
    the vectors in the layer below, and the first vector is the entry point.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM_WIDTH
    ) -> None:
        self._vectors = vectors.astype(np.float32)
        self._degree = degree
        self._at_once = min(
            512, max(1, MAX_VALUES_PER_BATCH // (4 * degree * vectors.shape[1]))
        )
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(math.ceil(layer_sizes[-1] / degree))
        self._layers = [np.full((1, 2 * degree), _NO_NEIGHBOR, np.int32)]
        for size in reversed(layer_sizes[:-1]):
            n_inserted = len(self._layers[-1])
            layer = np.pad(
                self._layers[-1],
                ((0, size - n_inserted), (0, 0)),
                constant_values=_NO_NEIGHBOR,
            )
            self._layers.append(layer)
            while n_inserted < size:
                nodes = np.arange(
                    n_inserted,
                    min(size, n_inserted + min(n_inserted // 4 + 1, self._at_once)),
                )
                self._insert(nodes, beam)
                n_inserted += len(nodes)
        # Connect the bottom layer in a ring so that a beam as wide as the shard searches exhaustively.
        ring = np.roll(np.arange(len(vectors), dtype=np.int32), -1)
        ring[(self._layers[-1] == ring[:, None]).any(axis=1)] = _NO_NEIGHBOR
        self._layers[-1] = np.column_stack([self._layers[-1], ring])

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and vector indices of the distinct pairs found at or above ``min_similarity``.

        Beam search finds the initial matches. The range search then follows every edge to a node
        that meets the threshold, so the beam width does not limit a query's number of neighbours.
        """
        edges = self._layers[-1]
        batch_size = max(1, min(self._at_once, MAX_VALUES_PER_BATCH // (4 * beam)))
        for batch_start in range(0, len(queries), batch_size):
            batch = queries[batch_start : batch_start + batch_size].astype(np.float32)
            nodes, scores = self._search(batch, beam)
            pending = [
                (
                    np.nonzero(scores >= min_similarity)[0],
                    nodes[scores >= min_similarity],
                )
            ]
            visited = self._unvisited(len(batch), edges)
            visited[pending[0]] = True
            while pending:
                rows, nodes = pending.pop()
                if len(rows) > 2 * self._at_once:
                    pending += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                elif len(rows):
                    yield batch_start + rows, nodes
                    neighbours = edges[nodes]
                    pairs = rows[:, None] * len(edges) + neighbours
                    new_pairs = np.unique(pairs[~visited[rows[:, None], neighbours]])
                    rows, nodes = np.divmod(new_pairs, len(edges))
                    visited[rows, nodes] = True
                    is_match = (
                        np.vecdot(batch[rows], self._vectors[nodes]) >= min_similarity
                    )
                    pending.append((rows[is_match], nodes[is_match]))

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``beam`` nodes in the bottom layer and their similarities."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for edges in self._layers[:-1]:
            nodes, _ = self._search_layer(edges, queries, nodes[:, 0], 1)
        return self._search_layer(self._layers[-1], queries, nodes[:, 0], beam)

    def _search_layer(
        self,
        edges: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        nodes = np.full((len(rows), beam), _NO_NEIGHBOR, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_points, np.vecdot(
            queries, self._vectors[entry_points]
        )
        unexpanded = nodes != _NO_NEIGHBOR
        visited = self._unvisited(len(rows), edges)
        visited[rows, entry_points] = True
        while len(rows := rows[unexpanded[rows].any(axis=1)]):
            best = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, best] = False
            neighbours = edges[nodes[rows, best]]
            neighbours[visited[rows[:, None], neighbours]] = _NO_NEIGHBOR
            visited[rows[:, None], neighbours] = True
            scores[rows], nodes[rows], unexpanded[rows] = _select_top_k(
                beam,
                np.hstack(
                    [scores[rows], self._similarities(queries[rows], neighbours)]
                ),
                np.hstack([nodes[rows], neighbours]),
                np.hstack([unexpanded[rows], neighbours != _NO_NEIGHBOR]),
            )
        return nodes, scores

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        """Insert a batch of nodes into the bottom layer with bidirectional edges."""
        edges = self._layers[-1]
        vectors = self._vectors[nodes]
        # Nodes in this batch are not reachable yet, so add each node's predecessors as candidates.
        predecessors = np.where(nodes < nodes[:, None], nodes, _NO_NEIGHBOR)
        similarities = np.where(
            predecessors == _NO_NEIGHBOR, -np.inf, vectors @ vectors.T
        )
        _, predecessors = _select_top_k(self._degree, similarities, predecessors)
        candidates = np.hstack([self._search(vectors, beam)[0], predecessors])
        edges[nodes, : self._degree] = selected = self._diverse(
            nodes, candidates, self._degree
        )

        # Add reverse edges in column-major order so a hub considers the nodes that ranked it highest.
        sources = np.tile(nodes, self._degree)
        targets = selected.T.ravel()
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == _NO_NEIGHBOR) :
        ]
        target_nodes, starts, target_idx = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(order)) - starts[target_idx]
        reverse_edges = np.full(
            (len(target_nodes), slots.max() + 1), _NO_NEIGHBOR, np.int32
        )
        reverse_edges[target_idx, slots] = sources[order]
        candidates = np.hstack([edges[target_nodes], reverse_edges[:, : self._degree]])
        edges[target_nodes] = -np.sort(-candidates, axis=1)[:, : 2 * self._degree]
        overflow_rows = np.flatnonzero(
            (candidates != _NO_NEIGHBOR).sum(axis=1) > 2 * self._degree
        )
        for batch_start in range(0, len(overflow_rows), self._at_once):
            rows = overflow_rows[batch_start : batch_start + self._at_once]
            edges[target_nodes[rows]] = self._diverse(
                target_nodes[rows], candidates[rows], 2 * self._degree
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per node, preferring the nearest not occluded by a closer pick."""
        scores = self._similarities(self._vectors[nodes], candidates)
        scores, candidates = _select_top_k(candidates.shape[1], scores, candidates)
        vectors = self._vectors[candidates]
        occludes = np.triu(vectors @ vectors.mT > scores[:, None, :], 1)
        pruned = candidates == _NO_NEIGHBOR
        for rank in range(candidates.shape[1]):
            pruned |= occludes[:, rank] & ~pruned[:, rank, None]
        return _select_top_k(k, -pruned.astype(np.int8), candidates)[1]

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self._vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NEIGHBOR, -np.inf, dot_products)

    @staticmethod
    def _unvisited(n_queries: int, edges: np.ndarray) -> np.ndarray:
        """Create a query-by-node visited mask whose extra last column marks empty slots as visited."""
        visited = np.zeros((n_queries, len(edges) + 1), bool)
        visited[:, _NO_NEIGHBOR] = True
        return visited


def _select_top_k(
    k: int, scores: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return each row's top ``k`` scores and the corresponding elements of ``aligned_arrays``."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    flat_indices = order + np.arange(len(scores))[:, None] * scores.shape[1]
    return [array.take(flat_indices) for array in (scores, *aligned_arrays)]
