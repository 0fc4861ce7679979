"""Connected components of an edge table.

Two steps alternate, following Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Edges are partitioned by their larger endpoint and each task contracts its partition to
stars; then pointer jumping moves every node to its grandparent. The root of a huge component is
never used as a grouping key, which avoids skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnscope.llm.skew import salted_join
from earnscope.workspace import release, scratch_table, ship_package

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


class DisjointSetForest:
    """Union-find over batches of edges, compacted to one edge from each node to its root."""

    def __init__(self) -> None:
        self._pieces = [np.empty((2, 0), np.int64)]
        self._pending = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between ``left[i]`` and ``right[i]`` for every index ``i``."""
        self._pieces.append(np.stack([left, right]))
        self._pending += len(left)
        if self._pending > EDGES_PER_TASK:
            self._pieces, self._pending = [self.stars()], 0

    def stars(self) -> np.ndarray:
        """Return a two-row array of non-root nodes and their roots (smallest reachable nodes)."""
        edges = np.concatenate(self._pieces, axis=1)
        nodes, indices = np.unique(edges, return_inverse=True)
        left, right = indices.reshape(edges.shape)
        root = np.arange(len(nodes))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
        return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]

    def as_batch(self) -> pa.RecordBatch:
        """Return the star edges as a record batch with ``node`` and ``parent`` columns."""
        return pa.record_batch(list(self.stars()), names=["node", "parent"])


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest reachable node.

    ``links`` has two non-null integer columns. Edge direction, duplicate edges and self-loops do
    not affect the result.
    """
    ship_package(links.sparkSession)
    forest = scratch_table(
        links.toDF("node", "parent").mapInArrow(_contract_batches_to_stars, EDGE_SCHEMA)
    )
    while True:
        n_tasks = max(1, math.ceil(forest.count() / edges_per_task))
        partitioned = forest.withColumn(
            "task", F.pmod(F.xxhash64("node"), F.lit(n_tasks))
        )
        merged = scratch_table(
            partitioned.groupBy("task").applyInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
        release(forest)
        if n_tasks == 1:
            return merged.toDF("node", "component_id")

        parents = merged.groupBy("node").agg(F.min("parent"), F.max("parent"))
        parents = parents.toDF("parent", "grandparent", "rival")
        with_grandparents = scratch_table(
            salted_join(merged, parents.drop("rival"), ["parent"], ["node"])
        )
        is_flat = with_grandparents.filter(F.col("grandparent").isNotNull()).isEmpty()
        if is_flat and parents.filter(F.col("grandparent") != F.col("rival")).isEmpty():
            release(with_grandparents)
            return merged.distinct().toDF("node", "component_id")
        compressed = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        forest = scratch_table(
            compressed.mapInArrow(_contract_batches_to_stars, EDGE_SCHEMA)
        )
        release(merged, with_grandparents)


def _contract_to_stars(links: pa.Table) -> pa.Table:
    forest = DisjointSetForest()
    forest.add(links["node"].to_numpy(), links["parent"].to_numpy())
    return pa.Table.from_batches([forest.as_batch()])


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each batch to one edge per node, shrinking high-degree nodes before the shuffle."""
    for batch in batches:
        yield from _contract_to_stars(pa.Table.from_batches([batch])).to_batches()
