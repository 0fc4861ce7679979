"""Finds all pairs of 64-bit fingerprints within a Hamming distance, using a hierarchical index.

Fingerprints are sorted by Gray code rank, so adjacent ones differ in few bits. Each node covers a
contiguous range of fingerprints and stores their common bits as a mask and a pattern. The search
descends through pairs of nodes, accumulating the distance over bits that become fixed in both, and
prunes a pair and its subtrees once it exceeds the maximum distance. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

The upper levels are DataFrames traversed with joins. Below them are fixed-size blocks of
fingerprints, whose subtrees are built and traversed within a task. Blocks are the same size
regardless of data skew, and the number of blocks each is compared with grows only
polylogarithmically in the block count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.llm.components import EDGE_SCHEMA, DisjointSetForest
from earnscope.llm.prefix_sums import with_prefix_sums
from earnscope.workspace import checkpoint, scratch_table, ship_package

BLOCK_SIZE = 16_384
# Children per node above the block level and within a block, respectively.
UPPER_FAN_OUT = 16
FAN_OUT = 4
PAIR_BATCH_SIZE = 4_096


def gray_rank(fingerprint: Column) -> Column:
    """Return a sort key that orders fingerprints by their position in the reflected Gray code."""
    rank = fingerprint
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(F.lit(-(2**63)))


def link_similar_fingerprints(
    entries: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``entries`` is a materialized table of distinct ``fingerprint`` values, each with an ``id``.
    Each block pair emits a spanning forest, so dense clusters are never written out pair by pair.
    """
    ranked = entries.withColumn("rank", gray_rank(F.col("fingerprint")))
    members = F.sort_array(F.collect_list(F.struct("rank", "fingerprint", "id")))
    # Blocks are wide rows: a checkpoint streams them one at a time, while Parquet batches thousands.
    blocks = checkpoint(
        with_prefix_sums(ranked, ["rank"], {"position": F.lit(1)})
        .groupBy(F.expr(f"position div {block_size}").alias("node"))
        .agg(
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
            members.alias("members"),
        )
    )
    block_patterns = scratch_table(blocks.drop("members"))
    block_members = blocks.select("node", "members.fingerprint", "members.id")
    pairs = (
        _find_candidate_block_pairs(block_patterns, max_distance)
        .join(block_members.toDF("left", "left_bits", "left_ids"), "left")
        .join(block_members.toDF("right", "right_bits", "right_ids"), "right")
        .select("left_bits", "right_bits", "left_ids", "right_ids")
    )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                left, right, left_ids, right_ids = (
                    cell.values.to_numpy() for cell in row
                )
                forest = DisjointSetForest()
                for a, b in find_pairs_within_distance(
                    left.view(np.uint64), right.view(np.uint64), max_distance
                ):
                    forest.add(left_ids[a], right_ids[b])
                yield forest.as_batch()

    ship_package(entries.sparkSession)
    return pairs.mapInArrow(search_block_pairs, EDGE_SCHEMA)


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the block pairs, with ``left`` <= ``right``, that the upper levels cannot prune."""
    parent = F.expr(f"node div {UPPER_FAN_OUT}")
    levels, n_nodes = [blocks], blocks.count()
    while n_nodes > UPPER_FAN_OUT:
        parent_level = (
            levels[-1].groupBy(parent).agg(F.bit_and("in_all"), F.bit_or("in_any"))
        )
        levels.append(parent_level.toDF("node", "in_all", "in_any"))
        n_nodes = math.ceil(n_nodes / UPPER_FAN_OUT)

    columns = ["left", "right", "counted", "distance"]
    pairs = blocks.sparkSession.range(1).select(
        *(F.col("id").alias(name) for name in columns)
    )
    fixed_mask = F.expr("left_mask & right_mask")
    distance = F.expr(
        "distance + bit_count((left_bits ^ right_bits) & fixed & ~counted)"
    )
    for level in reversed(levels):
        nodes = level.select(parent, "node", F.expr("~(in_all ^ in_any)"), "in_all")
        pairs = (
            pairs.join(
                nodes.toDF("left", "left_child", "left_mask", "left_bits"), "left"
            )
            .join(
                nodes.toDF("right", "right_child", "right_mask", "right_bits"), "right"
            )
            .withColumn("fixed", fixed_mask)
            .select("left_child", "right_child", "fixed", distance)
            .toDF(*columns)
            .filter(
                (F.col("left") <= F.col("right")) & (F.col("distance") <= max_distance)
            )
        )
    return pairs.select("left", "right")


def find_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance`` from two blocks in Gray code order."""
    height = 1
    while FAN_OUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_subtree(left, height)
    right_levels = _build_subtree(right, height)

    root = np.zeros(1, np.intp)
    stack = [(height - 1, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        level, a, b, counted_mask, distance = stack.pop()
        a_exists, a_mask, a_bits = (
            array[a][:, :, None] for array in left_levels[level]
        )
        b_exists, b_mask, b_bits = (
            array[b][:, None, :] for array in right_levels[level]
        )
        fixed_mask = a_mask & b_mask
        added_distance = np.bitwise_count(
            (a_bits ^ b_bits) & fixed_mask & ~counted_mask[:, None, None]
        )
        distance = distance[:, None, None] + added_distance
        in_range = (distance <= max_distance) & a_exists & b_exists
        pair, a_child, b_child = np.nonzero(in_range)
        a, b = a[pair] * FAN_OUT + a_child, b[pair] * FAN_OUT + b_child
        if level == 0:
            yield a, b
            continue
        state = a, b, fixed_mask[in_range], distance[in_range]
        for start in range(0, len(a), PAIR_BATCH_SIZE):
            stack.append(
                (
                    level - 1,
                    *(array[start : start + PAIR_BATCH_SIZE] for array in state),
                )
            )


def _build_subtree(
    fingerprints: np.ndarray, height: int
) -> list[tuple[np.ndarray, ...]]:
    """Build levels bottom-up, each with its children's existence flags, masks and patterns."""
    levels = []
    and_bits = fingerprints
    or_bits = fingerprints
    for _ in range(height):
        indices = np.arange(math.ceil(len(and_bits) / FAN_OUT) * FAN_OUT).reshape(
            -1, FAN_OUT
        )
        exists = indices < len(and_bits)
        and_bits = and_bits.take(indices, mode="clip")
        or_bits = or_bits.take(indices, mode="clip")
        levels.append((exists, ~(and_bits ^ or_bits), and_bits))
        and_bits = np.bitwise_and.reduce(and_bits, 1)
        or_bits = np.bitwise_or.reduce(or_bits, 1)
    return levels
