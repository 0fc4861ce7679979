"""Exact search for the split of a numeric feature that most reduces a target column's impurity.

Every distinct value is a candidate; nothing is binned or sampled. Rows are aggregated once per
value, and a split's gain is derived from prefix sums over those aggregates. The prefix sums are
computed in parallel over value ranges, so no task sees all values of a column. Rows are range
partitioned once; every tree level reads the ranges in place and shuffles only their totals.

A categorical target is treated as one indicator per label, whose squared errors sum to the Gini
impurity. Numeric and categorical targets thus share one formula: with L a label's sum below the
split and N its overall sum, it needs only the sums of L * L and L * N over all labels, which change
by one term per aggregated (value, label) cell.
"""

import itertools
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnscope.functions.terms import literal, quoted
from earnscope.operators.clean import numeric_columns, select_columns
from earnscope.operators.joins import broadcast_or_salted_join
from earnscope.operators.summaries import to_numpy_arrays, rows_by_group
from earnscope.runtime import create_local_df
from earnscope.workspace import (
    checkpoint,
    keeps_only_result,
    ship_package,
    temporary_tables,
)

# Gains equal to this many decimals are ties; relative impurity below the tolerance is rounding error.
GAIN_DECIMALS, PURITY_TOLERANCE = 12, 1e-13
# Approximate number of values sorted per task, and number of Arrow batches packed into each range.
VALUES_PER_TASK, BATCHES_PER_RANGE = 500_000, 10

# Identifies a tree by its feature column index, target column index and sample index.
TreeKey = tuple[int, int, int]
# Per tree, its sorted cuts and the zero-based indexes of the nodes between them that may still split.
_OpenNodes = Mapping[TreeKey, tuple[Sequence[float], Sequence[int]]]

_TREE_KEYS = ["feature", "target", "sample"]
_NODE_KEYS = [*_TREE_KEYS, "node"]
_RANGE_KEYS = ["feature", "target", "range"]
_OFFSET_BYTES = 128

_NODE_SCHEMA = "feature bigint, target bigint, sample bigint, node bigint"
_RANGE_SCHEMA = "feature bigint, target bigint, range bigint, cells binary"
_SUM_SCHEMA = (
    "range bigint, lowest double, label bigint, n bigint, amount double, square double"
)
_CUT_SCHEMA = "cut double, n_low bigint, n_high bigint, gain double"


@keeps_only_result
def best_cuts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the best split of each numeric column against every other column as the target.

    Returns rows (feature, target, cut, n_low, n_high, gain). ``n_low`` counts the rows at or below
    ``cut``; ties resolve to the smallest cut. ``gain`` is the fraction of the target's impurity that
    the split removes. The last four fields are null if either column is constant. Inputs must be
    non-null, and numeric values must be finite.
    """
    numeric_cols = numeric_columns(select_columns(df, columns))
    pairs = [
        (i, j, feature, target)
        for (i, feature), (j, target) in itertools.permutations(enumerate(columns), 2)
        if feature in numeric_cols
    ]
    root_splits_df = _find_best_splits(
        _build_value_ranges(df, columns, ["true"]), _init_root_nodes(len(columns), 1)
    )
    return (
        create_local_df(
            df.sparkSession, pairs, "feature int, target int, x string, y string"
        )
        .join(root_splits_df, ["feature", "target"], "left")
        .selectExpr("x AS feature", "y AS target", "cut", "n_low", "n_high", "gain")
    )


def fit_univariate_trees(
    df: DataFrame, columns: Sequence[str], sample_filters: Sequence[str], max_depth: int
) -> dict[TreeKey, list[float]]:
    """Fit a single-feature tree per numeric feature, target and sample; return its sorted cuts.

    Trees grow one level per pass. ``sample_filters`` are SQL predicates that define the samples.
    A node of n rows is split if its best gain exceeds ``2 ln(n) / n``, a threshold that the best of
    many candidate cuts rarely passes by chance.
    """
    cuts: dict[TreeKey, list[float]] = defaultdict(list)
    with temporary_tables():
        ranges_df, open_nodes = _build_value_ranges(
            df, columns, sample_filters
        ), _init_root_nodes(len(columns), len(sample_filters))
        for _ in range(max_depth):
            with temporary_tables():
                splits_df = _find_best_splits(ranges_df, open_nodes).withColumn(
                    "n", F.expr("n_low + n_high")
                )
                accepted_splits = (
                    splits_df.filter("gain > 2 * ln(n) / n")
                    .select(*_TREE_KEYS, "cut")
                    .collect()
                )
            if not accepted_splits:
                break
            new_cuts_by_tree = defaultdict(list)
            for *tree, cut in accepted_splits:
                new_cuts_by_tree[tuple(tree)].append(cut)
            open_nodes = {}
            for tree, new_cuts in new_cuts_by_tree.items():
                cuts[tree] = sorted(cuts[tree] + new_cuts)
                children = [
                    cuts[tree].index(cut) + side for cut in new_cuts for side in (0, 1)
                ]
                open_nodes[tree] = cuts[tree], children
    return dict(cuts)


class _Cells(NamedTuple):
    """Target aggregates per (``value``, label) pair, sorted in that order.

    ``n`` is the row count, ``amount`` the sum and ``square`` the sum of squares. ``code`` indexes
    the label hashes in ``labels``. As stored, the aggregate arrays have one row per sample.
    """

    labels: np.ndarray
    value: np.ndarray
    code: np.ndarray
    n: np.ndarray
    amount: np.ndarray
    square: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, target: np.ndarray, counts: np.ndarray) -> "_Cells":
        """Aggregate sorted values with their numeric or hashed targets and per-sample counts."""
        is_numeric = target.dtype.kind == "f"
        labels, codes = np.unique_inverse(
            np.zeros(len(target), int) if is_numeric else target
        )
        is_new_value = np.append(True, values[1:] != values[:-1])
        cell_keys, cell_indices = np.unique_inverse(
            (np.cumsum(is_new_value) - 1) * len(labels) + codes
        )
        value_indices, codes = np.divmod(cell_keys, len(labels))

        def sum_by_cell(weights: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(cell_indices, sample_weights)
                    for sample_weights in weights
                ]
            )

        n = _downcast_counts(sum_by_cell(counts))
        sums = (
            (sum_by_cell(counts * target), sum_by_cell(counts * target**2))
            if is_numeric
            else (n, n)
        )
        return cls(
            labels,
            values[is_new_value][value_indices],
            _downcast_counts(codes),
            n,
            *sums,
        )

    def in_nodes(
        self, feature: int, target: int, open_nodes: _OpenNodes
    ) -> Iterator[tuple[dict[str, int], "_Cells"]]:
        """Yield the key and cells of each open node of this pair's trees with rows in this range."""
        for tree in (tree for tree in open_nodes if tree[:2] == (feature, target)):
            (cuts, nodes), sample = open_nodes[tree], tree[2]
            bounds = [0, *np.searchsorted(self.value, cuts, "right"), len(self.value)]
            for node in nodes:
                start, end = bounds[node : node + 2]
                indices = start + np.flatnonzero(self.n[sample, start:end])
                sums = (
                    x[sample, indices].astype(float)
                    for x in (self.n, self.amount, self.square)
                )
                if len(indices):
                    cells = _Cells(
                        self.labels, self.value[indices], self.code[indices], *sums
                    )
                    yield dict(zip(_NODE_KEYS, (*tree, node))), cells

    def totals(self) -> Iterator[dict[str, float]]:
        """Yield the totals of each label that occurs in a node's cells."""
        sums = (
            np.bincount(self.code, x).tolist()
            for x in (self.n, self.amount, self.square)
        )
        for label, n, amount, square in zip(self.labels.tolist(), *sums):
            if n:
                yield {"label": label, "n": int(n), "amount": amount, "square": square}

    def best_cut(self, offsets: Mapping[str, np.ndarray]) -> dict[str, float] | None:
        """Return the best cut among a node's cells, given their rows of :func:`_range_offsets`."""
        # A value whose rows continue into the next range is a candidate only in that range.
        candidates = np.flatnonzero(
            self.value < np.append(self.value[1:], offsets["following"][0])
        )
        if not len(candidates):
            return None
        preceding_sums, node_totals = np.zeros((2, len(self.labels)))
        codes = np.searchsorted(self.labels, offsets["label"])
        preceding_sums[codes], node_totals[codes] = offsets["before"], offsets["whole"]
        range_totals = np.bincount(self.code, self.amount, len(self.labels))
        label_order, running_sums = np.argsort(self.code, kind="stable"), np.empty(
            len(self.code)
        )
        running_sums[label_order] = np.cumsum(self.amount[label_order])
        running_sums += (preceding_sums - (np.cumsum(range_totals) - range_totals))[
            self.code
        ]
        n_low, ll_low, ln_low = (
            offsets[f"{name}_before"][0] + np.cumsum(increment)[candidates]
            for name, increment in _split_stat_increments(
                self.n, self.amount, running_sums, node_totals[self.code]
            ).items()
        )
        n_all, nn, impurity = (offsets[name][0] for name in ("n_all", "nn", "impurity"))
        impurity_decrease = (
            ll_low / n_low + (nn - 2 * ln_low + ll_low) / (n_all - n_low) - nn / n_all
        )
        gains = np.clip(impurity_decrease / impurity, 0, 1)
        best_index = gains.round(GAIN_DECIMALS).argmax()
        cut = self.value[candidates[best_index]]
        n = int(n_low[best_index])
        return {
            "cut": cut,
            "n_low": n,
            "n_high": int(n_all) - n,
            "gain": gains[best_index],
        }


def _init_root_nodes(n_columns: int, n_samples: int) -> _OpenNodes:
    trees = itertools.product(range(n_columns), range(n_columns), range(n_samples))
    return dict.fromkeys(trees, ([], [0]))


def _build_value_ranges(
    df: DataFrame, columns: Sequence[str], sample_filters: Sequence[str]
) -> DataFrame:
    """Build pickled ``cells`` per feature, target and ``range``; range IDs increase with value."""
    numeric_cols = numeric_columns(select_columns(df, columns))
    means = (f"avg(double({quoted(name)}))" for name in numeric_cols)
    is_varying = (f"min({quoted(name)}) < max({quoted(name)})" for name in columns)
    stat_exprs = (f"array({', '.join(sql)})" for sql in (means, is_varying))
    n_rows, means, is_varying = df.selectExpr("count(*)", *stat_exprs).first()
    targets = [i for i in range(len(columns)) if is_varying[i]]
    feature_means = {
        i: means[numeric_cols.index(columns[i])]
        for i in targets
        if columns[i] in numeric_cols
    }
    if not feature_means:
        return create_local_df(df.sparkSession, [], _RANGE_SCHEMA)

    def pack_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_range_id = TaskContext.get().partitionId() << 32
        for range_id, range_batches in enumerate(
            itertools.batched(batches, BATCHES_PER_RANGE), first_range_id
        ):
            features, values, counts, *targets_and_masks = to_numpy_arrays(
                pa.Table.from_batches(range_batches).columns
            )
            counts = counts * np.array(targets_and_masks[len(targets) :])
            for feature, indices in rows_by_group(features):
                for target, column in zip(targets, targets_and_masks):
                    if target != feature:
                        centred = column[indices] - feature_means.get(target, 0)
                        cells = pickle.dumps(
                            _Cells.of(values[indices], centred, counts[:, indices])
                        )
                        row = [[feature], [target], [range_id], [cells]]
                        yield pa.record_batch(row, [*_RANGE_KEYS, "cells"])

    target_exprs = (
        f"{'double' if i in feature_means else 'xxhash64'}({quoted(columns[i])}) AS answer_{i}"
        for i in targets
    )
    mask_exprs = (
        f"({sql}) IS TRUE AS seen_{i}" for i, sql in enumerate(sample_filters)
    )
    projected_df = df.selectExpr(*target_exprs, *mask_exprs)
    stack_sql = f"stack({len(feature_means)}, {', '.join(f'{i}, answer_{i}' for i in feature_means)})"
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(n_rows * len(feature_means) / VALUES_PER_TASK)
    )
    # Duplicate rows within a partition collapse into a count, and the salt spreads a skewed value's
    # other rows over many tasks. Counting holds a task's distinct rows in memory, so its partition
    # count also scales with the row count.
    salted_df = projected_df.withColumn(
        "lot", F.xxhash64(*projected_df.columns, F.spark_partition_id())
    )
    ship_package(df.sparkSession)
    # Range boundaries are sampled, so checkpoint to give every reader the same ones.
    return checkpoint(
        salted_df.repartition(n_partitions, "lot")
        .groupBy(*salted_df.columns)
        .count()
        .selectExpr("*", f"{stack_sql} AS (feature, value)")
        .repartitionByRange(n_partitions, "feature", "value", "lot")
        .select("feature", "value", "count", *projected_df.columns)
        .sortWithinPartitions("value")
        .mapInArrow(pack_ranges, _RANGE_SCHEMA)
    )


def _find_best_splits(ranges_df: DataFrame, open_nodes: _OpenNodes) -> DataFrame:
    """Return the best ``cut``, ``n_low``, ``n_high`` and ``gain`` of each splittable open node."""

    def aggregate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, range_id in zip(
                _iter_nodes_by_range(batch, open_nodes), batch["range"].to_pylist()
            ):
                sums = [
                    {
                        **node,
                        "range": range_id,
                        "lowest": cells.value[0],
                        **label_totals,
                    }
                    for node, cells in nodes
                    for label_totals in cells.totals()
                ]
                if sums:
                    yield pa.RecordBatch.from_pylist(sums)

    def find_local_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = []
            for nodes, offset_list in zip(
                _iter_nodes_by_range(batch, open_nodes), batch["offsets"]
            ):
                offsets = dict(
                    zip(
                        offset_list.values.type.names,
                        to_numpy_arrays(offset_list.values.flatten()),
                    )
                )
                for node, cells in nodes:
                    node_mask = (offsets["sample"] == node["sample"]) & (
                        offsets["node"] == node["node"]
                    )
                    if node_mask.any() and (
                        cut := cells.best_cut(
                            {name: offsets[name][node_mask] for name in offsets}
                        )
                    ):
                        splits.append(node | cut)
            if splits:
                yield pa.RecordBatch.from_pylist(splits)

    ship_package(ranges_df.sparkSession)
    offsets_df = _range_offsets(
        ranges_df.mapInArrow(aggregate_ranges, f"{_NODE_SCHEMA}, {_SUM_SCHEMA}")
    )
    offsets_df = checkpoint(offsets_df.filter("impurity IS NOT NULL"))
    offset_struct = F.struct(*offsets_df.drop(*_RANGE_KEYS).columns)
    range_offsets_df = offsets_df.groupBy(*_RANGE_KEYS).agg(
        F.collect_list(offset_struct).alias("offsets")
    )
    joined_df = broadcast_or_salted_join(
        ranges_df,
        range_offsets_df,
        _RANGE_KEYS,
        "range",
        offsets_df.count() * _OFFSET_BYTES,
    )
    candidates_df = joined_df.dropna(subset="offsets").mapInArrow(
        find_local_splits, f"{_NODE_SCHEMA}, {_CUT_SCHEMA}"
    )
    sort_key = f"struct(-round(gain, {GAIN_DECIMALS}), cut, n_low, n_high, gain)"
    best_df = candidates_df.groupBy(*_NODE_KEYS).agg(F.expr(f"min({sort_key}) AS best"))
    return best_df.select(
        *_NODE_KEYS, "best.cut", "best.n_low", "best.n_high", "best.gain"
    )


def _iter_nodes_by_range(
    batch: pa.RecordBatch, open_nodes: _OpenNodes
) -> Iterator[Iterator]:
    for feature, target, cells in zip(
        batch["feature"], batch["target"], batch["cells"]
    ):
        yield pickle.loads(cells.as_buffer()).in_nodes(
            feature.as_py(), target.as_py(), open_nodes
        )


def _range_offsets(sums_df: DataFrame) -> DataFrame:
    """Compute prefix sums over earlier ranges, and the node's totals, per node, range and label.

    ``following`` is the node's lowest value in the later ranges.
    """
    label_window = Window.partitionBy(*_NODE_KEYS, "label")
    node_window = Window.partitionBy(*_NODE_KEYS)
    amount_windows = {"up_to": label_window.orderBy("range"), "whole": label_window}
    label_sums_df = checkpoint(
        sums_df.withColumns(
            {
                name: F.sum("amount").over(window)
                for name, window in amount_windows.items()
            }
        )
    )
    increments = _split_stat_increments(*map(F.col, ("n", "amount", "up_to", "whole")))
    totals = (F.sum(increment).alias(name) for name, increment in increments.items())
    n_all, nn, sum_squares = (
        F.sum(name).over(node_window) for name in ("n", "ln", "square")
    )
    impurity = sum_squares - nn / n_all
    range_stats_df = (
        label_sums_df.groupBy(*_NODE_KEYS, "range")
        .agg(*totals, F.sum("square").alias("square"), F.min("lowest").alias("lowest"))
        .select(
            *_NODE_KEYS,
            "range",
            *(
                (F.sum(name).over(node_window.orderBy("range")) - F.col(name)).alias(
                    f"{name}_before"
                )
                for name in increments
            ),
            F.lead("lowest").over(node_window.orderBy("range")).alias("following"),
            n_all.alias("n_all"),
            nn.alias("nn"),
            F.when(impurity > PURITY_TOLERANCE * sum_squares, impurity).alias(
                "impurity"
            ),
        )
    )
    label_offsets_df = label_sums_df.selectExpr(
        *_NODE_KEYS, "range", "label", "up_to - amount AS before", "whole"
    )
    return label_offsets_df.join(range_stats_df, [*_NODE_KEYS, "range"])


def _split_stat_increments[T: (Column, np.ndarray)](
    n: T, amount: T, running_sum: T, label_total: T
) -> dict[str, T]:
    """Return a cell's increments to the row count, L * L and L * N as L rises to ``running_sum``."""
    return {
        "n": n,
        "ll": amount * (2 * running_sum - amount),
        "ln": amount * label_total,
    }


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))
