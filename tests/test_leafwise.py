"""Test leaf limits, per-tree feature sampling and leaf regularisation against NumPy references."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from earnscope.models.tree_inputs import TreeInputs
from earnscope.operators.design import Design
from earnscope.study.codebook import CATEGORICAL_COLUMNS
from tests.support import model_terms, rmse

COMMON_SETTINGS = {
    "max_depth": 4,
    "max_leaves": 7,
    "min_rows_per_leaf": 15,
    "bins": 32,
    "input_share": 1,
    "tree_input_share": 1,
}


@pytest.fixture(scope="module")
def people():
    rng = np.random.default_rng(0)
    a, b, label = (rng.integers(cardinality, size=600) for cardinality in (12, 2, 4))
    y = 1.5**a / 5 + 3 * b * (label % 2) + rng.normal(size=600)
    return pd.DataFrame(
        {"id": range(600), "a": a, "b": b, "label": label.astype(str), "y": y}
    )


def iter_node_rows(tree, pdf):
    """Yield each tree node with a boolean mask of the rows that reach it."""
    masks = {1: np.ones(len(pdf), bool)}
    for node in tree.sort_values("node").itertuples():
        yield node, masks[node.node]
        if pd.notna(node.feature):
            column = pdf[node.feature]
            is_categorical = pd.isna(node.threshold)
            goes_left = (
                column.isin(node.left_labels)
                if is_categorical
                else column <= node.threshold
            )
            masks[2 * node.node] = masks[node.node] & goes_left.to_numpy()
            masks[2 * node.node + 1] = masks[node.node] & ~goes_left.to_numpy()


def best_first_leaves(pdf, target, settings):
    """Grow a tree best-first by exhaustive split search and return each leaf's row mask."""
    split_masks = [pdf[name] <= value for name in "ab" for value in set(pdf[name])]
    split_masks += [
        (subset >> pdf.label.astype(int).to_numpy()) % 2 == 1 for subset in range(1, 8)
    ]

    def sse(mask):
        return ((target[mask] - target[mask].mean()) ** 2).sum()

    leaves = [(0, np.ones(len(pdf), bool))]
    while len(leaves) < settings.max_leaves:
        candidates = [
            (sse(leaf) - sse(leaf & mask) - sse(leaf & ~mask), i, j)
            for i, (depth, leaf) in enumerate(leaves)
            for j, mask in enumerate(split_masks)
            if depth < settings.max_depth
            and min(sum(leaf & mask), sum(leaf & ~mask)) >= settings.min_rows_per_leaf
        ]
        if not candidates:
            break
        _, i, j = max(candidates)
        depth, leaf = leaves.pop(i)
        leaves += [
            (depth + 1, np.array(leaf & mask))
            for mask in (split_masks[j], ~split_masks[j])
        ]
    return [leaf for _, leaf in leaves]


def penalised(residuals, learning_rate, l1, l2):
    total = residuals.sum()
    return (
        learning_rate * np.sign(total) * max(abs(total) - l1, 0) / (len(residuals) + l2)
    )


def tree_inputs(pdf):
    return model_terms(pdf).join(pdf[list(CATEGORICAL_COLUMNS)])


def test_categorical_cardinality_does_not_affect_numeric_bins(spark):
    def compute_bins(n_labels):
        df = spark.range(900).selectExpr(
            "exp(id / 100) AS x", f"id % {n_labels} AS label"
        )
        inputs = TreeInputs(Design.of("x"), {"label": "label"}).binned(4).learn(df)
        return [
            row.features[0] for row in inputs.with_features(df).orderBy("x").collect()
        ]

    assert compute_bins(2) == compute_bins(300) == [1 + i // 225 for i in range(900)]
