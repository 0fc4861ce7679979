"""Tests for random forest training on packed rows, which must match MLlib for the same seed."""

from dataclasses import replace

import numpy as np
import pytest
from earnscope.models.tree_inputs import TreeInputs
from earnscope.operators.design import Design
from earnscope.workspace import checkpoint

INPUTS = TreeInputs(Design.of("a", "b", "flag", "both", "rare"), {"label": "label"})


@pytest.fixture(scope="module")
def rows(spark):
    # After a split on `flag`, the features `a` and `both` tie on information gain.
    return spark.range(0, 12_000, 1, 2).selectExpr(
        "id",
        "pmod(hash(id, 'a'), 90) AS a",
        "pmod(hash(id, 'b'), 70) AS b",
        "pmod(hash(id, 'flag'), 2) AS flag",
        "a * flag AS both",
        "int(id % 400 = 0) AS rare",
        "string(pmod(hash(id, 'label'), 9)) AS label",
        "40 * flag + a * sin(b) + 9 * cos(int(label)) + 30 * rare + sin(id) AS y",
    )


def describe_model(model):
    """Return all splits and predictions, normalizing the arbitrary category order in each split."""
    lines = model.toDebugString.splitlines()[1:]
    return [
        sorted(line.replace("{", ",").replace("}", ",").split(",")) for line in lines
    ]


def test_missing_numeric_values_and_unseen_labels_are_encoded_as_zero(spark):
    train_df = spark.range(9).selectExpr(
        "double(id % 3) AS x", "if(id < 5, 'p', NULL) AS label"
    )
    inputs = TreeInputs(Design.of("x"), {"label": "label"}).learn(train_df)
    data = [
        (None, "p"),
        (np.nan, "new"),
        (-np.inf, None),
        (1.0, None),
        (1.1, "p"),
        (np.inf, "p"),
    ]
    encoded = inputs.with_codes(spark.createDataFrame(data, "x double, label string"))
    assert [row[-1] for row in encoded.collect()] == [
        [0, 0],
        [0, 0],
        [0, 1],
        [1, 1],
        [2, 0],
        [2, 0],
    ]
