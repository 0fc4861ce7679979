"""Tests that a solver raises at its iteration limit instead of returning an unconverged fit."""

import numpy as np
import pytest
from earnscope.models import dual
from earnscope.models.descent import ConvergenceError
from earnscope.operators.design import Design


@pytest.fixture
def rows(spark):
    columns = ["sin(id) AS x", "x + cos(7 * id) AS y", "if(y > 0, 'a', 'b') AS kind"]
    return spark.range(0, 200, 1, 1).selectExpr("id", *columns, "id % 2 AS fold")


def test_dual_solver_raises_at_iteration_limit(rows, monkeypatch):
    monkeypatch.setattr(dual, "MAX_SCANS", 1)
    with pytest.raises(ConvergenceError):
        dual.DualRegression(Design.of("x"), "y", cost=1.0, epsilon=0.5).fit(rows)
