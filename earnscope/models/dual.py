"""Dual solver for squared-loss support vector regression, with a duality gap certificate.

The dual maximizes ``sum(d * y) - epsilon * sum(|d|) - sum(d^2) / (4 * cost) - |w|^2 / 2``, where
``w = sum(d * x)`` and the per-row dual weights d sum to 0. Single-coordinate updates need a number
of passes proportional to the cost times the row count, because all rows are coupled through the
same few features. This solver instead treats the active set (the rows outside the epsilon tube) as
one coordinate block and solves it exactly from its moments, regardless of its size. The active set
is then recomputed until it stabilizes (Keerthi and DeCoste, 2005). The dual weights are stored in a
DataFrame column and are never collected to the driver.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.models.descent import ConvergenceError
from earnscope.models.linear import LinearModel, basis_prediction
from earnscope.operators.design import Design, DesignInput
from earnscope.operators.moments import Moments, table_moments
from earnscope.workspace import scratch_table

MAX_SCANS = 200
# Tolerances, relative to the objective, for a block's predicted decrease and the duality gap.
BLOCK_TOLERANCE, GAP_TOLERANCE = 1e-9, 1e-3


class DualityCertificate(NamedTuple):
    """The fitted model's objective (``primal``) and a lower bound on the optimum (``dual``)."""

    primal: float
    dual: float

    @property
    def relative_gap(self) -> float:
        return (self.primal - self.dual) / self.primal if self.primal else 0.0


class DualFit(NamedTuple):
    """The rows with ``dual_weight`` and ``fitted`` columns, the model and its certificate."""

    rows: DataFrame
    model: LinearModel
    certificate: DualityCertificate


@dataclass(frozen=True)
class DualRegression:
    """Regression on the SQL expression ``target`` with squared epsilon-insensitive loss."""

    basis: DesignInput
    target: str
    cost: float
    epsilon: float

    def fit(self, df: DataFrame, start: LinearModel = LinearModel(0.0, {})) -> DualFit:
        """Solve for each row's dual weight. A warm ``start`` saves scans; cache ``df`` first."""
        active_set_model, solution = self._settled_block(df, start)
        dual_weight = (
            2
            * self.cost
            * (self._edge(df, active_set_model) - self._fitted(df, solution))
        )
        fit = self._certified(
            scratch_table(
                df.withColumn("dual_weight", F.coalesce(dual_weight, F.lit(0.0)))
            ),
            solution.intercept,
        )
        if not fit.certificate.relative_gap <= GAP_TOLERANCE:
            raise ConvergenceError(
                f"The dual weights leave too wide a gap: {fit.certificate}."
            )
        return fit

    def _settled_block(
        self, df: DataFrame, start: LinearModel
    ) -> tuple[LinearModel, LinearModel]:
        """Return the model that defines the final active set, and the solution on that set."""
        point = trial = np.append(start.weights(self.basis.terms), start.intercept)
        best_value = np.inf
        for _ in range(MAX_SCANS):
            boundary_df = df.withColumn("_edge", self._edge(df, self._model(trial)))
            moments = table_moments(
                boundary_df.dropna(subset="_edge"), Design.of(self.basis, "_edge")
            )
            value = self._objective(moments, trial)
            solution = self._solve(moments, trial)
            if value - self._objective(moments, solution) <= BLOCK_TOLERANCE * value:
                return self._model(trial), self._model(solution)
            # Halve the step if the objective does not improve, or the active set could cycle.
            if value < best_value:
                point, best_value, trial = trial, value, solution
            else:
                trial = (point + trial) / 2
        raise ConvergenceError(
            f"The support vectors were still changing after {MAX_SCANS} scans."
        )

    def _solve(self, moments: Moments, point: np.ndarray) -> np.ndarray:
        if not moments.n:
            return np.append(np.zeros(len(point) - 1), point[-1])
        ridge = np.eye(len(point) - 1) / (2 * self.cost)
        weights = np.linalg.solve(
            moments.scatter[:-1, :-1] + ridge, moments.scatter[:-1, -1]
        )
        return np.append(weights, moments.mean[-1] - weights @ moments.mean[:-1])

    def _objective(self, moments: Moments, point: np.ndarray) -> float:
        loss = moments.n and moments.n * self._model(point).rmse(moments, "_edge") ** 2
        return point[:-1] @ point[:-1] / 2 + self.cost * loss

    def _certified(self, rows: DataFrame, intercept: float) -> DualFit:
        """Recompute the model and the primal and dual objectives from the stored dual weights."""
        moments = table_moments(
            rows.filter("dual_weight != 0"), Design.of(self.basis, "dual_weight")
        )
        weights = (
            moments.scatter[:-1, -1] + moments.n * moments.mean[:-1] * moments.mean[-1]
        )
        model = LinearModel.of(intercept, self.basis.terms, weights)
        rows = rows.withColumn("fitted", self._fitted(rows, model))
        d, y = F.col("dual_weight"), F.expr(self.target)
        slack = F.greatest(F.abs(y - F.col("fitted")) - self.epsilon, F.lit(0.0))
        dual_term = d * y - self.epsilon * F.abs(d) - d * d / (4 * self.cost)
        loss, dual_sum = (
            total or 0.0
            for total in rows.agg(F.sum(slack**2), F.sum(dual_term)).first()
        )
        l2_penalty = float(weights @ weights) / 2
        return DualFit(
            rows,
            model,
            DualityCertificate(l2_penalty + self.cost * loss, dual_sum - l2_penalty),
        )

    def _edge(self, df: DataFrame, model: LinearModel) -> Column:
        """Return the prediction that puts a row on the epsilon tube's boundary; null if inside."""
        residual = F.expr(self.target) - self._fitted(df, model)
        boundary = F.expr(self.target) - self.epsilon * F.signum(residual)
        return F.when(F.abs(residual) > self.epsilon, boundary)

    def _fitted(self, df: DataFrame, model: LinearModel) -> Column:
        return basis_prediction(df.sparkSession, self.basis, model)

    def _model(self, point: np.ndarray) -> LinearModel:
        return LinearModel.of(point[-1], self.basis.terms, point[:-1])
