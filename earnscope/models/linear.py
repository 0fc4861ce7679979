"""Linear models: JVM-side scoring, and least-squares fitting from aggregated moments."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnscope.functions.terms import literal, array_lookup, quoted
from earnscope.operators.clean import with_sql_columns
from earnscope.operators.design import Design, DesignInput
from earnscope.operators.features import Standardized
from earnscope.operators.metrics import regression_metrics
from earnscope.operators.moments import Moments, group_moments, leave_one_fold_out
from earnscope.operators.summaries import to_numpy_arrays
from earnscope.workspace import ship_package

# A term is collinear with earlier terms if they leave less than this fraction of its variance
# unexplained. The threshold scales with the linear combination, which amplifies rounding error.
ALIAS_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Formula:
    """A regression formula: an outcome and its predictor terms, always with an intercept."""

    outcome: str
    terms: tuple[str, ...]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a coefficient per term; unlisted terms have a coefficient of zero."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def of(
        cls, intercept: float, terms: Sequence[str], weights: np.ndarray
    ) -> "LinearModel":
        """Build a model from parallel sequences of terms and weights."""
        return cls(float(intercept), dict(zip(terms, weights.tolist(), strict=True)))

    def weights(self, terms: Sequence[str]) -> list[float]:
        """Return the coefficients of ``terms``, in the given order."""
        return [self.coefficients.get(term, 0.0) for term in terms]

    def rmse(self, moments: Moments, outcome: str) -> float:
        """Return the root mean squared error on the rows summarized by ``moments``."""
        formula = Formula(outcome, tuple(self.coefficients))
        weights = np.array([self.weights(formula.terms)])
        return float(
            rmse_from_moments(moments, formula, np.array([self.intercept]), weights)[0]
        )


class FittedModel(NamedTuple):
    """A linear model with the name of the outcome that it predicts."""

    outcome: str
    model: LinearModel


def rmse_from_moments(
    moments: Moments, formula: Formula, intercepts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the RMSE of each model (one per row of ``weights``) without scanning the data."""
    selected = moments.select([*formula.terms, formula.outcome])
    error_weights = np.column_stack([weights, -np.ones(len(weights))])
    variance = ((error_weights @ selected.scatter) * error_weights).sum(
        axis=1
    ) / selected.n
    bias = intercepts + (error_weights * selected.mean).sum(axis=1)
    return np.sqrt(np.maximum(variance, 0) + bias**2)


def linear_prediction_sql(
    design: Design, models: Sequence[LinearModel], index_sql: str = "0"
) -> str:
    """Build SQL for the prediction of the model at the zero-based index ``index_sql``."""
    effects = [
        design_input.effect_sql(
            [model.weights(design_input.terms) for model in models], index_sql
        )
        for design_input in design.inputs
        if any(
            term in model.coefficients
            for model in models
            for term in design_input.terms
        )
    ]
    return " + ".join(
        [array_lookup((model.intercept for model in models), index_sql), *effects]
    )


def predict_linear_batch(
    design: Design, model: LinearModel, values: Sequence[np.ndarray]
) -> np.ndarray:
    """Score a batch of source columns, matching :func:`linear_prediction_sql` bit for bit."""
    predictions = np.full(len(values[0]), model.intercept)
    for design_input, column in zip(design.inputs, values, strict=True):
        predictions += design_input.effect(model.weights(design_input.terms), column)
    return predictions


def predict_per_model(
    df: DataFrame, design: Design, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per input row and model, adding ``model`` and ``prediction`` columns."""
    names_sql = f"CAST({literal(list(models))} AS array<string>)"
    # Encode before exploding, so that encoding runs once per row rather than once per model.
    encoded_cols, encoded_design = design.encoded()
    prediction_sql = f"double({linear_prediction_sql(encoded_design, list(models.values()), '_index')}) AS prediction"
    exploded_df = with_sql_columns(df, encoded_cols).selectExpr(
        "*", f"posexplode({names_sql}) AS (_index, model)"
    )
    return exploded_df.selectExpr("*", prediction_sql).drop("_index", *encoded_cols)


def basis_prediction(
    spark: SparkSession, basis: DesignInput, model: LinearModel
) -> Column:
    """Return the prediction of a linear model on a wide basis, e.g. splines or kernel features."""
    weights, intercept = np.array(model.weights(basis.terms)), model.intercept
    if isinstance(basis, Standardized):
        weights = weights * basis.factor
        unscaled = LinearModel.of(
            intercept - weights @ basis.mean, basis.terms, weights
        )
        return F.expr(linear_prediction_sql(basis.design, [unscaled]))
    ship_package(spark)

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        # Unlike BLAS, einsum sums every row in the same order, so equal rows are scored identically.
        return pa.array(
            intercept
            + np.einsum("ij,j->i", basis.matrix(to_numpy_arrays(columns)), weights)
        )

    return predict(*map(F.expr, basis.sources))


def sweep_columns(
    scatter: np.ndarray, n_predictors: int
) -> tuple[np.ndarray, dict[int, float]]:
    """Regress all columns on the first ``n_predictors``, skipping any collinear with earlier ones.

    Returns the swept matrix (Goodnight, 1979): for retained columns K and remaining columns R,
    ``[K, K]`` is the negated inverse scatter, ``[K, R]`` the coefficients and ``[R, R]`` the
    residual scatter. Also returns the last column's sum of squares explained by each column in K.
    """
    swept = scatter.copy()
    explained_ss: dict[int, float] = {}
    for k in range(n_predictors):
        if _is_collinear(swept, scatter, list(explained_ss), k):
            continue
        pivot, column = swept[k, k], swept[:, k].copy()
        explained_ss[k] = float(column[-1] ** 2 / pivot)
        swept -= np.outer(column, column / pivot)
        swept[k, :] = swept[:, k] = column / pivot
        swept[k, k] = -1 / pivot
    return swept, explained_ss


def _is_collinear(
    swept: np.ndarray, scatter: np.ndarray, pivots: list[int], k: int
) -> bool:
    scale = scatter[k, k] + swept[pivots, k] ** 2 @ np.diag(scatter)[pivots]
    return not swept[k, k] > ALIAS_TOLERANCE * scale


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares fit. Terms collinear with the intercept and earlier terms are dropped."""

    formula: Formula
    model: LinearModel
    n: int
    total_ss: float
    residual_ss: float
    sequential_ss: Mapping[str, float]
    # Variance of each estimate for a residual variance of 1; the intercept's key is None.
    unit_variances: Mapping[str | None, float]

    @property
    def n_terms(self) -> int:
        """The number of retained terms, excluding the intercept."""
        return len(self.model.coefficients)

    @property
    def residual_df(self) -> int:
        return max(self.n - self.n_terms - 1, 0)

    @property
    def sigma(self) -> float | None:
        """The residual standard error, or None if no degrees of freedom remain."""
        return (
            math.sqrt(self.residual_ss / self.residual_df) if self.residual_df else None
        )

    def std_error(self, term: str | None) -> float | None:
        """Return the classical standard error of a retained term; pass None for the intercept."""
        if self.sigma is None or term not in self.unit_variances:
            return None
        return self.sigma * math.sqrt(self.unit_variances[term])


def fit_least_squares(moments: Moments, formula: Formula) -> LeastSquaresFit:
    """Fit ``formula`` by least squares to the rows summarized by ``moments``."""
    selected = moments.select([*formula.terms, formula.outcome])
    swept, explained_ss = sweep_columns(selected.scatter, len(formula.terms))
    pivots = list(explained_ss)
    terms = [formula.terms[k] for k in pivots]
    weights = swept[pivots, -1]
    means = selected.mean[pivots]
    inverse = -swept[np.ix_(pivots, pivots)]
    variances: dict[str | None, float] = dict(zip(terms, np.diag(inverse).tolist()))
    if selected.n:
        variances[None] = float(1 / selected.n + means @ inverse @ means)
    return LeastSquaresFit(
        formula=formula,
        model=LinearModel.of(selected.mean[-1] - means @ weights, terms, weights),
        n=selected.n,
        total_ss=float(selected.scatter[-1, -1]),
        residual_ss=(
            0.0
            if _is_collinear(swept, selected.scatter, pivots, -1)
            else float(swept[-1, -1])
        ),
        sequential_ss=dict(zip(terms, explained_ss.values())),
        unit_variances=variances,
    )


def cross_validated_rmse(
    fold_moments: Mapping[int, Moments], formula: Formula
) -> float | None:
    """Return the mean out-of-fold RMSE, scoring each fold with a fit on the other folds."""
    fold_rmses = [
        fit_least_squares(train_moments, formula).model.rmse(
            fold_moments[fold], formula.outcome
        )
        for fold, train_moments in leave_one_fold_out(fold_moments).items()
    ]
    return sum(fold_rmses) / len(fold_rmses) if fold_rmses else None


def cross_validate(
    df: DataFrame, design: Design, formulas: Mapping[str, Formula], fold_col: str
) -> DataFrame:
    """Compute out-of-fold error metrics per model and fold, plus each model's mean RMSE.

    One scan fits every model on every training split; a second computes the absolute errors.
    ``design`` must contain the formulas' terms and outcomes.
    """
    encoded_cols, design = design.encoded()
    df = with_sql_columns(df, encoded_cols)
    train_moments = leave_one_fold_out(group_moments(df, design, quoted(fold_col)))
    folds = sorted(train_moments)
    models = [
        fit_least_squares(train_moments[fold], formula).model
        for formula in formulas.values()
        for fold in folds
    ]
    sql_by_term = design.term_sql()
    stack_args = ", ".join(
        f"{literal(name)}, {i * len(folds)} + _place, {sql_by_term[formula.outcome]}"
        for i, (name, formula) in enumerate(formulas.items())
    )
    predictions_df = (
        df.selectExpr(
            "*",
            f"int(array_position({literal(folds)}, {quoted(fold_col)})) - 1 AS _place",
        )
        .filter(F.lit(bool(folds)))
        .selectExpr(
            "*", f"stack({len(formulas)}, {stack_args}) AS (model, _fit, _actual)"
        )
        .selectExpr(
            "*",
            f"double({linear_prediction_sql(design, models, '_fit')}) AS prediction",
        )
    )
    metrics_df = regression_metrics(predictions_df, "_actual", ["model", fold_col])
    return metrics_df.withColumn(
        "mean_rmse", F.avg("rmse").over(Window.partitionBy("model"))
    )
