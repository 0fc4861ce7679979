"""Methods that impute one column from the rows where it is observed.

An imputer is configured with an :class:`ImputationTask` and draws values for all imputations at
once. Recipients have a 1-based ``imp`` column and gain ``drawn``, a number or a level code, along
with diagnostic columns. In chained imputation, some donors have imputed predictors that differ by
``imp``; they are passed as ``imp_donors``. The donors shared by all imputations never change, so
their moments are computed only once.
"""

import functools
import itertools
import math
import operator
import zlib
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.functions.randomness import (
    bootstrap_count,
    normal,
    random_index,
    random_int64,
    uniform,
)
from earnscope.functions.terms import array_lookup, quoted
from earnscope.imputation.donor_index import DonorIndex
from earnscope.imputation.donors import LookUp, draw_donors, draw_values
from earnscope.models.linear import (
    Formula,
    LeastSquaresFit,
    LinearModel,
    fit_least_squares,
    linear_prediction_sql,
)
from earnscope.models.multinomial import (
    Expansion,
    Logit,
    maximise_likelihood,
    with_probabilities,
)
from earnscope.models.penalised import Grid, largest_useful_penalty, tune_penalty
from earnscope.models.tree_inputs import TreeInputs
from earnscope.operators.clean import with_sql_columns
from earnscope.operators.design import Design, Factor, Number
from earnscope.operators.moments import Moments, group_moments, table_moments, total
from earnscope.runtime import cached, parallel_map
from earnscope.workspace import checkpoint, release

IMPUTATION_INDEX_SQL = "imp - 1"


@dataclass(frozen=True)
class ImputationTask:
    """A target column to impute and the predictors to impute it from.

    ``donors`` are the observed rows shared by all imputations, and ``key`` identifies a row.
    ``n_rows`` is the approximate number of donors and recipients per imputation, of which at most
    ``n_recipients`` are recipients. For factors whose levels do not cover all their labels,
    ``labels`` holds a SQL expression that distinguishes every label.
    """

    target: Number | Factor
    predictors: Design
    donors: DataFrame | None
    key: str
    imps: int
    n_rows: int
    seed: int
    n_recipients: float = math.inf
    labels: Mapping[str, str] = field(default_factory=dict)


class ImputerState(NamedTuple):
    """Fitted models for each imputation, keyed by level code, or by 0 for a numeric target.

    Donor-based methods also store the ``shared`` donors and the imputation-specific ones (``own``).
    """

    models: list[dict[int, LinearModel]]
    shared: DataFrame | None = None
    own: DataFrame | None = None


class Imputer(ABC):
    """Base class for imputers, which can draw values for a task repeatedly."""

    def __init__(self, task: ImputationTask) -> None:
        self.task = task
        self.imps = list(range(1, task.imps + 1))
        self.formula = Formula(task.target.name, task.predictors.terms)
        self.design = Design.of(task.predictors, task.target)
        self._draws = 0

    def prepare(self, imp_donors: DataFrame | None = None) -> None:
        """Scan the shared donors now rather than on the first draw, if the method needs a scan."""

    def open(self) -> None:
        """Index the shared donors for repeated draws with ``imp_donors``, if the method does so."""

    def close(self) -> None:
        """Release the resources held for draws. Call this once their results are materialised."""

    def draw(
        self, recipients: DataFrame, imp_donors: DataFrame | None = None
    ) -> DataFrame:
        """Add ``drawn``, which is null where no model could be fitted. Each call is a new draw."""
        self._draws += 1
        return self._draw(self._with_luck(recipients), imp_donors).drop("luck")

    @abstractmethod
    def _draw(self, recipients: DataFrame, imp_donors: DataFrame | None) -> DataFrame:
        """Draw values using each recipient's random number in the ``luck`` column."""

    @property
    def _occasion(self) -> str:
        return f"{self.task.seed}/{self.task.target.name}/{self._draws}"

    def _with_luck(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(
            df,
            {"luck": f"xxhash64({random_int64(self.task.key, self._occasion)}, imp)"},
        )

    def _seed(self, imp: int) -> int:
        return zlib.crc32(f"{self._occasion}/{imp}".encode())


class StorableImputer(Imputer):
    """An imputer that separates fitting from drawing, so its state can be saved and reused."""

    @abstractmethod
    def learn(self, imp_donors: DataFrame | None = None) -> ImputerState:
        """Fit the models for every imputation."""

    def draw_from(self, state: ImputerState, recipients: DataFrame) -> DataFrame:
        """Like :meth:`draw`, but use a fitted state instead of reading the task's donors."""
        self._draws += 1
        return self._draw_from(state, self._with_luck(recipients)).drop("luck")

    def _draw(self, recipients: DataFrame, imp_donors: DataFrame | None) -> DataFrame:
        return self._draw_from(self.learn(imp_donors), recipients)

    @abstractmethod
    def _draw_from(self, state: ImputerState, recipients: DataFrame) -> DataFrame:
        """Draw values using each recipient's random number in the ``luck`` column."""


class _RegressionImputer(Imputer):
    """Fits least squares per imputation from the shared and imputation-specific donors' moments."""

    _shared: Moments | None = None

    def prepare(self, imp_donors: DataFrame | None = None) -> None:
        if self._shared is None:
            self._shared = table_moments(self.task.donors, self.design)

    def _moments(self, imp_donors: DataFrame | None) -> list[Moments]:
        self.prepare()
        by_imp = (
            {} if imp_donors is None else group_moments(imp_donors, self.design, "imp")
        )
        return [
            self._shared + by_imp[imp] if imp in by_imp else self._shared
            for imp in self.imps
        ]


class _DonorImputer(Imputer):
    """Copies observed values from donors. With ``name_donors``, the result includes ``donor_id``."""

    def __init__(self, task: ImputationTask, name_donors: bool = False) -> None:
        super().__init__(task)
        self.name_donors = name_donors

    def _offer(self, donors: DataFrame, pool: str, score: str) -> DataFrame:
        value = self.task.target.sql
        key = quoted(self.task.key)
        return donors.selectExpr(
            f"{pool} AS pool",
            f"{score} AS score",
            f"double({value}) AS value",
            f"{key} AS donor_id",
        )

    def _copy(
        self,
        scored_recipients: DataFrame,
        scored_donors: DataFrame,
        pools: list[int],
        n_neighbours: int,
        n_rows: int,
        lookup: LookUp | None = None,
    ) -> DataFrame:
        recipients = scored_recipients.withColumn("chance", uniform("luck", "donor"))
        match_args = (
            recipients,
            scored_donors,
            pools,
            n_neighbours,
            n_rows,
            self.task.n_recipients * self.task.imps,
        )
        drawn = (
            draw_donors(*match_args)
            if self.name_donors
            else draw_values(*match_args, lookup)
        )
        return drawn.withColumnRenamed("donor_value", "drawn")


class PredictiveMeanMatchingImputer(_DonorImputer, _RegressionImputer, StorableImputer):
    """Predictive mean matching: copy from one of the five donors nearest in ``predicted``.

    In chained imputation, the shared donors are kept in a :class:`DonorIndex` between draws.
    """

    NEIGHBOURS = 5

    _index: DonorIndex | None = None

    def open(self) -> None:
        self.prepare()
        model = fit_least_squares(self._shared, self.formula).model
        self._index_of(self.task.donors).sort_by(model)

    def close(self) -> None:
        if self._index is not None:
            self._index.close()

    def learn(self, imp_donors: DataFrame | None = None) -> ImputerState:
        # Without imputation-specific donors, all imputations share one fit and one donor pool.
        moments = self._moments(imp_donors)[
            : 1 if imp_donors is None else self.task.imps
        ]
        models = [
            {0: fit_least_squares(imp_moments, self.formula).model}
            for imp_moments in moments
        ]
        return ImputerState(models, self.task.donors, imp_donors)

    def _draw_from(self, state: ImputerState, recipients: DataFrame) -> DataFrame:
        models = {
            pool: imp_models[0] for pool, imp_models in zip(self.imps, state.models)
        }
        donors, lookup = state.shared, None
        if state.own is not None and self.name_donors:
            donors = union_donors(
                replicate_per_imputation(state.shared, self.task.imps), state.own
            )
        elif state.own is not None:
            donors = state.own
            lookup = functools.partial(self._index_of(state.shared).near, models)
        score_exprs = self._pool_and_score(state.models)
        n_rows = self.task.n_rows * len(models)
        scored_dfs = with_sql_columns(recipients, score_exprs), self._offer(
            donors, **score_exprs
        )
        drawn = self._copy(*scored_dfs, list(models), self.NEIGHBOURS, n_rows, lookup)
        return drawn.withColumnRenamed("score", "predicted")

    def _index_of(self, shared_donors: DataFrame) -> DonorIndex:
        if self._index is None:
            task = self.task
            value = task.target.sql
            self._index = DonorIndex(
                shared_donors, task.predictors, value, task.key, task.n_rows
            )
        return self._index

    def _pool_and_score(self, models: list[dict[int, LinearModel]]) -> dict[str, str]:
        pool = "imp" if len(models) > 1 else "1"
        score = linear_prediction_sql(
            self.task.predictors,
            [imp_models[0] for imp_models in models],
            f"{pool} - 1",
        )
        return {"pool": pool, "score": score}


@dataclass(frozen=True)
class LeafAssigner:
    """Assigns rows to the leaves of fitted trees for donor matching."""

    inputs: TreeInputs
    model: Model | None

    def of(self, df: DataFrame) -> DataFrame:
        """Add ``leaves``, an array of the row's leaf index in each tree."""
        return self.of_encoded(
            df if self.model is None else self.inputs.with_features(df)
        )

    def of_encoded(self, df: DataFrame) -> DataFrame:
        """Add ``leaves`` to rows that already have a ``features`` column."""
        if self.model is None:
            return df.withColumn("leaves", F.array(F.lit(0.0)))
        with_leaves = self.model.transform(df).drop("features")
        return with_leaves.withColumn("leaves", vector_to_array("leaves"))


class TreeMatchingImputer(_DonorImputer):
    """Copy the value of a random donor in the recipient's decision tree ``leaf``.

    With imputation-specific donors, each imputation fits a separate tree so that they stay
    independent. Every donor label is a category, and numeric predictors are binned at the shared
    donors' quantiles.
    """

    TREES = 1
    MAX_DEPTH = 8
    MIN_DONORS_PER_LEAF = 5
    BINS = 64

    # Leaf assigners from the latest draw, one per donor pool.
    leaves: tuple[LeafAssigner, ...]
    _inputs: TreeInputs | None = None
    _results: tuple[DataFrame, ...] = ()

    def close(self) -> None:
        release(*self._results)
        self._results = ()

    def prepare(self, imp_donors: DataFrame | None = None) -> None:
        if self._inputs is None:
            task = self.task
            factors = (
                predictor
                for predictor in task.predictors.inputs
                if isinstance(predictor, Factor)
            )
            labels = {
                factor.name: task.labels.get(factor.name, factor.sql)
                for factor in factors
            }
            inputs = TreeInputs(task.predictors.without(*labels), labels)
            self._inputs = inputs.binned(self.BINS).with_grids(task.donors)

    def _draw(self, recipients: DataFrame, imp_donors: DataFrame | None) -> DataFrame:
        def score_pool(pool: int) -> tuple[LeafAssigner, DataFrame, DataFrame]:
            if imp_donors is None:
                return self._sides(recipients, self.task.donors, pool, cache_stack)
            donors = union_donors(self.task.donors, imp_donors.filter(f"imp = {pool}"))
            return self._sides(
                recipients.filter(f"imp = {pool}"), donors, pool, cache_stack
            )

        self.prepare()
        pools = [1] if imp_donors is None else self.imps
        with ExitStack() as cache_stack:
            self.leaves, *scored_dfs = zip(
                *parallel_map(recipients.sparkSession, score_pool, pools)
            )
            scored_recipients, scored_donors = (
                functools.reduce(DataFrame.union, dfs) for dfs in scored_dfs
            )
            drawn = self._copy(
                scored_recipients,
                scored_donors,
                pools,
                1,
                self.task.n_rows * self.TREES * len(pools),
            )
            self._results += (checkpoint(drawn),)
        return self._results[-1]

    def _sides(
        self,
        recipients: DataFrame,
        donors: DataFrame,
        pool: int,
        cache_stack: ExitStack,
    ) -> tuple[LeafAssigner, DataFrame, DataFrame]:
        """Score recipients and donors by leaf, so the nearest donor is a random one in that leaf."""
        (assigner, encoded), stride = (
            self._grow(donors, self._seed(pool), cache_stack),
            2**self.MAX_DEPTH,
        )
        scored_recipients = assigner.of(recipients).selectExpr(
            "* EXCEPT (leaves)",
            f"{pool} AS pool",
            "int(pmod(luck, size(leaves))) + 1 AS tree",
            "bigint(leaves[tree - 1]) AS leaf",
            f"double((tree - 1) * {stride} + leaf) AS score",
        )
        with_leaves = assigner.of_encoded(encoded)
        # With an inner explode, Spark would recompute the leaves to check that they are non-empty.
        exploded = with_leaves.selectExpr(
            "*", "posexplode_outer(leaves) AS (tree, leaf)"
        )
        score = f"tree * {stride} + leaf AS score"
        return (
            assigner,
            scored_recipients,
            exploded.selectExpr(f"{pool} AS pool", score, "value", "donor_id"),
        )

    def _grow(
        self, donors: DataFrame, seed: int, cache_stack: ExitStack
    ) -> tuple[LeafAssigner, DataFrame]:
        """Fit the trees and return them with the encoded donors, cached for reuse across passes."""
        task, inputs = self.task, self._inputs
        donor_exprs = (
            f"double({task.target.sql}) AS value",
            f"{quoted(task.key)} AS donor_id",
        )
        if donors.isEmpty():
            return LeafAssigner(inputs, None), donors.selectExpr(*donor_exprs)
        inputs = (
            inputs.with_categories(donors)
            if all(inputs.grids)
            else inputs.learn(donors)
        )
        if isinstance(task.target, Factor):
            estimator = RandomForestClassifier(probabilityCol="", rawPredictionCol="")
        else:
            estimator = RandomForestRegressor()
        estimator.setParams(
            numTrees=self.TREES,
            bootstrap=self.TREES > 1,
            featureSubsetStrategy="0.5" if self.TREES > 1 else "all",
            maxDepth=self.MAX_DEPTH,
            minInstancesPerNode=self.MIN_DONORS_PER_LEAF,
            maxBins=inputs.max_bins,
            labelCol="value",
            predictionCol="",
            leafCol="leaves",
            seed=seed,
        )
        encoded = inputs.with_features(donors).selectExpr(*donor_exprs, "features")
        cache_stack.enter_context(cached(encoded, StorageLevel.DISK_ONLY))
        return LeafAssigner(inputs, estimator.fit(encoded)), encoded


class ForestMatchingImputer(TreeMatchingImputer):
    """Copy the value of a random donor in the recipient's leaf of a random ``tree`` in a forest."""

    TREES = 10


class BayesianNormalImputer(_RegressionImputer):
    """Impute a linear prediction with coefficients drawn from their posterior, plus normal noise.

    Imputed values are neither rounded nor clipped, so they can fall outside the valid range.
    """

    def _draw(self, recipients: DataFrame, imp_donors: DataFrame | None) -> DataFrame:
        moments = self._moments(imp_donors)
        fits = [fit_least_squares(imp_moments, self.formula) for imp_moments in moments]
        models, sigmas = zip(
            *itertools.starmap(self._posterior, zip(self.imps, moments, fits))
        )
        predictors = self.task.predictors
        mean = F.expr(linear_prediction_sql(predictors, models, IMPUTATION_INDEX_SQL))
        return recipients.withColumns(
            {
                "predicted": F.expr(
                    linear_prediction_sql(
                        predictors, [fit.model for fit in fits], IMPUTATION_INDEX_SQL
                    )
                ),
                "sigma": _lookup_by_imputation([fit.sigma for fit in fits]),
                "drawn": mean + _lookup_by_imputation(sigmas) * normal("luck", "noise"),
            }
        )

    def _posterior(
        self, imp: int, moments: Moments, fit: LeastSquaresFit
    ) -> tuple[LinearModel, float | None]:
        """Sample coefficients and a residual standard deviation under a flat prior."""
        if not fit.residual_df:
            return fit.model, None
        rng = np.random.default_rng(self._seed(imp))
        sigma = math.sqrt(fit.residual_ss / rng.chisquare(fit.residual_df))
        term_moments = moments.select(list(fit.model.coefficients))
        cholesky_factor = np.linalg.cholesky(term_moments.scatter).T
        shift = sigma * np.linalg.solve(
            cholesky_factor, rng.standard_normal(fit.n_terms)
        )
        intercept = rng.normal(
            fit.model.intercept - shift @ term_moments.mean, sigma / math.sqrt(fit.n)
        )
        return (
            LinearModel.of(
                intercept,
                term_moments.terms,
                fit.model.weights(term_moments.terms) + shift,
            ),
            sigma,
        )


class BootstrapLassoImputer(Imputer):
    """Impute a cross-validated lasso prediction from bootstrapped donors, plus normal noise."""

    FOLDS = 10
    PENALTY_SHARES = tuple(np.geomspace(1e-3, 1, 20))

    def _draw(self, recipients: DataFrame, imp_donors: DataFrame | None) -> DataFrame:
        task = self.task
        donors = self._with_luck(
            union_donors(replicate_per_imputation(task.donors, task.imps), imp_donors)
        )
        copies = F.explode(
            F.array_repeat(F.lit(0), bootstrap_count("luck", "resample"))
        )
        # All copies of a row share a fold, which prevents leakage between training and validation.
        fold = random_index(self.FOLDS, "luck", "fold")
        resamples = donors.select("*", copies)
        moments_by_group = group_moments(
            resamples, self.design, f"imp * {self.FOLDS} + {fold}"
        )
        models, penalties, sigmas = zip(
            *(self._fit(moments_by_group, imp) for imp in self.imps)
        )
        predicted = F.expr(
            linear_prediction_sql(task.predictors, models, IMPUTATION_INDEX_SQL)
        )
        sigma = _lookup_by_imputation(sigmas)
        return recipients.withColumns(
            {
                "penalty": _lookup_by_imputation(penalties),
                "sigma": sigma,
                "predicted": predicted,
                "drawn": predicted + sigma * normal("luck", "noise"),
            }
        )

    def _fit(
        self, moments_by_group: dict[int, Moments], imp: int
    ) -> tuple[LinearModel, float | None, float | None]:
        """Return the model, penalty and residual standard deviation for one imputation's resample."""
        folds = {
            group: moments
            for group, moments in moments_by_group.items()
            if group // self.FOLDS == imp
        }
        if not folds:
            return LinearModel(0.0, {}), None, None
        resample = total(folds.values())
        max_penalty = largest_useful_penalty(resample, self.formula)
        grid = Grid(
            (1.0,),
            tuple(float(max_penalty * fraction) for fraction in self.PENALTY_SHARES),
        )
        fit = tune_penalty(folds, self.formula, grid)
        return fit.model, fit.penalty, fit.model.rmse(resample, self.formula.outcome)


class MultinomialLogitImputer(StorableImputer):
    """Sample a level from the ``probabilities`` that a multinomial logit predicts for a recipient.

    Donors whose label is not one of the target's levels are ignored.
    """

    # Newton iteration stops once the log-likelihood gain falls below these tolerances: for a
    # standalone fit, for the first fit of a chain, and for refits, which start near their optimum.
    TOLERANCE, FIRST_TOLERANCE, REFIT_TOLERANCE = 1e-3, 2.0, 25.0

    def __init__(self, task: ImputationTask) -> None:
        super().__init__(task)
        self._logit: Logit | None = None
        self._shared: Expansion | None = None
        self._points: dict[int, np.ndarray] = {}

    @property
    def is_fitted(self) -> bool:
        """Whether any draw so far has found donors to fit the model on."""
        return self._logit is not None

    def learn(self, imp_donors: DataFrame | None = None) -> ImputerState:
        self.prepare(imp_donors)
        if not self.is_fitted:
            return ImputerState([])
        if imp_donors is not None:
            self._refit(imp_donors)
        return ImputerState(
            [self._logit.models(self._points[imp]) for imp in self.imps]
        )

    def _draw_from(self, state: ImputerState, recipients: DataFrame) -> DataFrame:
        if not state.models:
            null_columns = {
                "probabilities": "CAST(NULL AS array<double>)",
                "drawn": "int(NULL)",
            }
            return with_sql_columns(recipients, null_columns)
        task = self.task
        scored = with_probabilities(
            recipients, task.predictors, task.target, state.models, IMPUTATION_INDEX_SQL
        )
        *leading_codes, last_code = sorted(state.models[0])
        probabilities = (f"probabilities[{code - 1}]" for code in leading_codes)
        bounds = itertools.accumulate(probabilities, "{} + {}".format)
        cases = " ".join(
            f"WHEN chance < {bound} THEN {code}"
            for code, bound in zip(leading_codes, bounds)
        )
        return scored.withColumn("chance", uniform("luck", "level")).selectExpr(
            "*", f"CASE {cases} WHEN true THEN {last_code} END AS drawn"
        )

    def prepare(self, imp_donors: DataFrame | None = None) -> None:
        """Fully fit the first imputation and cache the shared donors' likelihood expansion there."""
        if self.is_fitted:
            return
        task = self.task
        first_imp_donors = None if imp_donors is None else imp_donors.filter("imp = 1")
        donors = union_donors(task.donors.withColumn("imp", F.lit(0)), first_imp_donors)
        self._logit = logit = Logit.outline(donors, task.predictors, task.target)
        if logit is None:
            return

        def expand(points: dict[int, np.ndarray]) -> dict[int, Expansion]:
            expansions = logit.expand(donors, "imp", {0: points[1], 1: points[1]})
            self._shared = expansions.get(0)
            return {1: functools.reduce(operator.add, expansions.values())}

        tolerance = self.TOLERANCE if imp_donors is None else self.FIRST_TOLERANCE
        point = maximise_likelihood(expand, {1: logit.start()}, tolerance)[1]
        self._points = dict.fromkeys(self.imps, point)

    def _refit(self, imp_donors: DataFrame) -> None:
        """Refit every imputation, scanning only ``imp_donors`` and reusing the shared expansion."""

        def expand(points: dict[int, np.ndarray]) -> dict[int, Expansion]:
            expansions = self._logit.expand(imp_donors, "imp", points)
            if self._shared is None:
                return expansions
            return {
                imp: expansion + self._shared.moved_to(expansion.point)
                for imp, expansion in expansions.items()
            }

        self._points = maximise_likelihood(expand, self._points, self.REFIT_TOLERANCE)


def replicate_per_imputation(df: DataFrame, n_imputations: int) -> DataFrame:
    """Repeat each row once per imputation, numbering the copies from 1 in ``imp``."""
    return df.selectExpr("*", f"explode(sequence(1, {n_imputations})) AS imp")


def union_donors(shared_donors: DataFrame, imp_donors: DataFrame | None) -> DataFrame:
    """Union the shared donors with the imputation-specific donors, if any."""
    return (
        shared_donors
        if imp_donors is None
        else shared_donors.union(
            imp_donors.selectExpr(*map(quoted, shared_donors.columns))
        )
    )


def _lookup_by_imputation(values: list[float | None]) -> Column:
    return F.expr(array_lookup(values, IMPUTATION_INDEX_SQL))
