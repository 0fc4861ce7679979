"""Fit the forest, boosted and additive income models, and tune them by random search."""

import functools
import itertools
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnscope.cancelling import CancelledError, JobControl
from earnscope.functions.randomness import random_index
from earnscope.jobs.trial_archive import TrialArchive
from earnscope.models.additive import (
    AdditiveDesign,
    AdditiveFit,
    fit_additive,
    tune_additive,
)
from earnscope.models.tree_inputs import TreeInputs
from earnscope.models.tree_nodes import node_table
from earnscope.models.trees import (
    BoostingSettings,
    Ensemble,
    ForestSettings,
    TreeTraining,
)
from earnscope.models.tuning import (
    Learner,
    Predictor,
    Search,
    Settings,
    Trial,
    draw_settings,
    refit_best,
    run_trials,
    stalled_at,
)
from earnscope.operators.design import Design
from earnscope.operators.metrics import regression_metrics
from earnscope.operators.moments import group_moments, total
from earnscope.operators.profile import union_tables
from earnscope.operators.smooths import learn_smooths, learn_tensors
from earnscope.operators.splits import IS_TRAIN, IS_VALIDATION, Lottery
from earnscope.runtime import cached, parallel_map, create_local_df, run_concurrently
from earnscope.sources.output import Output
from earnscope.study import settings
from earnscope.study.codebook import (
    IMPUTED_NUMERIC_COLUMNS,
    INCOME,
    KEY,
    CATEGORICAL_COLUMNS,
    PREDICTORS,
    filter_model_rows,
)
from earnscope.study.settings import (
    ALL_TREE_MODELS,
    LEAFWISE_PREFIX,
    MODEL_SEED,
    income_split,
)
from earnscope.study.terms import LOG_INCOME, MODEL_TERMS, OUTCOMES, INTERACTION_TERMS

logger = logging.getLogger(__name__)

ADDITIVE_MODEL_NAME = "additive_model"
# Log predictions are clipped to this magnitude so that exp() does not underflow or overflow.
MAX_LOG_INCOME = 700.0


def get_model_outcome(model_name: str) -> str:
    """Return the outcome that the named model is fitted to."""
    return (
        LOG_INCOME
        if model_name == ADDITIVE_MODEL_NAME
        else ALL_TREE_MODELS[model_name].outcome
    )


def to_income_scale(prediction: Column, outcome: str) -> Column:
    """Convert a prediction of ``outcome`` to the income scale, without bias correction."""
    if outcome == INCOME:
        return prediction
    return F.exp(
        F.signum(prediction) * F.least(F.abs(prediction), F.lit(MAX_LOG_INCOME))
    )


def rescale_predictions(predictions: DataFrame, model_name: str) -> DataFrame:
    """Convert the named model's ``prediction`` column with :func:`to_income_scale`."""
    return predictions.withColumn(
        "prediction",
        to_income_scale(F.col("prediction"), get_model_outcome(model_name)),
    )


def prepare_tree_training(rows: DataFrame, fold: str = "0") -> TreeTraining:
    """Set up training on the ensembles' 32 features, with one unordered feature per categorical."""
    numeric_design = Design.of(*IMPUTED_NUMERIC_COLUMNS, INTERACTION_TERMS.as_numbers())
    inputs = TreeInputs(
        numeric_design, {column: column for column in CATEGORICAL_COLUMNS}
    )
    outcomes = Design.of(*OUTCOMES.values())
    return TreeTraining(rows, KEY, PREDICTORS, inputs, outcomes, MODEL_SEED, fold)


def fit_ensembles(
    table: DataFrame, names: Sequence[str], output: Output, **overrides: float
) -> dict[str, Ensemble]:
    """Fit the named tree models with ``overrides`` on their defaults; report the settings used."""
    spark = output.spark
    model_settings = {name: _resolve_settings(name, overrides) for name in names}
    setting_rows = [
        (name, setting, float(value))
        for name in names
        for setting, value in asdict(model_settings[name]).items()
    ]
    output.report(
        "settings",
        create_local_df(
            spark, setting_rows, "model string, setting string, value double"
        ),
    )
    with prepare_tree_training(filter_model_rows(table)) as trees:
        fits = parallel_map(
            spark,
            lambda name: trees.fit(model_settings[name], get_model_outcome(name)),
            names,
        )
    return dict(zip(names, fits))


def export_tree_nodes(
    table: DataFrame, names: Sequence[str], output: Output, **overrides: float
) -> DataFrame:
    """Fit the named tree models leaf-wise and return one row per ``model``, tree and node.

    ``overrides`` replace any default, such as ``max_leaves``, ``tree_input_share``, ``l1`` or ``l2``.
    Each row includes its model's ``settings``, as a map, and its initial prediction, ``base_value``.
    """
    leafwise_names = [
        LEAFWISE_PREFIX + name.removeprefix(LEAFWISE_PREFIX) for name in names
    ]
    fits = fit_ensembles(table, leafwise_names, output, **overrides)
    nodes = {}
    for name, fit in fits.items():
        map_args = itertools.chain.from_iterable(
            asdict(_resolve_settings(name, overrides)).items()
        )
        base_value = F.lit(fit.model and fit.model.getOrDefault("base")).cast("double")
        metadata_cols = {
            "settings": F.create_map(*map(F.lit, map_args)),
            "base_value": base_value,
        }
        nodes[name.removeprefix(LEAFWISE_PREFIX)] = node_table(
            fit, filter_model_rows(table)
        ).withColumns(metadata_cols)
    return union_tables(nodes, "model")


def build_additive_design(rows: DataFrame) -> AdditiveDesign:
    """Combine the linear terms with smooths and tensor interactions, learning knots from ``rows``."""
    smooths, tensors = run_concurrently(
        rows.sparkSession,
        lambda: learn_smooths(rows, settings.SMOOTHED_ANSWERS, settings.SMOOTH_KNOTS),
        lambda: learn_tensors(rows, settings.TENSOR_PAIRS, settings.TENSOR_KNOTS),
    )
    return AdditiveDesign(MODEL_TERMS, (*smooths.values(), *tensors.values()))


def fit_additive_model(table: DataFrame) -> AdditiveFit:
    """Fit the additive model of log income on all usable rows, tuning gamma by cross-validation."""
    rows = filter_model_rows(table)
    design = build_additive_design(rows)
    fold = random_index(settings.CV_FOLDS, KEY, MODEL_SEED, "fold")
    folds = group_moments(rows, Design.of(design.basis, OUTCOMES[LOG_INCOME]), fold)
    return tune_additive(folds, design, LOG_INCOME, settings.ADDITIVE_RANGES["gamma"])


def tune_models(
    table: DataFrame,
    output: Output,
    budgets: Mapping[str, int] = settings.QUICK_BUDGETS,
) -> DataFrame:
    """Tune each model in ``budgets`` on 70% of a survey or feature table; return a row per trial."""
    searches, errors = search_and_validate(table, output, budgets)
    best_trial_errors = errors.withColumn("is_best", F.lit(True))
    trials = build_trial_table(table.sparkSession, searches)
    return trials.join(
        F.broadcast(best_trial_errors), ["model", "is_best"], "left"
    ).select(*trials.columns, "validation_rmse")


def search_and_validate(
    table: DataFrame, output: Output, budgets: Mapping[str, int]
) -> tuple[dict[str, Search], DataFrame]:
    """Search on 70% of the table and compute each best trial's ``validation_rmse`` on the rest."""
    rows = _with_train_validation_split(table)
    searches = run_searches(rows.filter(IS_TRAIN), output, budgets)
    predictions = predict_with_best_trials(rows.filter(IS_VALIDATION), searches)
    errors = regression_metrics(predictions, INCOME, ["model"])
    return searches, errors.selectExpr("model", "rmse AS validation_rmse")


def resume_tuning(
    table: DataFrame,
    output: Output,
    budgets: Mapping[str, int] = settings.QUICK_BUDGETS,
    timeout_seconds: float | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Run the :func:`tune_models` trials missing from ``output``; return a row per trial and fold.

    A model's search and its running Spark jobs are cancelled after ``timeout_seconds``, or once
    ``patience`` consecutive trials have not lowered its error. A later run resumes from there.
    """

    def run_search(name: str) -> None:
        control = JobControl(output.spark)
        try:
            with control.time_limit(timeout_seconds):
                tuner.trials(name, budgets[name], control, patience)
        except CancelledError:
            logger.info("The search for %s was stopped short of its budget.", name)

    with _open_tuner(
        _with_train_validation_split(table).filter(IS_TRAIN), output
    ) as tuner:
        parallel_map(output.spark, run_search, budgets, len(budgets))
    return tuner.archive.table()


def run_searches(
    rows: DataFrame, output: Output, budgets: Mapping[str, int]
) -> dict[str, Search]:
    """Run random searches over three equal folds, resuming from the trials saved in ``output``."""
    with _open_tuner(rows, output) as tuner:
        searches = parallel_map(
            output.spark,
            lambda name: refit_best(*tuner.trials(name, budgets[name])),
            budgets,
        )
    return dict(zip(budgets, searches))


def predict_with_best_trials(
    rows: DataFrame, searches: Mapping[str, Search]
) -> DataFrame:
    """Return (model, income, prediction) rows on the income scale for each refitted best trial."""
    predictions = {
        name: rescale_predictions(search.predict(rows), name).select(
            INCOME, "prediction"
        )
        for name, search in searches.items()
    }
    return union_tables(predictions, "model")


def build_trial_table(spark: SparkSession, searches: Mapping[str, Search]) -> DataFrame:
    """Return each trial's settings and cross-validation errors, on the scale it was fitted on."""
    metrics = ("rmse", "mse", "mae")
    rows = [
        (
            name,
            trial.number,
            trial.settings_json,
            *map(trial.mean, metrics),
            trial is search.best,
        )
        for name, search in searches.items()
        for trial in search.trials
    ]
    return create_local_df(
        spark,
        rows,
        "model string, trial int, settings string, cv_rmse double, cv_mse double, cv_mae double,"
        " is_best boolean",
    )


class _Tuner:
    """Runs trials using the training folds and trial archive shared by all searches."""

    def __init__(self, train: DataFrame, trees: TreeTraining, output: Output) -> None:
        self._train, self._trees = train, trees
        self.archive = TrialArchive(output, train, settings.SEARCH_RANGES, MODEL_SEED)

    def trials(
        self,
        name: str,
        budget: int,
        control: JobControl | None = None,
        patience: int | None = None,
    ) -> tuple[Learner, list[Trial]]:
        control = control or JobControl(self._train.sparkSession)
        finished = self.archive.finished(name)

        def stop_if_stalled() -> None:
            if patience and stalled_at(list(finished), patience):
                control.cancel()

        def record_trial(trial: Trial) -> None:
            self.archive.keep(name, trial)
            finished.append(trial)
            stop_if_stalled()

        stop_if_stalled()
        if name == ADDITIVE_MODEL_NAME:
            learner = _build_additive_learner(self._train)
            parallelism = 1
        else:
            learner = functools.partial(_fit_trees, self._trees, name)
            parallelism = ALL_TREE_MODELS[name].default.FITS_AT_ONCE
        return learner, run_trials(
            learner,
            draw_settings(settings.SEARCH_RANGES[name], budget, f"{MODEL_SEED}/{name}"),
            self._train,
            OUTCOMES[get_model_outcome(name)].sql,
            sorted(self._trees.sizes),
            parallelism,
            list(finished),
            record_trial,
            functools.partial(control.jobs, name),
        )


@contextmanager
def _open_tuner(rows: DataFrame, output: Output) -> Iterator[_Tuner]:
    with income_split(rows) as split:
        split.deal(fold=Lottery.folds(settings.CV_FOLDS))
    with cached(split.apply(rows)) as train, prepare_tree_training(
        train, "fold"
    ) as trees:
        yield _Tuner(train, trees, output)


def _with_train_validation_split(table: DataFrame) -> DataFrame:
    rows = filter_model_rows(table)
    with income_split(rows) as split:
        return split.two_ways(settings.TRAIN_FRACTION).apply(rows)


def _resolve_settings(
    name: str, overrides: Settings
) -> ForestSettings | BoostingSettings:
    return replace(ALL_TREE_MODELS[name].default, **overrides)


def _fit_trees(
    trees: TreeTraining, name: str, picks: Settings, fold: int | None
) -> Ensemble:
    return trees.fit(_resolve_settings(name, picks), get_model_outcome(name), fold)


def _build_additive_learner(train: DataFrame) -> Learner:
    """Build a learner that reuses per-fold moments from one scan for all trials and the refit."""
    design = build_additive_design(train)
    columns = Design.of(design.basis, OUTCOMES[LOG_INCOME])
    folds = group_moments(train, columns, "fold")

    def fit_predictor(picks: Settings, held_out_fold: int | None) -> Predictor:
        moments = total(
            (folds[fold] for fold in folds if fold != held_out_fold), columns.terms
        )
        fit = fit_additive(moments, design, LOG_INCOME, **picks)
        return lambda rows: rows.withColumn(
            "prediction", fit.prediction(rows.sparkSession)
        )

    return fit_predictor
