"""The study's random seeds, imputation and model configuration, and hyperparameter ranges."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from earnscope.imputation.chained import ChainedImputation, from_all_others
from earnscope.imputation.methods import (
    PredictiveMeanMatchingImputer,
    MultinomialLogitImputer,
)
from earnscope.models.linear import Formula
from earnscope.models.penalised import Grid
from earnscope.models.trees import (
    BoostingSettings,
    ForestSettings,
    LeafwiseBoostingSettings,
    LeafwiseForestSettings,
)
from earnscope.operators.splits import Split
from earnscope.study.codebook import (
    IMPUTED_COLUMNS,
    IMPUTED_CATEGORICAL_COLUMNS,
    IMPUTED_NUMERIC_COLUMNS,
    INCOME,
    KEY,
    LEVELS,
    MODEL_COLUMNS,
    PREDICTORS,
)
from earnscope.study.terms import LOG_INCOME, MAIN_EFFECTS, MODEL_TERMS

IMPUTATION_SEED = 1
MODEL_SEED = 123
TRAIN_FRACTION = 0.7
CV_FOLDS = 3
# The number of imputation sets delivered by the external supplier.
NUM_SUPPLIED_IMPUTATIONS = 6
# Quartile bins for age and prestige, tercile bins for children.
QUANTILE_BINS = {"age": 4, "prestg10": 4, "childs": 3}


def income_split(df: DataFrame) -> Split:
    """Return a split stratified by income, using the seed shared by all models."""
    return Split(df, INCOME, KEY, MODEL_SEED)


def inclusive_range(start: float, stop: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced values from ``start`` to ``stop``, inclusive."""
    return tuple(
        round(start + i * step, 10) for i in range(round((stop - start) / step) + 1)
    )


IMPUTATION = ChainedImputation(
    methods={
        **dict.fromkeys(IMPUTED_NUMERIC_COLUMNS, PredictiveMeanMatchingImputer),
        **dict.fromkeys(IMPUTED_CATEGORICAL_COLUMNS, MultinomialLogitImputer),
    },
    predictors=from_all_others(IMPUTED_COLUMNS, MODEL_COLUMNS),
    levels=LEVELS,
    key=KEY,
    chains=6,
    sweeps=5,
    seed=IMPUTATION_SEED,
)
# Exclude income when imputing rows whose income will be predicted, to avoid target leakage.
IMPUTATION_PREDICTORS_WITHOUT_INCOME = from_all_others(IMPUTED_COLUMNS, PREDICTORS)

LEAST_SQUARES_FORMULAS = {
    "ols": Formula(INCOME, MODEL_TERMS.terms),
    "ols_main": Formula(INCOME, MAIN_EFFECTS.terms),
    "ols_log": Formula(LOG_INCOME, MODEL_TERMS.terms),
}
# All predictors but marital status; all plus numeric interactions; gender gap by education and age.
FORMULAS = (
    "realrinc ~ . - maritalcat",
    "realrinc ~ . + prestg10*age + prestg10*childs + age*childs",
    "realrinc ~ gender*educcat + gender*age",
)

PENALISED_FORMULA = LEAST_SQUARES_FORMULAS["ols_log"]
PENALTY_GRIDS = {
    "lasso": Grid(alphas=(1.0,), penalties=inclusive_range(0, 1, 0.001)),
    "ridge": Grid(alphas=(0.0,), penalties=inclusive_range(0, 1, 0.001)),
    "elastic_net": Grid(
        alphas=inclusive_range(0, 1, 0.1), penalties=inclusive_range(0, 0.15, 0.001)
    ),
}

SVM_COSTS = (0.01, 0.1, 1.0, 10.0, 100.0)
SVM_FOLDS = 10

SMOOTHED_ANSWERS = ("age", "prestg10")
SMOOTH_KNOTS = 9
TENSOR_PAIRS = (("age", "prestg10"), ("age", "childs"))
TENSOR_KNOTS = 5
ADDITIVE_RANGES = {"gamma": inclusive_range(1, 3, 0.5)}


class TreeModelConfig(NamedTuple):
    """A tree ensemble's outcome column, default hyperparameters and search ranges."""

    outcome: str
    default: ForestSettings | BoostingSettings
    ranges: Mapping[str, Sequence]


TREE_MODELS = {
    "random_forest": TreeModelConfig(
        INCOME,
        ForestSettings(
            trees=60,
            max_depth=8,
            min_rows_per_leaf=40,
            bins=20,
            row_share=0.8,
            input_share=0.6,
        ),
        {
            "trees": range(60, 96),
            "max_depth": range(8, 13),
            "min_rows_per_leaf": range(20, 41),
            "bins": range(20, 36),
            "row_share": inclusive_range(0.8, 0.9, 0.1),
            "input_share": inclusive_range(0.6, 0.9, 0.1),
        },
    ),
    "random_forest_log": TreeModelConfig(
        LOG_INCOME,
        ForestSettings(
            trees=70,
            max_depth=7,
            min_rows_per_leaf=20,
            bins=40,
            row_share=0.6,
            input_share=0.5,
        ),
        {
            "trees": range(70, 126),
            "max_depth": range(7, 13),
            "min_rows_per_leaf": range(20, 41),
            "bins": range(40, 96),
            "row_share": inclusive_range(0.6, 0.9, 0.1),
            "input_share": inclusive_range(0.4, 0.7, 0.1),
        },
    ),
    "boosted_trees": TreeModelConfig(
        INCOME,
        BoostingSettings(
            iterations=35,
            learning_rate=0.05,
            max_depth=5,
            min_rows_per_leaf=40,
            bins=25,
            input_share=0.4,
        ),
        {
            "iterations": range(35, 46),
            "learning_rate": inclusive_range(0.02, 0.05, 0.01),
            "max_depth": range(5, 11),
            "min_rows_per_leaf": range(40, 61),
            "bins": range(25, 51),
            "input_share": inclusive_range(0.1, 0.4, 0.1),
        },
    ),
    "boosted_trees_log": TreeModelConfig(
        LOG_INCOME,
        BoostingSettings(
            iterations=35,
            learning_rate=0.2,
            max_depth=5,
            min_rows_per_leaf=50,
            bins=25,
            input_share=0.5,
        ),
        {
            "iterations": range(35, 81),
            "learning_rate": inclusive_range(0.01, 0.2, 0.01),
            "max_depth": range(5, 13),
            "min_rows_per_leaf": range(25, 71),
            "bins": range(25, 61),
            "input_share": inclusive_range(0.5, 0.9, 0.1),
        },
    ),
}


def _make_leafwise_config(
    base_model: str, **extra_params: tuple[float, Sequence]
) -> TreeModelConfig:
    """Extend a base model's config with hyperparameters given as ``(default, range)`` pairs."""
    outcome, base_settings, ranges = TREE_MODELS[base_model]
    settings_cls = (
        LeafwiseForestSettings
        if isinstance(base_settings, ForestSettings)
        else LeafwiseBoostingSettings
    )
    extra_defaults, extra_ranges = (
        dict(zip(extra_params, values)) for values in zip(*extra_params.values())
    )
    return TreeModelConfig(
        outcome,
        settings_cls(**vars(base_settings), **extra_defaults),
        {**ranges, **extra_ranges},
    )


# Leaf-wise variants add a leaf limit, per-tree feature sampling and, for boosting, L1/L2 penalties.
LEAFWISE_PREFIX = "leafwise_"
LEAFWISE_MODELS = {
    "leafwise_random_forest": _make_leafwise_config(
        "random_forest",
        max_leaves=(60, range(20, 91)),
        tree_input_share=(0.8, inclusive_range(0.7, 0.9, 0.1)),
    ),
    "leafwise_random_forest_log": _make_leafwise_config(
        "random_forest_log",
        max_leaves=(80, range(60, 121)),
        tree_input_share=(0.8, inclusive_range(0.8, 0.9, 0.1)),
    ),
    "leafwise_boosted_trees": _make_leafwise_config(
        "boosted_trees",
        max_leaves=(10, range(6, 11)),
        tree_input_share=(0.6, inclusive_range(0.3, 0.6, 0.1)),
        l1=(0.4, inclusive_range(0.35, 0.45, 0.01)),
        l2=(0.34, inclusive_range(0.29, 0.39, 0.01)),
    ),
    "leafwise_boosted_trees_log": _make_leafwise_config(
        "boosted_trees_log",
        max_leaves=(16, range(6, 61)),
        tree_input_share=(0.7, inclusive_range(0.1, 0.9, 0.1)),
        l1=(0.25, inclusive_range(0.01, 0.5, 0.01)),
        l2=(0.25, inclusive_range(0.01, 0.5, 0.01)),
    ),
}
ALL_TREE_MODELS = TREE_MODELS | LEAFWISE_MODELS
SEARCH_RANGES = {
    **{name: config.ranges for name, config in ALL_TREE_MODELS.items()},
    "additive_model": ADDITIVE_RANGES,
}

# Tuning trials per model, for a full search and for a quick routine run.
FULL_BUDGETS = {
    "random_forest": 200,
    "random_forest_log": 20,
    "boosted_trees": 200,
    "boosted_trees_log": 250,
    "additive_model": 1,
}
QUICK_TREE_BUDGETS = dict.fromkeys(TREE_MODELS, 2)
QUICK_BUDGETS = QUICK_TREE_BUDGETS | {"additive_model": 1}


def get_trial_budgets(
    model_names: Sequence[str], full_search: bool = False
) -> dict[str, int]:
    """Return the number of trials per model; leaf-wise variants use their base model's budget."""
    budgets = FULL_BUDGETS if full_search else QUICK_BUDGETS
    return {name: budgets[name.removeprefix(LEAFWISE_PREFIX)] for name in model_names}
