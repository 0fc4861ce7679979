"""Extended least-squares models with interactions among occupation, education and prestige band."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnscope.functions.columns import indicator_name
from earnscope.models.inference import coefficient_table
from earnscope.models.linear import (
    Formula,
    cross_validated_rmse,
    fit_least_squares,
    predict_per_model,
)
from earnscope.operators.clean import (
    require_columns,
    select_column_range,
    with_sql_columns,
)
from earnscope.operators.design import Design, product_name
from earnscope.operators.features import drop_empty_columns
from earnscope.operators.metrics import regression_metrics
from earnscope.operators.moments import group_moments, total
from earnscope.operators.splits import Lottery
from earnscope.runtime import create_local_df
from earnscope.sources.output import Output
from earnscope.study import terms
from earnscope.study.codebook import (
    IMPUTED_NUMERIC_COLUMNS,
    INCOME,
    LEVELS,
    clean_survey,
    is_feature_table,
    filter_model_rows,
)
from earnscope.study.settings import CV_FOLDS, income_split
from earnscope.study.terms import EDUCATION, LOG_INCOME, OCCUPATION, PRESTIGE_BAND

OUTCOMES = {"ols": INCOME, "ols_log": LOG_INCOME}

_INTERACTION_FIELDS = {
    OCCUPATION: (EDUCATION, PRESTIGE_BAND),
    EDUCATION: (PRESTIGE_BAND,),
}
_INTERACTION_DESIGN = Design.of(
    *(
        factor.crossed(other)
        for factor in _INTERACTION_FIELDS
        for other in _INTERACTION_FIELDS[factor]
    )
)


def fit_education_interaction_models(
    train_df: DataFrame, test_df: DataFrame, output: Output
) -> DataFrame:
    """Fit both models and return their coefficients, with ``test_rmse`` on the income scale.

    Each input is a raw survey or a feature table. Terms are selected from the training data only.
    The error from stratified three-fold cross-validation is reported as ``cv_rmse``.
    """
    spark = output.spark
    train_df = _with_indicators(train_df)
    indicators = _get_indicator_columns(train_df)
    train_rows = filter_model_rows(train_df, *indicators)
    base_design = Design.of(
        *IMPUTED_NUMERIC_COLUMNS, *indicators, terms.FEMALE, terms.NUMERIC_INTERACTIONS
    )
    design = Design.of(base_design, _INTERACTION_DESIGN)
    selected_terms = (*base_design.terms, *_find_observed_interactions(train_df))

    with income_split(train_rows) as split:
        split.stratify("stratum").deal(fold=Lottery.folds(CV_FOLDS, "stratum"))
    folds = group_moments(
        split.apply(train_rows), Design.of(design, *terms.OUTCOMES.values()), "fold"
    )
    formulas = {
        name: Formula(outcome, selected_terms)
        for name, outcome in OUTCOMES.items()
        if folds
    }
    fits = {
        name: fit_least_squares(total(folds.values()), formula)
        for name, formula in formulas.items()
    }
    cv_errors = [
        (name, cross_validated_rmse(folds, formula))
        for name, formula in formulas.items()
    ]
    output.report(
        "cv_rmse", create_local_df(spark, cv_errors, "model string, rmse double")
    )

    test_rows = filter_model_rows(_with_indicators(test_df), *indicators)
    predictions = predict_per_model(
        test_rows, design, {name: fit.model for name, fit in fits.items()}
    )
    rescaled = with_sql_columns(
        predictions, {"money": "if(model = 'ols_log', exp(prediction), prediction)"}
    )
    test_metrics = regression_metrics(rescaled, INCOME, ["model"], "money")
    test_errors = F.broadcast(test_metrics.selectExpr("model", "rmse AS test_rmse"))
    return coefficient_table(spark, fits).join(test_errors, "model", "left")


def _with_indicators(df: DataFrame) -> DataFrame:
    require_columns(
        df, terms.LEVEL_FLAGS if is_feature_table(df) else terms.ENCODED_COLUMNS
    )
    return df if is_feature_table(df) else with_sql_columns(df, terms.LEVEL_FLAGS)


def _get_indicator_columns(df: DataFrame) -> list[str]:
    """Return each field's indicator columns from its first level to its last, except the baseline."""
    names = []
    for field, baseline in terms.BASELINES.items():
        first, *_, last = (indicator_name(field, level) for level in LEVELS[field])
        names += select_column_range(
            df, first, last, [indicator_name(field, baseline)]
        ).columns
    return names


def _find_observed_interactions(df: DataFrame) -> list[str]:
    """Return the interactions that occur in the cleaned data, by first and then second indicator."""
    names = [
        product_name(first, second)
        for factor, other_factors in _INTERACTION_FIELDS.items()
        for first in factor.terms
        for second in Design.of(*other_factors).terms
    ]
    code_exprs, encoded_design = _INTERACTION_DESIGN.encoded()
    cleaned = df if is_feature_table(df) else clean_survey(df)
    combinations = with_sql_columns(cleaned, code_exprs).select(*code_exprs).distinct()
    flags = with_sql_columns(combinations, encoded_design.term_sql()).select(*names)
    return drop_empty_columns(flags, names).columns
