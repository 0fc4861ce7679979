"""Queries that measure associations among survey variables and model terms."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from earnscope.functions.terms import product
from earnscope.models.inference import coefficient_table, sequential_anova
from earnscope.models.linear import Formula, LeastSquaresFit, fit_least_squares
from earnscope.operators import correlation, cuts, gaps
from earnscope.operators.clean import with_sql_columns
from earnscope.operators.design import Design, Number
from earnscope.operators.moments import table_moments
from earnscope.operators.predictive_power import predictive_power_scores
from earnscope.runtime import create_local_df
from earnscope.sources.tables import read_train_survey
from earnscope.study.codebook import (
    IMPUTED_NUMERIC_COLUMNS,
    INCOME,
    KEY,
    MODEL_COLUMNS,
    filter_model_rows,
)
from earnscope.study.settings import MODEL_SEED
from earnscope.study.terms import (
    BAND_LABELS,
    DERIVED_TERMS,
    FEMALE,
    LOG_INCOME,
    MODEL_TERMS,
    NUMERIC_INTERACTIONS,
)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Spearman correlations among income, gender and the numeric terms."""
    design = Design.of(INCOME, *IMPUTED_NUMERIC_COLUMNS, FEMALE, NUMERIC_INTERACTIONS)
    moments = correlation.rank_moments(
        filter_model_rows(read_train_survey(spark, data_dir)), design, KEY
    )
    corr_df = correlation.correlation_table(
        spark, moments, itertools.product(design.terms, repeat=2)
    )
    return corr_df.withColumnRenamed("correlation", "rho")


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's Spearman correlation with income to within 0.01, without a shuffle."""
    df = filter_model_rows(read_train_survey(spark, data_dir))
    moments = correlation.approx_rank_moments(df, Design.of(INCOME, MODEL_TERMS))
    corr_df = correlation.correlation_table(
        spark, moments, [(term, INCOME) for term in MODEL_TERMS.terms]
    )
    return corr_df.selectExpr("field_a AS term", "n_rows", "correlation AS rho")


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among income and the model terms."""
    design = Design.of(INCOME, MODEL_TERMS)
    moments = table_moments(
        filter_model_rows(read_train_survey(spark, data_dir)), design
    )
    pairs = [
        (second, first) for first, second in itertools.combinations(design.terms, 2)
    ]
    return correlation.correlation_table(spark, moments, pairs).selectExpr(
        "field_a", "field_b", "correlation AS r", "round(correlation, 2) AS r_shown"
    )


def drop_correlated(
    spark: SparkSession, data_dir: str, cutoff: float = 0.9
) -> DataFrame:
    """Flag the model terms to drop so that no pair's rank correlation exceeds ``cutoff``."""
    moments = correlation.rank_moments(
        filter_model_rows(read_train_survey(spark, data_dir)), MODEL_TERMS, KEY
    )
    decisions = {term: (True, None, None, None) for term in MODEL_TERMS.terms}
    for step, pruned in enumerate(correlation.prune_correlated(moments, cutoff), 1):
        decisions[pruned.term] = (False, step, pruned.partner, pruned.strength)
    return create_local_df(
        spark,
        [(term, *decision) for term, decision in decisions.items()],
        "term string, kept boolean, drop_step int, partner string, strength double",
    )


def anova_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether prestige, age and children interactions explain income beyond main effects."""
    return sequential_anova(
        spark, _fit_interaction_model(read_train_survey(spark, data_dir))
    )


def product_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and their significance for the full pairwise interaction model."""
    fit = _fit_interaction_model(read_train_survey(spark, data_dir))
    return coefficient_table(spark, {"products": fit}).drop("model")


def group_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log income on prestige and, separately, on children within each age band."""
    derived_columns = {
        "age_band": BAND_LABELS["age_band"],
        LOG_INCOME: DERIVED_TERMS[LOG_INCOME],
    }
    df = with_sql_columns(
        filter_model_rows(read_train_survey(spark, data_dir)), derived_columns
    )
    return gaps.group_trends(df, "age_band", ["prestg10", "childs"], LOG_INCOME)


def predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predictive power score (0 to 1) for each ordered pair of model columns."""
    df = filter_model_rows(read_train_survey(spark, data_dir))
    return predictive_power_scores(df, MODEL_COLUMNS, KEY, MODEL_SEED)


def best_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each numeric column's best split point for separating each other column."""
    return cuts.best_cuts(
        filter_model_rows(read_train_survey(spark, data_dir)), MODEL_COLUMNS
    )


def _fit_interaction_model(survey_df: DataFrame) -> LeastSquaresFit:
    main_effects = ("prestg10", "age", "childs")
    interactions = (
        Number(":".join(pair), product(*pair))
        for pair in itertools.combinations(main_effects, 2)
    )
    design = Design.of(*main_effects, *interactions)
    moments = table_moments(filter_model_rows(survey_df), Design.of(design, INCOME))
    return fit_least_squares(moments, Formula(INCOME, design.terms))
