"""Queries on the income gap between women and all other respondents.

Adjusted gaps control for the observed covariates. They are not causal estimates.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnscope.imputation.pooling import stack_completed_datasets
from earnscope.models.inference import pool_estimates
from earnscope.models.linear import Formula, fit_least_squares
from earnscope.operators.clean import all_not_null
from earnscope.operators.design import Design
from earnscope.operators.gaps import (
    aggregate_cell_totals,
    gaps_from_cells,
    percentiles_by_group,
)
from earnscope.operators.moments import Moments, group_moments, map_group_moments
from earnscope.runtime import create_local_df
from earnscope.sources.tables import read_table, read_train_survey
from earnscope.study.codebook import (
    IMPUTED_COLUMNS,
    IMPUTED_CATEGORICAL_COLUMNS,
    IMPUTED_NUMERIC_COLUMNS,
    INCOME,
    KEY,
    clean_survey,
    filter_comparable_rows,
    is_man,
    is_woman,
    filter_model_rows,
)
from earnscope.study.settings import LEAST_SQUARES_FORMULAS, NUM_SUPPLIED_IMPUTATIONS
from earnscope.study.terms import (
    ALL_TERMS,
    FEMALE,
    LOG_INCOME,
    MODEL_TERMS,
    OUTCOMES,
    BASE_TERMS,
)


def adjusted_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw gap and the gap adjusted for all model controls, in levels and logs."""
    others, women = _moments_by_gender(read_train_survey(spark, data_dir), ALL_TERMS)
    rows = []
    for scale, outcome in {"level": INCOME, "log": LOG_INCOME}.items():
        fit = fit_least_squares(women + others, Formula(outcome, MODEL_TERMS.terms))
        raw_gap = (
            women.mean_of(outcome) - others.mean_of(outcome)
            if women.n and others.n
            else None
        )
        gap = fit.model.coefficients.get("female")
        percent_gap = _log_gap_to_percent(gap) if outcome == LOG_INCOME else None
        rows.append(
            (
                scale,
                women.n,
                others.n,
                raw_gap,
                gap,
                fit.std_error("female"),
                percent_gap,
            )
        )
    return create_local_df(
        spark,
        rows,
        "outcome string, n_women bigint, n_others bigint, raw_gap double, adjusted_gap double,"
        " std_error double, percent_gap double",
    )


def gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the raw log gap into per-predictor contributions and an unexplained component."""
    design = Design.of(BASE_TERMS, OUTCOMES[LOG_INCOME])
    others, women = _moments_by_gender(read_train_survey(spark, data_dir), design)
    model = fit_least_squares(
        women + others, Formula(LOG_INCOME, BASE_TERMS.terms)
    ).model
    # Each term contributes its coefficient times the difference in group means (Oaxaca, 1973).
    components = {
        "unexplained" if predictor is FEMALE else predictor.name: sum(
            weight * (women.mean_of(term) - others.mean_of(term))
            for term, weight in zip(predictor.terms, model.weights(predictor.terms))
        )
        for predictor in BASE_TERMS.inputs
        if women.n and others.n
    }
    raw_gap = sum(components.values())
    rows = [
        (name, gap, gap / raw_gap if raw_gap else None)
        for name, gap in components.items()
    ]
    return create_local_df(
        spark, rows, "component string, log_gap double, share double"
    )


def gap_across_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the adjusted log gap over the supplied imputations and report the added variance."""
    df = clean_survey(read_train_survey(spark, data_dir))
    imputations_df = read_table(spark, data_dir, "fill_draws")
    incomplete_df = df.filter(~all_not_null(IMPUTED_COLUMNS))
    imputed_df = stack_completed_datasets(
        incomplete_df,
        imputations_df,
        KEY,
        IMPUTED_NUMERIC_COLUMNS,
        IMPUTED_CATEGORICAL_COLUMNS,
        NUM_SUPPLIED_IMPUTATIONS,
    )
    complete_df = filter_model_rows(df).withColumn("imp", F.lit(0))
    moments_by_imp = group_moments(
        complete_df.union(filter_model_rows(imputed_df, "imp")), ALL_TERMS, "imp"
    )
    complete_moments, *imputed_moments = (
        moments_by_imp.get(imp, Moments.empty(ALL_TERMS.terms))
        for imp in range(NUM_SUPPLIED_IMPUTATIONS + 1)
    )
    fits = [
        fit_least_squares(complete_moments + moments, LEAST_SQUARES_FORMULAS["ols_log"])
        for moments in imputed_moments
    ]
    pooled = pool_estimates(fits, "female")
    return create_local_df(
        spark,
        [
            (
                complete_moments.n,
                min(fit.n for fit in fits),
                *pooled,
                _log_gap_to_percent(pooled.estimate),
            )
        ],
        "n_complete bigint, n_rows bigint, adjusted_gap double, std_error double,"
        " variance_from_filling double, percent_gap double",
    )


def gap_within_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log gap within cells of occupation group, education and work status."""
    cells_df = _cells(
        read_train_survey(spark, data_dir), ["occrecode", "educcat", "wrkstat"]
    )
    return gaps_from_cells(cells_df).selectExpr(
        "n_group + n_others AS n_rows",
        "n_cells",
        "raw_gap",
        "adjusted_gap",
        "expm1(adjusted_gap) AS relative_gap",
    )


def gap_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log gap per occupation code, raw and adjusted for education and work status."""
    cells_df = _cells(
        read_train_survey(spark, data_dir), ["occ10", "educcat", "wrkstat"]
    )
    return (
        gaps_from_cells(cells_df, ["occ10"])
        .withColumnRenamed("n_group", "n_women")
        .drop("n_cells")
    )


def gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted log gap with a separate regression for each survey year."""
    return map_group_moments(
        filter_model_rows(read_train_survey(spark, data_dir), "year"),
        Design.of(BASE_TERMS, OUTCOMES[LOG_INCOME]),
        "year",
        _estimate_year_gap,
        "year int, n_rows bigint, adjusted_gap double, std_error double, percent_gap double",
    )


def gap_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact income percentiles overall and by gender, with the women-to-men ratio."""
    group_filters = {
        "income_all": F.lit(True),
        "income_women": is_woman(),
        "income_men": is_man(),
    }
    percentiles_df = percentiles_by_group(
        clean_survey(read_train_survey(spark, data_dir)), INCOME, group_filters
    )
    return percentiles_df.selectExpr(
        "*", "if(income_men > 0, income_women / income_men, NULL) AS ratio"
    )


def _moments_by_gender(survey_df: DataFrame, design: Design) -> list[Moments]:
    moments_by_code = group_moments(filter_model_rows(survey_df), design, FEMALE.sql)
    return [moments_by_code.get(code, Moments.empty(design.terms)) for code in (0, 1)]


def _cells(survey_df: DataFrame, cell_columns: Sequence[str]) -> DataFrame:
    return aggregate_cell_totals(
        filter_comparable_rows(survey_df, cell_columns),
        cell_columns,
        is_woman(),
        F.log(INCOME),
    )


def _estimate_year_gap(year: int, moments: Moments) -> tuple:
    fit = fit_least_squares(moments, Formula(LOG_INCOME, BASE_TERMS.terms))
    gap = fit.model.coefficients.get("female") if fit.residual_df else None
    return year, moments.n, gap, fit.std_error("female"), _log_gap_to_percent(gap)


def _log_gap_to_percent(log_gap: float | None) -> float | None:
    return None if log_gap is None else float(100 * np.expm1(log_gap))
