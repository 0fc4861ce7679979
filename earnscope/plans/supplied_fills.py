"""Queries that pool and validate the externally supplied imputations in ``fill_draws``."""

from pyspark.sql import DataFrame, SparkSession

from earnscope.imputation import diagnostics, pooling
from earnscope.jobs.preparation import merge_guesses, merge_supplied_guesses
from earnscope.operators.profile import compare_descriptions
from earnscope.sources.output import Output
from earnscope.sources.tables import read_table, read_train_survey
from earnscope.study.codebook import (
    IMPUTED_COLUMNS,
    IMPUTED_CATEGORICAL_COLUMNS,
    IMPUTED_NUMERIC_COLUMNS,
    INCOME,
    KEY,
    MODEL_COLUMNS,
    clean_survey,
)
from earnscope.study.settings import NUM_SUPPLIED_IMPUTATIONS
from earnscope.workspace import checkpoint


def complete_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack six copies of the cleaned survey, each completed with one imputation."""
    df, imputations_df = _load_rows_and_imputations(spark, data_dir)
    return pooling.stack_completed_datasets(
        df,
        imputations_df,
        KEY,
        IMPUTED_NUMERIC_COLUMNS,
        IMPUTED_CATEGORICAL_COLUMNS,
        NUM_SUPPLIED_IMPUTATIONS,
    )


def pool_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each numeric cell's imputed values into their mean, as a whole number."""
    return pooling.pool_mean(
        read_table(spark, data_dir, "fill_draws"), KEY, IMPUTED_NUMERIC_COLUMNS
    )


def pool_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each categorical cell's imputed values into their mode."""
    return pooling.pool_mode(
        read_table(spark, data_dir, "fill_draws"), KEY, IMPUTED_CATEGORICAL_COLUMNS
    )


def merge_pooled_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the cleaned survey's missing values with pooled imputations; return the saved table."""
    tables = read_train_survey(spark, data_dir), read_table(
        spark, data_dir, "fill_draws"
    )
    return merge_supplied_guesses(*tables, Output.fresh(spark, "merge_pooled_fills"))


def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each imputed column's summary statistics before and after imputation."""
    df, imputations_df = _load_rows_and_imputations(spark, data_dir)
    imputed_df = checkpoint(merge_guesses(df, imputations_df).select(*IMPUTED_COLUMNS))
    return compare_descriptions(df.select(*IMPUTED_COLUMNS), imputed_df)


def imputation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed densities of the observed values and each imputation at 50 grid points."""
    return diagnostics.fill_densities(_points(spark, data_dir), grid_size=50)


def imputation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imputed values below or above the observed range, per imputation."""
    stats_df = diagnostics.compare_fills(
        _points(spark, data_dir), IMPUTED_NUMERIC_COLUMNS, NUM_SUPPLIED_IMPUTATIONS
    )
    return stats_df.drop("observed_mean", "fill_mean", "fill_sd")


def imputation_scatter(
    spark: SparkSession, data_dir: str, bin_width: float = 10_000.0
) -> DataFrame:
    """Compute binned counts for plotting income against observed and imputed numeric values."""
    counts_df = diagnostics.fill_scatter(_points(spark, data_dir), INCOME, bin_width)
    return counts_df.withColumnRenamed("outcome_from", "income_from")


def _load_rows_and_imputations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    df = clean_survey(read_train_survey(spark, data_dir)).select(KEY, *MODEL_COLUMNS)
    return df, read_table(spark, data_dir, "fill_draws")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    df, imputations_df = _load_rows_and_imputations(spark, data_dir)
    return diagnostics.observed_and_filled(
        df,
        imputations_df,
        KEY,
        IMPUTED_NUMERIC_COLUMNS,
        NUM_SUPPLIED_IMPUTATIONS,
        [INCOME],
    )
