"""Queries that profile the raw survey and its missing values."""

from pyspark.sql import DataFrame, SparkSession

from earnscope.operators import profile
from earnscope.operators.clean import complete_cases, select_numeric
from earnscope.sources.tables import read_test_survey, read_train_survey
from earnscope.study.codebook import (
    ANSWER_COLUMNS,
    INCOME,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PREDICTORS,
    clean_survey,
    cleaning_steps,
    drop_missing_income,
)


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test rows remaining after each cleaning step."""
    surveys = {
        "train": read_train_survey(spark, data_dir),
        "test": read_test_survey(spark, data_dir),
    }
    funnels = {
        name: profile.row_funnel(df, cleaning_steps()) for name, df in surveys.items()
    }
    return profile.union_tables(funnels, "source")


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value rates per answer column and for the whole survey."""
    return profile.missing_rates(read_train_survey(spark, data_dir), ANSWER_COLUMNS)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles, mean and missing count of each numeric column."""
    return profile.numeric_summary(read_train_survey(spark, data_dir), NUMERIC_COLUMNS)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each categorical level, including misspellings and nulls."""
    return profile.level_counts(read_train_survey(spark, data_dir), CATEGORICAL_COLUMNS)


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per answer column to identify candidate categorical variables."""
    return profile.distinct_counts(read_train_survey(spark, data_dir), ANSWER_COLUMNS)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missingness patterns in the train set, its rows with income, and the test set."""
    train_df = read_train_survey(spark, data_dir).select(*ANSWER_COLUMNS)
    test_df = read_test_survey(spark, data_dir).select(*ANSWER_COLUMNS)
    sources = {
        "train": train_df,
        "train_with_income": drop_missing_income(train_df),
        "test": test_df,
    }
    return profile.missing_patterns(
        profile.union_tables(sources, "source"), ANSWER_COLUMNS, ["source"]
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the respondents whose number of children or prestige score is missing."""
    df = drop_missing_income(read_train_survey(spark, data_dir)).select(*ANSWER_COLUMNS)
    return profile.profile_missing_rows(df, ["childs", "prestg10"])


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing rates and category distributions between the train and test surveys."""
    surveys = read_train_survey(spark, data_dir), read_test_survey(spark, data_dir)
    return profile.category_shift(*surveys, ANSWER_COLUMNS, CATEGORICAL_COLUMNS)


def pair_summary(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute pairwise histograms for a scatterplot matrix of the numeric columns."""
    numeric_df = select_numeric(
        drop_missing_income(read_train_survey(spark, data_dir)).select(*ANSWER_COLUMNS)
    )
    return profile.pair_histograms(complete_cases(numeric_df), numeric_df.columns, bins)


def top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five values of each predictor by mean income."""
    df = clean_survey(read_train_survey(spark, data_dir))
    return profile.top_levels(df, PREDICTORS, INCOME, 5).withColumnRenamed(
        "mean", "mean_income"
    )


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income deciles per occupation code in one scan, with 0.001 relative rank error."""
    df = clean_survey(read_train_survey(spark, data_dir))
    deciles_df = profile.approx_group_quantiles(
        df, "occ10", INCOME, parts=10, rank_error=0.001
    )
    return deciles_df.withColumnsRenamed({"cut": "decile", "value": "income"})


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of incomes, occupations and full answer sets per year."""
    column_sets = {
        "n_incomes": [INCOME],
        "n_codes": ["occ10"],
        "n_answer_sets": ANSWER_COLUMNS,
    }
    return profile.approx_distinct_counts(
        read_train_survey(spark, data_dir), "year", column_sets
    )
