"""The survey codebook: answer columns, their types and levels, and the study's row filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.functions.columns import is_finite
from earnscope.operators.clean import (
    all_not_null,
    complete_cases,
    drop_missing_target,
    drop_sentinel,
    require_columns,
    select_columns,
)

KEY = "row_id"
INCOME = "realrinc"

ANSWER_COLUMN_TYPES = {
    "year": "int",
    "realrinc": "double",
    "age": "int",
    "occ10": "int",
    "occrecode": "string",
    "prestg10": "int",
    "childs": "int",
    "wrkstat": "string",
    "gender": "string",
    "educcat": "string",
    "maritalcat": "string",
}
ANSWER_COLUMNS = tuple(ANSWER_COLUMN_TYPES)
ANSWER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ANSWER_COLUMN_TYPES.items()
)
SURVEY_SCHEMA = f"{KEY} bigint, {ANSWER_SCHEMA}"

# The levels of each categorical column, as listed in the questionnaire.
LEVELS = {
    "occrecode": (
        "Armed Forces",
        "Business/Finance",
        "Construction/Extraction",
        "Farming, Fishing, and Forestry",
        "Installation, Maintenance, and Repair",
        "Office and Administrative Support",
        "Production",
        "Professional",
        "Sales",
        "Service",
        "Transportation",
    ),
    "wrkstat": (
        "Full-Time",
        "Housekeeper",
        "Other",
        "Part-Time",
        "Retired",
        "School",
        "Temporarily Not Working",
        "Unemployed, Laid Off",
    ),
    "gender": ("Female", "Male"),
    "educcat": (
        "Bachelor",
        "Graduate",
        "High School",
        "Junior College",
        "Less Than High School",
    ),
    "maritalcat": ("Divorced", "Married", "Never Married", "Separated", "Widowed"),
}
# The occupation groups classified as white-collar.
WHITE_COLLAR = (
    "Office and Administrative Support",
    "Professional",
    "Business/Finance",
    "Sales",
)
# Sentinel occupation code meaning "cannot be coded".
UNCODED_OCCUPATION = 9997

CATEGORICAL_COLUMNS = tuple(LEVELS)
NUMERIC_COLUMNS = tuple(name for name in ANSWER_COLUMNS if name not in LEVELS)
MODEL_COLUMNS = tuple(name for name in ANSWER_COLUMNS if name not in ("year", "occ10"))
PREDICTORS = tuple(name for name in MODEL_COLUMNS if name != INCOME)

# The columns to impute, in the order each imputation sweep processes them.
IMPUTED_NUMERIC_COLUMNS = ("age", "prestg10", "childs")
IMPUTED_CATEGORICAL_COLUMNS = ("educcat", "maritalcat")
IMPUTED_COLUMNS = (*IMPUTED_NUMERIC_COLUMNS, *IMPUTED_CATEGORICAL_COLUMNS)


def is_woman() -> Column:
    """Return a predicate that is true where gender is exactly ``Female``."""
    return F.col("gender") == "Female"


def is_man() -> Column:
    """Return a predicate that is true where gender is exactly ``Male``."""
    return F.col("gender") == "Male"


def cleaning_steps() -> dict[str, Column]:
    """Return the ordered filters that reduce the raw survey to its complete cases."""
    return {
        "raw": F.lit(True),
        "has_income": is_finite(INCOME),
        "occupation_coded": F.col("occ10") != UNCODED_OCCUPATION,
        "complete": all_not_null(ANSWER_COLUMNS),
    }


def select_survey_columns(df: DataFrame) -> DataFrame:
    """Select the key and answer columns, raising an error if any is missing."""
    return select_columns(df, [KEY, *ANSWER_COLUMNS], "The survey")


def drop_missing_income(survey_df: DataFrame) -> DataFrame:
    """Drop rows with a missing income."""
    return drop_missing_target(survey_df, INCOME)


def clean_survey(survey_df: DataFrame) -> DataFrame:
    """Keep rows with an income and a coded occupation."""
    return drop_sentinel(drop_missing_income(survey_df), "occ10", UNCODED_OCCUPATION)


def filter_comparable_rows(
    survey_df: DataFrame, cell_columns: Sequence[str]
) -> DataFrame:
    """Return cleaned rows with a positive income and no missing gender or ``cell_columns``."""
    return complete_cases(clean_survey(survey_df), ["gender", *cell_columns]).filter(
        F.col(INCOME) > 0
    )


def filter_complete_except(survey_df: DataFrame, nullable_column: str) -> DataFrame:
    """Return cleaned rows in which no predictor other than ``nullable_column`` is missing."""
    required_columns = [name for name in PREDICTORS if name != nullable_column]
    return complete_cases(clean_survey(survey_df), required_columns).select(
        KEY, *MODEL_COLUMNS
    )


def is_feature_table(df: DataFrame) -> bool:
    """Return whether ``df`` is a feature table rather than a raw survey."""
    return "row_w_na" in df.columns


def filter_model_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows used for modelling: cleaned, complete and with a positive income.

    ``df`` is either a raw survey or a prepared feature table, which is already cleaned.
    """
    is_prepared = is_feature_table(df)
    require_columns(
        df, [KEY, *MODEL_COLUMNS, *extra_columns, *([] if is_prepared else ["occ10"])]
    )
    valid_df = (drop_missing_income(df) if is_prepared else clean_survey(df)).filter(
        F.col(INCOME) > 0
    )
    return select_columns(
        complete_cases(valid_df, [*PREDICTORS, *extra_columns]),
        [KEY, *MODEL_COLUMNS, *extra_columns],
    )
