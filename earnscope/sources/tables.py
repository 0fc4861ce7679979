"""Readers for the study's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earnscope.sources.csv_files import read_csv_by_name
from earnscope.study.codebook import SURVEY_SCHEMA, select_survey_columns
from earnscope.workspace import join_path

# "csv" reads each file in a single task; "large-csv" splits each file across tasks.
CSV, LARGE_CSV = CSV_FORMATS = ("csv", "large-csv")
FILE_FORMATS = ("parquet", *CSV_FORMATS)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_train_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey used to train models."""
    return read_table(spark, data_dir, "survey_train")


def read_test_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey of held-out respondents used to evaluate fitted models."""
    return read_table(spark, data_dir, "survey_test")


def read_survey(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a raw survey from Parquet or CSV, raising an error if an answer column is missing."""
    if file_format not in CSV_FORMATS:
        return select_survey_columns(spark.read.format(file_format).load(path))
    schema = StructType.fromDDL(SURVEY_SCHEMA)
    return select_survey_columns(
        read_csv_by_name(spark, path, schema, file_format == LARGE_CSV)
    )
