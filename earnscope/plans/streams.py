"""Queries that run a streaming job over all of ``survey_feed`` and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from earnscope.sources.output import Output
from earnscope.sources.tables import table_path, read_train_survey
from earnscope.streaming.feed import read_feed
from earnscope.streaming.jobs import (
    IncomeGapTracker,
    IncomeScorer,
    MissingRateMonitor,
    SurveyUpsert,
)


def stream_upsert_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all new and corrected interviews into the training survey and return the result."""
    job = SurveyUpsert(
        read_train_survey(spark, data_dir), Output.fresh(spark, "stream_upsert_survey")
    )
    return job.catch_up(_read_survey_feed(spark, data_dir))


def stream_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer column's missing rate in incoming interviews, per edit date."""
    job = MissingRateMonitor(Output.fresh(spark, "stream_missing_rates"))
    return job.catch_up(_read_survey_feed(spark, data_dir))


def stream_score_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict income for each incoming interview using the saved log-income model."""
    job = IncomeScorer(
        read_train_survey(spark, data_dir), Output.fresh(spark, "stream_score_income")
    )
    return job.catch_up(_read_survey_feed(spark, data_dir))


def stream_income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute women's adjusted log-income gap per occupation group from the latest interviews."""
    job = IncomeGapTracker(Output.fresh(spark, "stream_income_gap"))
    return job.catch_up(_read_survey_feed(spark, data_dir))


def _read_survey_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "survey_feed"))
