"""Queries that split the model rows for training, validation and cross-validation."""

from pyspark.sql import DataFrame, SparkSession

from earnscope.operators.splits import Lottery
from earnscope.sources.tables import read_train_survey
from earnscope.study.codebook import KEY, filter_model_rows
from earnscope.study.settings import TRAIN_FRACTION, income_split


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split rows 70/30, with exact proportions within each income quartile."""
    df = filter_model_rows(read_train_survey(spark, data_dir))
    with income_split(df) as split:
        split.two_ways(TRAIN_FRACTION)
    return split.apply(df).select(KEY, "stratum", "subset")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split rows 70/15/15, stratifying by income at both stages."""
    df = filter_model_rows(read_train_survey(spark, data_dir))
    with income_split(df) as split:
        split.three_ways(TRAIN_FRACTION)
    return split.apply(df).select(KEY, "stratum", "rest_stratum", "subset")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign balanced folds: 3- and 10-fold stratified by income quartile, and plain 3-fold."""
    df = filter_model_rows(read_train_survey(spark, data_dir))
    with income_split(df) as split:
        split.stratify().deal(
            fold3=Lottery.folds(3, "stratum"),
            fold10=Lottery.folds(10, "stratum"),
            plain_fold3=Lottery.folds(3),
        )
    return split.apply(df).select(KEY, "stratum", "fold3", "fold10", "plain_fold3")
