"""Test that splits and folds are exactly sized, random and independent of input partitioning."""

import pytest
from earnscope.plans import sampling
from tests.support import (
    assert_balanced,
    to_sorted_pandas,
    quartile_strata,
    load_model_rows,
)


def test_stratified_split_assigns_70_percent_of_each_quartile_to_train(spark, data_dir):
    split = to_sorted_pandas(sampling.stratified_split(spark, data_dir))
    assert (split.stratum == quartile_strata(load_model_rows(data_dir).realrinc)).all()
    for _, group in split.groupby("stratum"):
        assert (group.subset == "train").sum() == -(-7 * len(group) // 10)
    assert set(split.subset) == {"train", "validation"}


def test_three_way_split_halves_holdout_within_holdout_quartiles(spark, data_dir):
    split = to_sorted_pandas(sampling.three_way_split(spark, data_dir))
    holdout = split[split.subset != "train"]
    assert split.rest_stratum.notna().sum() == len(holdout)
    assert (
        holdout.rest_stratum
        == quartile_strata(load_model_rows(data_dir).realrinc[holdout.index])
    ).all()
    for _, group in holdout.groupby("rest_stratum"):
        assert (group.subset == "validation").sum() == (len(group) + 1) // 2
        assert (group.subset == "test").sum() == len(group) // 2


def test_folds_are_balanced_and_uncorrelated(spark, data_dir):
    folds = to_sorted_pandas(sampling.assign_folds(spark, data_dir))
    assert_balanced(folds.fold3, folds.stratum, 3)
    assert_balanced(folds.fold10, folds.stratum, 10)
    assert_balanced(folds.plain_fold3, 0 * folds.stratum, 3)
    correlations = folds.reset_index().corr()[["fold3", "fold10", "plain_fold3"]].abs()
    assert (correlations > 4 / len(folds) ** 0.5).sum().tolist() == [1, 1, 1]
