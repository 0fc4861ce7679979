"""Tests for the individual imputation methods and chained imputation."""

from contextlib import closing
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from earnscope.imputation.methods import (
    ForestMatchingImputer,
    PredictiveMeanMatchingImputer,
    MultinomialLogitImputer,
    ImputationTask,
    TreeMatchingImputer,
    replicate_per_imputation,
    union_donors,
)
from earnscope.models.tree_inputs import TreeInputs
from earnscope.operators.design import Design, Factor, Number
from earnscope.study.codebook import IMPUTED_COLUMNS, PREDICTORS
from earnscope.workspace import checkpoint, shared_dir
from tests.support import load_cleaned_rows, model_terms, rmse, table


def single_column_imputation_inputs(data_dir, target_col):
    """Return the donors, recipients and predictor matrix for imputing `target_col`."""
    pdf = load_cleaned_rows(data_dir).dropna(
        subset=[name for name in PREDICTORS if name != target_col]
    )
    terms = model_terms(pdf).iloc[:, :29].filter(regex=f"^(?!{target_col})")
    return (
        pdf[pdf[target_col].notna()],
        pdf[pdf[target_col].isna()],
        pd.concat([pdf.realrinc, terms], axis=1),
    )


def assert_valid_chains(imputed_pdf, source_pdf, n_chains):
    columns = list(IMPUTED_COLUMNS)
    is_missing = source_pdf[columns].isna()
    incomplete = source_pdf[is_missing.any(axis=1)]
    assert sorted(imputed_pdf.imp.unique()) == list(range(1, n_chains + 1))
    for _, chain in imputed_pdf.groupby("imp"):
        assert (chain.n_filled == incomplete[columns].isna().sum(axis=1)).all()
        for column in columns:
            assert (
                (chain[column] == incomplete[column]) | incomplete[column].isna()
            ).all()
            assert chain[column].isin(source_pdf[column].dropna()).all()
    assert (imputed_pdf.groupby("row_id")[columns].nunique().max() > 1).all()


def scores(spark, offset=0):
    """Build a DataFrame where `hint` predicts `score` and `kind`, and every row has a null."""
    return spark.range(600).selectExpr(
        "id",
        "id % 2 + sin(id) / 9 AS hint",
        f"if(id % 7 = 0, NULL, int(id % 2 * 100 + id % 5 + {offset})) AS score",
        "if(id % 3 = 0, NULL, if(id % 2 = 1, 'large', 'small')) AS kind",
        "int(NULL) AS unknown",
    )


def test_imputed_values_in_one_chain_do_not_affect_trees_in_other_chains(spark):
    df = spark.range(900).selectExpr("id", "sin(id) AS x", "id % 50 + 100 * x AS y")
    task = ImputationTask(
        Number("y"), Design.of("x"), df.where("id < 300"), "id", 2, 900, seed=1
    )
    chain_donors, recipients = (
        replicate_per_imputation(df.where(f"id div 300 = {part}"), 2) for part in (1, 2)
    )
    baseline, perturbed = (
        TreeMatchingImputer(task)
        .draw(recipients, donors)
        .orderBy("imp", "id")
        .select("drawn")
        .collect()
        for donors in (
            chain_donors,
            chain_donors.withColumn("x", F.expr("if(imp = 1, -x, x)")),
        )
    )
    assert baseline[:300] != perturbed[:300] and baseline[300:] == perturbed[300:]


def test_per_chain_logit_refit_matches_fit_on_all_chain_donors(spark):
    df = spark.range(2_400).selectExpr(
        "id",
        "sin(id) AS x",
        "if(x + hash(id) / 2e9 > 0.5, 'a', if(hash(-id) > 0, 'b', 'c')) AS kind",
    )
    shared_donors = df.where("id >= 200")
    # The chain-specific donors have different imputed values in the second imputation.
    chain_donors = replicate_per_imputation(df.where("id < 200"), 2).withColumn(
        "x", F.expr("if(imp = 2, x / 2 + 0.3, x)")
    )
    task = ImputationTask(
        Factor.of("kind", "abc"), Design.of("x"), shared_donors, "id", 2, 2_400, seed=1
    )
    full_task = replace(
        task, donors=shared_donors.union(chain_donors.where("imp = 2").drop("imp"))
    )
    recipients = replicate_per_imputation(df.where("id < 20"), 2)
    chain_probs, full_probs = (
        np.array([row.probabilities for row in draws_df.orderBy("imp", "id").collect()])
        for draws_df in (
            MultinomialLogitImputer(task).draw(recipients, chain_donors),
            MultinomialLogitImputer(full_task).draw(recipients),
        )
    )
    assert np.abs(chain_probs[:20] - full_probs[:20]).max() > 0.005
    assert_allclose(chain_probs[20:], full_probs[20:], atol=0.001)


def test_python_and_sql_donor_scoring_give_identical_draws(spark):
    df = spark.range(3_000).selectExpr(
        "id", "id % 17 / 7 AS x", "string(id % 3) AS kind", "x + id % 3 + id % 11 AS y"
    )
    predictors = Design.of("x", Factor.of("kind", "12"))
    task = ImputationTask(
        Number("y"), predictors, df.where("id < 1000"), "id", 3, 3_000, seed=1
    )
    chain_donors, recipients = (
        replicate_per_imputation(df.where(f"id div 1000 = {part}"), 3)
        for part in (1, 2)
    )
    fitted = PredictiveMeanMatchingImputer(task).learn(
        chain_donors.withColumn("x", F.expr("x * imp"))
    )
    # Passing the shared donors as chain-specific donors forces them to be scored in SQL too.
    all_donors = union_donors(replicate_per_imputation(fitted.shared, 3), fitted.own)
    draws = []
    for variant in (
        fitted,
        fitted._replace(shared=fitted.shared.limit(0), own=all_donors),
    ):
        with closing(PredictiveMeanMatchingImputer(task)) as imputer:
            draws.append(sorted(imputer.draw_from(variant, recipients).collect()))
    assert len(draws[0]) == 3_000 and draws[0] == draws[1]


def test_forest_imputer_encodes_each_donor_once(spark, monkeypatch):
    n_encoded = spark.sparkContext.accumulator(0)
    original_with_features = TreeInputs.with_features

    @F.arrow_udf("double")
    def count_donors(ids: pa.Array, values: pa.Array) -> pa.Array:
        n_encoded.add(int((ids.to_numpy() < 500).sum()))
        return values

    def with_features_spy(inputs, df):
        return original_with_features(
            inputs, df.withColumn("x", count_donors("id", "x"))
        )

    monkeypatch.setattr(TreeInputs, "with_features", with_features_spy)
    source_df = spark.range(0, 600, 1, 2).selectExpr(
        "id", "sin(id) AS x", "id % 50 + 100 * x AS y"
    )
    task = ImputationTask(
        Number("y"), Design.of("x"), source_df.where("id < 500"), "id", 2, 600, seed=1
    )
    with closing(ForestMatchingImputer(task, name_donors=True)) as imputer:
        draws_pdf = imputer.draw(
            replicate_per_imputation(source_df.where("id >= 500"), 2)
        ).toPandas()
    assert (
        len(draws_pdf) == 200
        and n_encoded.value == 500
        and draws_pdf.donor_id.notna().all()
    )
    assert_allclose(
        draws_pdf.drawn, draws_pdf.donor_id % 50 + 100 * np.sin(draws_pdf.donor_id)
    )
