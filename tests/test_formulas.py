"""Tests for formula term expansion and least-squares fitting on the expanded columns."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline, PipelineModel

from earnscope.cli import main
from earnscope.models.formulas import FormulaError, FormulaRegression
from earnscope.operators.clean import MissingColumnsError
from earnscope.runtime import create_local_df
from earnscope.study.codebook import CATEGORICAL_COLUMNS


def expand_terms(pdf, effects):
    def encode_column(column):
        if column not in CATEGORICAL_COLUMNS:
            return {column: pdf[column]}
        return {
            f"{column}={label}": pdf[column] == label
            for label in sorted(set(pdf[column]))[1:]
        }

    terms = {}
    for first, *rest in (
        list(map(encode_column, effect.split(":"))) for effect in effects
    ):
        interactions = {
            f"{a}:{b}": first[a] * other[b]
            for other in rest
            for b in other
            for a in first
        }
        terms |= interactions or first
    return pd.DataFrame(terms).astype(float)


@pytest.fixture(scope="module")
def staff(spark):
    # In UTF-16 the emoji would sort before the ligature; by code point it comes last.
    return spark.range(0, 90, 1, 2).selectExpr(
        "sin(id) AS x",
        "elt(int(id % 3) + 1, 'b', 'ﬁ', '\U0001f527') AS a",
        "elt(int(id div 30) + 1, 'p', 'q', 'r') AS b",
        "id % 2 = 0 AS flag",
        "2 + 3 * x + if(a = 'b', 0, 5 * x) AS y",
    )


@pytest.mark.parametrize(
    ("formula", "terms"),
    [
        ("y ~ b:x + x + x:b + x", "x b=q:x b=r:x"),
        ("y ~ . - a - x", "b=q b=r flag=true"),
        ("y ~ a*b - a - b", "a=ﬁ:b=q a=\U0001f527:b=q a=ﬁ:b=r a=\U0001f527:b=r"),
        ("y ~ 1", ""),
    ],
)
def test_formula_expands_to_ordered_terms(staff, formula, terms):
    assert (
        list(FormulaRegression(formula=formula).fit(staff).design().terms)
        == terms.split()
    )


def test_saved_model_scores_new_data_with_training_levels(spark, staff, tmp_path):
    Pipeline(stages=[FormulaRegression(formula="y ~ a * x")]).fit(staff).save(
        str(tmp_path / "m")
    )
    rows = [("\U0001f527", 2.0), ("a new label", 2.0), (None, 1.0), ("b", float("nan"))]
    new_df = create_local_df(spark, rows, "a string, x double")
    scored_df = PipelineModel.load(f"{tmp_path}/m").transform(new_df)
    predictions = [row.prediction for row in scored_df.collect()]
    assert predictions == [pytest.approx(18), pytest.approx(8), None, None]


def test_feature_vectors_are_sparse_with_term_names_in_metadata(staff):
    model = FormulaRegression(formula="y ~ a * b * x").fit(staff)
    scored_df = model.with_features(model.transform(staff))
    attributes = scored_df.schema["features"].metadata["ml_attr"]["attrs"]["numeric"]
    names = [attribute["name"] for attribute in attributes]
    rows = scored_df.collect()
    fit = model.summary.model
    assert len(names) == 17 and list(rows[1].features.indices) == [
        names.index(name) for name in ("a=ﬁ", "x", "a=ﬁ:x")
    ]
    from_vectors = [
        fit.intercept + row.features.dot(np.array(fit.weights(names))) for row in rows
    ]
    assert_allclose(from_vectors, [row.prediction for row in rows], atol=1e-9)


@pytest.mark.parametrize(
    "formula", ["y ~ x +", "y x", "", "~ x", "a ~ x", "y ~ y", "y ~ x - 1"]
)
def test_malformed_formula_raises(staff, formula):
    with pytest.raises(FormulaError):
        FormulaRegression(formula=formula).fit(staff)


@pytest.mark.parametrize("formula", ["y ~ x * pay", "pay ~ .", "y ~ . - pay"])
def test_missing_column_is_named_in_error(staff, formula):
    with pytest.raises(MissingColumnsError, match="columns: pay"):
        FormulaRegression(formula=formula).fit(staff)


def test_high_cardinality_column_raises_instead_of_pooling_levels(spark):
    df = spark.range(5_000).selectExpr("string(id) AS name", "id AS y")
    with pytest.raises(FormulaError, match="more than 2000 terms"):
        FormulaRegression(formula="y ~ name").fit(df)


def test_cli_fits_formula_to_arbitrary_table(spark, staff, output):
    output.write("staff", staff)
    options = [
        "--table",
        output.path("staff"),
        "--formula",
        "y ~ a * x",
        "--output",
        output.folder,
    ]
    main(["formula", *options], spark)
    assert output.read("result").where("term = 'x'").first().estimate == pytest.approx(
        3
    )
