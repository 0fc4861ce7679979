"""Tests for column functions, SQL expression builders and numeric helpers."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earnscope.functions import randomness, terms
from earnscope.functions.columns import (
    normalize_label,
    divide_half_even,
    indicator_name,
)
from earnscope.functions.distributions import f_test_p_value, t_test_p_value
from earnscope.runtime import create_local_df
from tests.made_up_tables import EDGE_CASE_LABELS


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.text(), min_size=1), st.lists(st.floats(allow_nan=False), min_size=1)
)
def test_sql_literals_round_trip(spark, strings, floats):
    strings += EDGE_CASE_LABELS
    integers = [-(2**63), 2**63 - 1]
    actual = (
        spark.sql("SELECT 1")
        .selectExpr(*map(terms.literal, [strings, floats, integers]))
        .first()
    )
    assert tuple(actual) == (strings, floats, integers)


def test_bins_and_bands_include_upper_bound(spark):
    ages_df = create_local_df(
        spark, [(age,) for age in (17, 18, 30, 31, 50, 51, None)], "age int"
    )
    band_expr = terms.band_label(
        "age", 18, {"young": 30, "middle": 50, "old": math.inf}
    )
    bins, labels = zip(
        *ages_df.selectExpr(terms.bin_number("age", [30, 50]), band_expr).collect()
    )
    assert bins == (1, 1, 1, 2, 2, 3, None)
    assert labels == (None, "young", "young", "middle", "middle", "old", None)


def test_indicators_propagate_or_zero_fill_nulls(spark):
    labels_df = create_local_df(spark, [("a",), ("A",), (None,)], "label string")
    indicators = terms.level_indicator("label", "a"), terms.group_indicator(
        "label", ["a", "b"], null_is_zero=True
    )
    assert labels_df.selectExpr(*indicators).collect() == [(1, 1), (0, 0), (None, 0)]


def test_products_do_not_overflow(spark):
    assert (
        spark.sql(f"SELECT {terms.power(str(2**31 - 1), 2)}").first()[0]
        == (2.0**31 - 1) ** 2
    )


def test_ratios_are_rounded_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for numerator in [*range(-9, 10), 10**17 + 1]
        for denominator in range(7)
    ]
    ratios_df = create_local_df(spark, pairs, "top bigint, bottom bigint")
    actual = ratios_df.select(divide_half_even(F.col("top"), F.col("bottom"))).collect()
    assert actual == [(round(Fraction(*pair)) if pair[1] else None,) for pair in pairs]


def test_label_normalization_matches_between_spark_and_python(spark):
    labels = [*EDGE_CASE_LABELS, "Less Than High School", "Business/Finance"]
    df = create_local_df(spark, [(label,) for label in labels], "label string")
    normalized = [
        row[0] for row in df.select(normalize_label(F.col("label"))).collect()
    ]
    assert normalized[-2:] == ["less_than_high_school", "business_finance"]
    assert [f"x_{name}" for name in normalized] == [
        indicator_name("x", label) for label in labels
    ]


def test_random_draws_have_expected_moments_and_are_uncorrelated(spark):
    draws_df = spark.range(100_000).select(
        randomness.uniform("id", "a").alias("uniform"),
        randomness.normal("id", "b").alias("normal"),
        randomness.bootstrap_count("id", "c").alias("count"),
        "id",
    )
    draws_pdf = draws_df.toArrow().to_pandas()
    assert draws_pdf.mean()[:3].tolist() == pytest.approx([0.5, 0, 1], abs=0.015)
    assert draws_pdf.var()[:3].tolist() == pytest.approx([1 / 12, 1, 1], abs=0.025)
    assert draws_pdf.corr().to_numpy() == pytest.approx(np.eye(4), abs=0.015)


@pytest.mark.parametrize(
    ("f_value", "df", "residual_df", "tail"),
    [
        (161.4476, 1, 1, 0.05),
        (3.32583, 5, 10, 0.05),
        (2.54866, 20, 30, 0.01),
        (1, 400, 400, 0.5),
    ],
)
def test_f_test_p_values_match_published_critical_values(
    f_value, df, residual_df, tail
):
    assert f_test_p_value(f_value, df, residual_df) == pytest.approx(tail, rel=1e-4)


@pytest.mark.parametrize("t_value", [0, 0.01, 1, 1.7, 1.74, -2.5, 7])
def test_t_test_p_values_match_closed_forms(t_value):
    abs_t = abs(t_value)
    assert t_test_p_value(t_value, 1) == pytest.approx(
        1 - 2 * math.atan(abs_t) / math.pi, rel=1e-10
    )
    assert t_test_p_value(t_value, 2) == pytest.approx(
        1 - abs_t / math.sqrt(2 + abs_t**2), rel=1e-10
    )
    assert t_test_p_value(t_value, 10**12) == pytest.approx(
        math.erfc(abs_t / math.sqrt(2)), rel=1e-4
    )


def test_p_values_below_numerical_precision_are_zero():
    assert t_test_p_value(9, 10_000) == 0
