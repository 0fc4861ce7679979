"""Tests that fill-in-the-middle splits match a regex reference and are reversible."""

import hashlib
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earnscope.llm.infilling import Sentinels, fill_in_middle, restore_original_text
from earnscope.llm.text_units import UnitIndex
from tests.llm.corpora import edge_case_rows, generate_text, table

PATTERNS = {"token": "[A-Za-z]+|[^A-Za-z]", "character": "(?s)."}
# Covers the boundaries of the ASCII letter ranges and code points of every UTF-8 byte length.
TEXTS = st.lists(
    st.text("@AZ[`az{ \n\x00\x7fÁáÚ語🙂", max_size=40) | st.text(), max_size=6
)


def reference_infill(
    doc_id, text, fim_percent=90, spm_percent=20, seed=1, unit="token", sentinels="PSM"
):
    text, (p, s, m) = text or "", (f"<{sentinel}>" for sentinel in sentinels)
    units = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or p in text or s in text or m in text or draws[2] % 100 >= fim_percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if draws[3] % 100 < spm_percent:
        form = "spm"
        output = s + suffix + p + prefix + m + middle
    else:
        form = "psm"
        output = p + prefix + s + suffix + m + middle
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def make_test_rows():
    rows = [(i, generate_text(i % 30, i).replace("o", "ö語")) for i in range(300)]
    rows += enumerate(["a<P>b", "<S>", "x<M>", "<<P<M<S", "P>S>M><"] * 12, 1_000)
    return rows + edge_case_rows()


@pytest.mark.parametrize("unit", PATTERNS)
@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_unit_boundaries_match_regex(unit, texts):
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    index = UnitIndex(np.frombuffer("".join(texts).encode(), np.uint8), offsets, unit)
    units_per_text = [re.findall(PATTERNS[unit], text) for text in texts]
    assert index.counts.tolist() == list(map(len, units_per_text))
    boundaries = [
        list(accumulate((len(u.encode()) for u in units), initial=0))
        for units in units_per_text
    ]
    for count in range(max(index.counts, default=0) + 1):
        counts = np.minimum(index.counts, count)
        assert index.bytes_of_first(counts).tolist() == [
            b[k] for b, k in zip(boundaries, counts)
        ]


def test_output_matches_reference_and_round_trips(spark):
    rows = make_test_rows()
    result_df = fill_in_middle(
        table(spark, rows).selectExpr("*", "1 AS form", "2 AS cuts", "3 AS n")
    )
    actual = result_df.select(
        "*", restore_original_text(F.col("output"), F.col("form"))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_infill(*row) for row in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)


def test_rates_seed_unit_and_sentinels_are_configurable(spark):
    rows = make_test_rows()
    sentinels = Sentinels("<a>", "<b>", "<c>")
    docs_df = table(spark, rows, "`the.id` bigint, bytes string")
    result_df = fill_in_middle(
        docs_df, "the.id", "bytes", 50, 70, 8, "character", sentinels
    )
    actual = result_df.select(
        "*", restore_original_text(F.col("output"), F.col("form"), sentinels)
    ).collect()
    expected = (reference_infill(*row, 50, 70, 8, "character", "abc") for row in rows)
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_plan_evaluates_udf_once_without_shuffle(spark, sample_dir):
    result_df = fill_in_middle(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("find_cuts(") == 1


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<M>"), ("", "b", "c"), ("aa", "b", "c")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinel"):
        Sentinels(*marks)
