"""Tests that data mixing meets its targets using full epochs, then quality-weighted sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earnscope.llm.mixing import (
    apply_mix,
    weights_by_name,
    plan_mix,
    prose_weight,
    round_robin_weights,
)
from tests.llm.corpora import edge_case_rows, generate_text, table

SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_budget_from_capped_sources(spark, many_tasks):
    # In code point order the weights are B=5, a=2, é=1 and null=5. Source B hits its cap
    # immediately; source a hits it only after receiving its share of B's excess.
    sources = ["B"] * 10 + ["a"] * 60 + ["é"] * 630 + [None] * 300
    docs_df = table(
        spark,
        [(i, generate_text(10, i), source) for i, source in enumerate(sources)],
        SCHEMA,
    )
    rows = plan_mix(docs_df, round_robin_weights([5, 2, 1]), F.lit(1)).collect()
    targets = {"B": 300, "a": 1_800, "é": 7_900 / 6, None: 7_900 * 5 / 6}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, expected_copies in {
        "B": {3},
        "a": {3},
        "é": {0, 1},
        None: {2, 3},
    }.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 5


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = table(
        spark, [(i, "word", "ab"[i >= 4_000]) for i in range(4_010)], SCHEMA
    )
    quality = F.array(F.lit(1.0), F.lit(4.0), F.lit(float("nan")), F.lit(None))[
        F.col("doc_id") % 4
    ]
    rows, repartitioned_rows = (
        sorted(
            plan_mix(
                df, weights_by_name({"a": 1}), quality, budget_share=0.06
            ).collect()
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    sample_counts = Counter(row.doc_id % 4 for row in rows if row.copies)
    assert rows == repartitioned_rows and not any(
        row.copies for row in rows if row.source == "b"
    )
    assert (
        set(sample_counts) == {0, 1} and 2.5 < sample_counts[1] / sample_counts[0] < 5.5
    )


def test_mix_matches_sequential_sampling_with_same_keys(spark, many_tasks):
    docs_df = table(
        spark,
        [(i, generate_text(1 + i % 40, i), "abbccc"[i % 6]) for i in range(600)],
        SCHEMA,
    )
    rows = plan_mix(
        docs_df, round_robin_weights([4, 4, 3]), 1 + F.col("doc_id") % 7, seed=5
    ).collect()

    def sampling_key(row):
        hash_value = xxh64_intdigest(
            (5).to_bytes(4, "little"), xxh64_intdigest(row.tag, 42)
        )
        return -math.log(hash_value / 2**64) / (1 + row.doc_id % 7)

    for source, weight in {"a": 4, "b": 4, "c": 3}.items():
        remaining_budget = sum(row.size for row in rows) * weight / 11
        expected_copies = Counter()
        for row in 3 * sorted(
            (row for row in rows if row.source == source), key=sampling_key
        ):
            expected_copies[row.doc_id] += row.size / 2 < remaining_budget
            remaining_budget -= row.size
        assert {row.doc_id: row.copies for row in rows if row.source == source} == dict(
            expected_copies
        )


def test_downsamples_low_quality_texts(spark):
    def make_text(i):
        # The last two variants are synthetic low-quality text: symbol-heavy, and one repeated word.
        return [
            generate_text(99, i),
            generate_text(99, i),
            generate_text(99, i).replace(" ", "$$ "),
            f"w{i} " * 99,
        ][i % 4]

    docs_df = table(spark, [(i, make_text(i), "a") for i in range(800)], SCHEMA)
    plan_df = plan_mix(
        docs_df,
        weights_by_name({"a": 1}),
        prose_weight(F.col("text")),
        budget_share=0.2,
    )
    sample_counts = Counter(
        row.doc_id % 4 for row in plan_df.filter("copies > 0").collect()
    )
    assert (
        sample_counts.total() == 160
        and max(sample_counts[2], sample_counts[3]) < sample_counts[0] / 8
    )


def test_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (doc_id, text, "long" if doc_id == 9005 else None)
        for doc_id, text in edge_case_rows()
    ]
    docs_df = table(spark, [*rows, (1, "", "empty")], SCHEMA)
    plan_df = plan_mix(
        docs_df, round_robin_weights([5, 2, 1]), prose_weight(F.col("text"))
    )
    plan_rows = plan_df.collect()
    mixed_df = apply_mix(docs_df, plan_df)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len((text or "").split())) for doc_id, text, *_ in docs_df.collect()
    )
    assert {row.source: row.copies for row in plan_rows} == {
        "empty": 0,
        "long": 1,
        None: 3,
    }
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(
        row for row in rows for _ in range(1 if row[2] else 3)
    )
