"""Tests for prefix sums, salted joins, connected components and atomic file writes."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from earnscope.llm.components import connected_components
from earnscope.llm.files import create_file, read_at
from earnscope.llm.prefix_sums import with_prefix_sums
from earnscope.llm.skew import salted_join
from earnscope.runtime import create_local_df
from tests.llm.corpora import reference_components


def test_prefix_sums_continue_across_partitions_and_batches(spark, many_tasks):
    sum_exprs = {"before": F.col("id") % 7, "rank": F.lit(1)}
    actual = (
        with_prefix_sums(spark.range(100_000), ["id"], sum_exprs)
        .toArrow()
        .sort_by("id")
    )
    assert actual["rank"].to_pylist() == list(range(100_000))
    assert actual["before"].to_pylist() == [
        0,
        *accumulate(i % 7 for i in range(99_999)),
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(9_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    lookup_df = create_local_df(
        spark, [(0, "hot"), (1, "rare")], "key bigint, value string"
    )
    joined_df = salted_join(skewed_df.hint("merge"), lookup_df, ["key"], ["id"])
    actual = joined_df.select("value", F.spark_partition_id()).collect()
    assert Counter(value for value, _ in actual) == {
        "hot": 3_000,
        "rare": 1,
        None: 5_999,
    }
    assert (
        max(
            Counter(
                partition_id for value, partition_id in actual if value == "hot"
            ).values()
        )
        <= 1_500
    )


def test_connected_components_span_partitions(spark, many_tasks):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    path_edges = pairwise(nodes[:40])
    star_edges = ((1_000, node) for node in nodes[40:300])
    edges = [
        *path_edges,
        *star_edges,
        *zip(nodes[300::2], nodes[301::2]),
        (nodes[0], nodes[0]),
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(5), 120
    )
    expected = reference_components([1_000, *nodes], edges)
    assert sorted(result_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_failed_write_leaves_no_visible_file(tmp_path):
    path = str(tmp_path / "shard.bin")
    with pytest.raises(RuntimeError), create_file(path) as file:
        file.write(b"half")
        raise RuntimeError("made-up failure")
    assert not list(tmp_path.glob("[!.]*"))
    with create_file(path) as file:
        file.write(b"whole")
    assert read_at(path, 1, 3) == b"hol" and len(list(tmp_path.glob("[!.]*"))) == 1
