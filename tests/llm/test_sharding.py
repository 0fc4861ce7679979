"""Tests for assigning documents to contiguous, size-balanced shards and writing them."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earnscope.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import edge_case_rows, generate_text, table


def in_shard_order(assignment, n_shards):
    rows = sorted(assignment.collect(), key=lambda row: (row.shard, row.slot))
    mean_size = sum(row.size for row in rows) / n_shards
    max_doc_size = max(row.size for row in rows)
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max_doc_size
    return rows


def test_shards_are_contiguous_id_ranges_balanced_by_size(spark, many_tasks, tmp_path):
    docs = table(spark, [(i, generate_text(i % 50, i)) for i in range(500)])
    assignment = assign_shards(docs, 7)
    rows = in_shard_order(assignment, 7)
    assert [row.doc_id for row in rows] == list(range(500))

    write_shards(docs, assignment, str(tmp_path / "shards"))
    for shard in range(7):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written = pq.read_table(files, partitioning=None)
        assert written.column_names == docs.columns
        assert written["doc_id"].to_pylist() == [
            row.doc_id for row in rows if row.shard == shard
        ]


@pytest.mark.parametrize("whole_groups", [False, True])
@pytest.mark.parametrize("longest", [5, 900])
def test_assignment_matches_sequential_reference_regardless_of_size_skew(
    spark, many_tasks, whole_groups, longest
):
    texts = {
        i: "hot " * 20 if i % 3 == 0 else generate_text(5, i % 50) for i in range(600)
    }
    texts[600] = generate_text(longest, "last")
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    total_size, offset, expected = sum(len(text) + 16 for text in texts.values()), 0, []
    for text, doc_ids in groups.items():
        for chunk in [doc_ids] if whole_groups else [[doc_id] for doc_id in doc_ids]:
            size = len(chunk) * (len(text) + 16)
            expected += [
                (doc_id, int((offset + size / 2) * 9 / total_size)) for doc_id in chunk
            ]
            offset += size

    docs = table(spark, texts.items())
    actual = assign_shards(docs, 9, group=F.col("text"), whole_groups=whole_groups)
    assert (
        actual.orderBy("shard", "slot").select("doc_id", "shard").collect() == expected
    )


def test_write_preserves_duplicate_rows_and_replaces_shard_column(spark, tmp_path):
    docs = table(spark, edge_case_rows()).withColumn("shard", F.lit("extra"))
    write_shards(docs, assign_shards(docs, 3), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:2] for row in written) == Counter(edge_case_rows())
    assert {row.shard for row in written} == {0, 1, 2}


def test_assigns_a_slot_to_every_edge_case_row(spark):
    rows = in_shard_order(
        assign_shards(table(spark, edge_case_rows()), 40, group=F.col("text")), 40
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    )
