"""Tests for the corpus queries and pipeline on the sample corpus and on empty tables."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from earnscope.llm import queries
from earnscope.llm.token_store import TokenStore
from earnscope.sources.tables import table_path
from tests.llm.corpora import edge_case_rows, generate_text, table

TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
LEADING_COLUMNS = {
    queries.simhash_groups: "doc_id long, fingerprint string, component_id long",
    queries.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.repeated_substrings: (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ),
    queries.deduplicated_lines: "doc_id long, text string, n_lines long, n_removed long",
    queries.benchmark_contamination: "doc_id long, contaminated boolean, item_ids array<long>",
    queries.balanced_shards: (
        "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int"
    ),
    queries.embedding_groups: "vec_id long, n_links long, component_id long, kept boolean",
    queries.stored_tokens: TOKEN_SCHEMA,
    queries.source_mix: "doc_id long, size long, source_size long, target double, taken long",
    queries.archived_pages: (
        "page_id long, payload_bytes long, payload_digest string, record_type string,"
        " refers_to long"
    ),
    queries.infilled_documents: (
        "doc_id long, n long, form string, prefix_chars long, middle_chars long,"
        " output_sha256 string, restored_sha256 string"
    ),
    queries.packed_pieces: (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
        " offset long"
    ),
    corpus_pipeline.run: TOKEN_SCHEMA,
}


@pytest.fixture(scope="module")
def documents(sample_dir):
    rows = pq.read_table(table_path(sample_dir, "documents")).to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def leaking(sample_dir, documents):
    items = pq.read_table(table_path(sample_dir, "benchmark"))["text"].to_pylist()
    texts = {key: row["text"].casefold() for key, row in documents.items()}
    return {
        key
        for key, text in texts.items()
        if any(item.casefold() in text for item in items)
    }


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty corpus")
    for name in ("documents", "benchmark", "embeddings", "pages"):
        pq.write_table(
            pq.read_table(table_path(sample_dir, name))[:0], table_path(data_dir, name)
        )
    return str(data_dir)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_dir, query):
    result = query(spark, empty_dir)
    expected = StructType.fromDDL(LEADING_COLUMNS[query])
    assert result.schema[: len(expected)].simpleString() == expected.simpleString()
    assert result.collect() == []


def test_identical_texts_share_fingerprint_and_group(spark, sample_dir, documents):
    rows = queries.simhash_groups(spark, sample_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    assignments = {(documents[doc_id]["text"], *values) for doc_id, *values in rows}
    assert (
        len(assignments) == len({row["text"] for row in documents.values()}) < len(rows)
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, documents):
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    expected = {key for key in documents if zlib.crc32(b"%d" % key) % 4 == 2}
    assert {row.doc_id for row in held_out} == expected
    is_correct = [row.lang_pred == documents[row.doc_id]["lang"] for row in held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_flags_exactly_the_contaminated_documents(spark, sample_dir, leaking):
    flagged = queries.benchmark_contamination(spark, sample_dir).filter("contaminated")
    assert leaking and {row.doc_id for row in flagged.collect()} == leaking


def test_repeated_passage_over_fifty_words_is_flagged_even_if_not_removed(
    spark, tmp_path
):
    passages = {
        n: " ".join(f"w{n + i:04}" for i in range(0, 99 * n, 99)) for n in (45, 55, 80)
    }
    rows = [
        (n + i, f"{generate_text(40, n + i)}\n{passages[n]}")
        for n in passages
        for i in (0, 1)
    ]
    table(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    result = queries.repeated_substrings(spark, str(tmp_path)).filter("doc_id % 5 = 0")
    actual = (
        result.orderBy("doc_id").select("has_repeated_passage", "n_spans").collect()
    )
    assert actual == [(False, 0), (True, 0), (True, 1)]


def test_pipeline_applies_each_stage_once(
    spark, sample_dir, output, documents, leaking
):
    corpus_pipeline.run(spark, sample_dir, output.folder)
    results = [output.read(name).collect() for name, _ in corpus_pipeline.STAGES]
    assert (
        corpus_pipeline.run(spark, sample_dir, output.folder).collect() == results[-1]
    )
    assert all(
        row.asDict() == documents[row.doc_id] for rows in results[:-1] for row in rows
    )

    identified, deduped, clean, mixed, stored = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert len(identified) >= 0.98 * len(documents)
    assert (
        len({documents[key]["text"] for key in deduped})
        == len(deduped)
        < len(identified)
    )
    assert clean.keys() == deduped.keys() - leaking
    assert (
        mixed.keys() < clean.keys()
        and set(mixed.values()) == {1, 2, 3}
        and stored == mixed
    )
    entry = results[-1][0]
    assert (
        len(TokenStore.open(spark, entry.store).get(entry.doc_id, entry.copy))
        == entry.n_tokens
    )


def test_all_stages_handle_edge_case_rows(spark, sample_dir, output):
    rows = [
        (*row, None if i % 3 else "aa", None) for i, row in enumerate(edge_case_rows())
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lang string, source string")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = output.write(name, stage(spark, docs, sample_dir))
    stored = Counter(row.doc_id for row in docs.collect())
    assert stored == Counter([None, -(2**63), 9004, 9005, 9006, 9007])
