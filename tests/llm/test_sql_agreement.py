"""Parity tests between the Spark corpus queries and their DuckDB SQL equivalents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earnscope.llm import plain_sql, queries
from earnscope.sources.tables import table_path
from tests.llm.corpora import edge_case_rows, generate_text

STATEMENTS = {
    queries.repeated_substrings: plain_sql.REPEATED_SUBSTRINGS_SQL,
    queries.deduplicated_lines: plain_sql.DEDUPLICATED_LINES_SQL,
    queries.archived_pages: plain_sql.ARCHIVED_PAGES_SQL,
    queries.infilled_documents: plain_sql.INFILLED_DOCUMENTS_SQL,
}
TABLES = {"documents": ("doc_id", "text"), "pages": ("page_id", "html")}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Write the sample corpus plus edge-case rows and synthetic duplicates to a temp directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    menu = "home\n\n about \nshop\n"
    extra_rows = [
        *edge_case_rows(),
        (9101, menu),
        (9102, menu),
        (9103, f"{generate_text(9, 1)}\n{menu * 60}end"),
    ]
    for name, columns in TABLES.items():
        sample = pq.read_table(table_path(sample_dir, name))
        rows = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in extra_rows], sample.schema
        )
        pq.write_table(pa.concat_tables([sample, rows]), table_path(data_dir, name))
    return str(data_dir)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_duckdb_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(corpus_dir, name)).create_view(name)
        result = connection.sql(STATEMENTS[query])
        columns = result.columns
        expected = [dict(zip(columns, row)) for row in result.fetchall()]
    actual = query(spark, corpus_dir).select(columns).toArrow().to_pylist()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
