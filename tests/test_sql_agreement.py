"""Test that each Spark query with a DuckDB reference query returns the same results."""

from importlib import resources

import pytest

from earnscope.plans import named_queries
from tests.support import assert_same_rows, run_sql

SQL_DIR = resources.files("earnscope.plans") / "sql"
QUERY_NAMES = [name for name in named_queries() if (SQL_DIR / f"{name}.sql").is_file()]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = named_queries()[name](spark, data_dir)
    expected_columns, expected_rows = run_sql(name, data_dir)
    assert result_df.columns == expected_columns
    assert expected_rows
    assert_same_rows(result_df.collect(), expected_rows)
