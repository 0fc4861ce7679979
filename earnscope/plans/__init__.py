"""Predefined queries over a data directory.

Every public function in these modules takes a session and the directory containing the study's
Parquet tables, and returns a DataFrame. Queries that persist output write to a new subdirectory of
the session's shared directory; use :mod:`earnscope.jobs` to choose the output location.

``sql/`` contains DuckDB SQL equivalents of many queries, under the same names. They document the
expected output, and the tests compare the two implementations.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL for the named query. It expects views named after the tables."""
    sql_dir = resources.files(__name__) / "sql"
    shared_sql, query_sql = (
        (sql_dir / f"{stem}.sql").read_text("utf-8") for stem in ("study_rows", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
