"""Column selection, type casting and row filtering for raw tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from earnscope.functions.columns import is_finite
from earnscope.functions.csv_text import parse_as
from earnscope.functions.terms import quoted


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise :class:`MissingColumnsError` listing any of ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def select_columns(
    df: DataFrame, columns: Sequence[str], table_name: str = "The table"
) -> DataFrame:
    """Select ``columns`` in the given order, raising an error if any is missing."""
    require_columns(df, columns, table_name)
    return df.selectExpr(*map(quoted, columns))


def select_column_range(
    df: DataFrame, first: str, last: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select columns ``first`` through ``last``, except ``exclude`` (usually baseline levels)."""
    require_columns(df, [first, last, *exclude])
    names = df.columns
    column_range = names[names.index(first) : names.index(last) + 1]
    return select_columns(df, [name for name in column_range if name not in exclude])


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    return select_columns(df, numeric_columns(df))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns defined by SQL expressions, in a single projection."""
    columns = {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    if columns.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *columns.values())
    return df.selectExpr(
        *({name: quoted(name) for name in df.columns} | columns).values()
    )


def cast_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string columns to double; unparseable and non-finite values become null."""
    return df.withColumns(
        {name: parse_as(F.col(name), DoubleType()) for name in columns}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that missing values have a single representation."""
    float_cols = [
        field.name
        for field in df.schema
        if field.dataType in (DoubleType(), FloatType())
    ]
    return with_sql_columns(
        df,
        {
            name: f"if(isnan({quoted(name)}), NULL, {quoted(name)})"
            for name in float_cols
        },
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all ``columns`` are non-null, suitable for Parquet pushdown."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def complete_cases(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(all_not_null(df.columns if columns is None else columns))


def drop_missing_target(df: DataFrame, target_col: str) -> DataFrame:
    """Keep rows with a finite target. Targets are never imputed, as that would bias models."""
    return df.filter(is_finite(target_col))


def drop_sentinel(df: DataFrame, column: str, sentinel: int | str) -> DataFrame:
    """Drop rows where ``column`` is null or equals ``sentinel``, the code for "unknown"."""
    return df.filter(F.col(column) != sentinel)


def conditional_fill(
    df: DataFrame, column: str, value: float | str, condition: Column
) -> DataFrame:
    """Fill nulls in ``column`` with ``value``, only in rows that satisfy ``condition``."""
    current = F.col(column)
    return df.withColumn(
        column, F.when(condition & current.isNull(), value).otherwise(current)
    )
