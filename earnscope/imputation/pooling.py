"""Build completed datasets, or a single pooled dataset, from multiply imputed values.

Imputed values are in long format (key, imp, field, num_value, text_value), with one row per
missing cell and imputation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnscope.functions.columns import divide_half_even
from earnscope.functions.terms import literal, quoted
from earnscope.imputation.methods import replicate_per_imputation
from earnscope.operators.clean import with_sql_columns
from earnscope.operators.joins import join_on_key


def extract_imputed_values(
    imputations: DataFrame,
    key: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Unpivot the imputed cells of a chained imputation's output into long format."""
    stack_args = [
        f"{literal(name)}, {quoted(name)}, string(NULL)" for name in numeric_cols
    ]
    stack_args += [
        f"{literal(name)}, int(NULL), {quoted(name)}" for name in categorical_cols
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, num_value, text_value)"
    unpivoted = imputations.selectExpr(quoted(key), "imp", "gaps", stack_expr)
    return unpivoted.filter("array_contains(gaps, field)").drop("gaps")


def deduplicate_imputed_values(
    imputed_values: DataFrame, key: str, fields: Sequence[str], value_col: str
) -> DataFrame:
    """Return the imputed values for ``fields``, dropping rows delivered more than once."""
    return (
        imputed_values.filter(F.col("field").isin(*fields))
        .select(key, "field", "imp", value_col)
        .distinct()
    )


def pool_mean(imputed_values: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Return the exact mean of each cell's imputed integers, rounded half to even."""
    count = F.count("num_value")
    pooled = divide_half_even(F.sum("num_value"), count).cast("int")
    return (
        deduplicate_imputed_values(imputed_values, key, fields, "num_value")
        .groupBy(key, "field")
        .agg(count.alias("n_draws"), pooled.alias("pooled"))
    )


def pool_mode(imputed_values: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Return each cell's most frequent imputed label; ties go to the first in code point order."""
    sort_key = F.struct((-F.col("votes")).alias("against"), "text_value")
    return (
        deduplicate_imputed_values(imputed_values, key, fields, "text_value")
        .groupBy(key, "field", "text_value")
        .agg(F.count("text_value").alias("votes"))
        .groupBy(key, "field")
        .agg(F.sum("votes").alias("n_draws"), F.min(sort_key).alias("winner"))
        .selectExpr("*", "winner.text_value AS pooled", "-winner.against AS n_votes")
        .drop("winner")
    )


def fill_with_pooled_values(
    df: DataFrame,
    imputed_values: DataFrame,
    key: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Fill nulls in ``df`` with pooled imputed values and count the filled cells in ``n_filled``."""
    means = pool_mean(imputed_values, key, numeric_cols).selectExpr(
        quoted(key), "field", "pooled AS num_value"
    )
    modes = pool_mode(imputed_values, key, categorical_cols).selectExpr(
        quoted(key), "field", "pooled AS text_value"
    )
    value_cols = _map_value_columns(numeric_cols, categorical_cols)
    pivot_exprs = [
        F.expr(f"max(if(field = {literal(name)}, {value_col}, NULL))").alias(
            f"_guess_{i}"
        )
        for i, (name, value_col) in enumerate(value_cols.items())
    ]
    pivoted = (
        means.unionByName(modes, allowMissingColumns=True)
        .groupBy(key)
        .agg(*pivot_exprs)
    )
    fill_exprs = {name: f"_guess_{i}" for i, name in enumerate(value_cols)}
    return _fill_nulls(join_on_key(df, pivoted, key=key), fill_exprs).select(
        *df.columns, "n_filled"
    )


def stack_completed_datasets(
    df: DataFrame,
    imputed_values: DataFrame,
    key: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    n_imputations: int,
) -> DataFrame:
    """Stack one copy of ``df`` per ``imp``, with nulls filled from that imputation's values.

    Imputed values are aggregated by key before the join, so rows are shuffled once, not per copy.
    """
    value_cols = _map_value_columns(numeric_cols, categorical_cols)
    pivot_exprs = []
    for i, (name, value_col) in enumerate(value_cols.items()):
        by_imp = ", ".join(
            f"max(if(imp = {imp} AND field = {literal(name)}, {value_col}, NULL))"
            for imp in range(1, n_imputations + 1)
        )
        pivot_exprs.append(F.expr(f"array({by_imp})").alias(f"_guesses_{i}"))
    replicated = replicate_per_imputation(
        join_on_key(df, imputed_values.groupBy(key).agg(*pivot_exprs), key=key),
        n_imputations,
    )
    fill_exprs = {
        name: f"get(_guesses_{i}, imp - 1)" for i, name in enumerate(value_cols)
    }
    return _fill_nulls(replicated, fill_exprs).select("imp", *df.columns, "n_filled")


def _map_value_columns(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> dict[str, str]:
    return dict.fromkeys(numeric_cols, "num_value") | dict.fromkeys(
        categorical_cols, "text_value"
    )


def _fill_nulls(df: DataFrame, fill_exprs: dict[str, str]) -> DataFrame:
    column_exprs = {
        name: f"coalesce({quoted(name)}, {fill})" for name, fill in fill_exprs.items()
    }
    column_exprs["n_filled"] = " + ".join(
        f"int({quoted(name)} IS NULL AND {fill} IS NOT NULL)"
        for name, fill in fill_exprs.items()
    )
    return with_sql_columns(df, column_exprs)
