"""Data profiling: missing values, numeric distributions and category frequencies."""

import functools
import itertools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnscope.functions.columns import divide_half_even
from earnscope.functions.terms import literal, null_count, quoted
from earnscope.operators.clean import nan_to_null, numeric_columns
from earnscope.operators.levels import count_labels
from earnscope.operators.quantiles import (
    FIVE_NUMBER_PROBABILITIES,
    Distribution,
    column_quantiles,
    group_quantiles,
    unpivot_numeric,
)
from earnscope.runtime import create_local_df

LEVEL_PREFIX = "level:"
# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables by column name, prepending ``source_col`` to identify each row's source."""
    tagged_dfs = (
        df.select(F.lit(tag).alias(source_col), "*") for tag, df in tables.items()
    )
    return functools.reduce(DataFrame.unionByName, tagged_dfs)


def row_funnel(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Count the rows remaining and dropped after each successive filter, in a single scan."""
    cumulative_filters = itertools.accumulate(filters.values(), operator.and_)
    counts_df = df.agg(
        F.count("*").alias("n0"),
        *(
            F.count_if(cond).alias(f"n{step}")
            for step, cond in enumerate(cumulative_filters, 1)
        ),
    )
    stack_args = ", ".join(
        f"{step}, {literal(name)}, n{step}, n{step - 1} - n{step}"
        for step, name in enumerate(filters, 1)
    )
    return counts_df.selectExpr(
        f"stack({len(filters)}, {stack_args}) AS (step, step_name, n_rows, n_dropped)"
    )


def count_missing(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (n_rows, field, n_missing) per group and column. Supports streaming DataFrames."""
    map_args = ", ".join(
        f"{literal(name)}, count_if({quoted(name)} IS NULL)" for name in columns
    )
    return (
        nan_to_null(df)
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), F.expr(f"map({map_args})").alias("missing"))
        .select(*by, "n_rows", F.explode("missing").alias("field", "n_missing"))
    )


def missing_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return missing counts and percentages per column, plus an overall ``all_cells`` row."""
    scope = F.explode(F.array("field", F.lit("all_cells"))).alias("field")
    basis_points = divide_half_even(F.col("n_missing") * 10_000, F.col("n_cells"))
    return (
        count_missing(df, columns)
        .select(scope, "n_rows", "n_missing")
        .groupBy("field")
        .agg(F.sum("n_rows").alias("n_cells"), F.sum("n_missing").alias("n_missing"))
        .withColumn("percent_missing", basis_points / 100)
    )


def missing_patterns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per missingness pattern (1 = observed, 0 = missing, in ``columns`` order)."""
    observed_flags = ", ".join(
        f"if({quoted(name)} IS NULL, '0', '1')" for name in columns
    )
    return (
        nan_to_null(df)
        .groupBy(*by, F.expr(f"concat({observed_flags})").alias("pattern"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n_missing_fields", F.length(F.replace("pattern", F.lit("1"))))
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the range, exact quartiles, mean and missing count of each column."""
    rows = [
        (column, dist.n, dist.n_missing, *_summary_stats(dist).values())
        for column, dist in column_quantiles(
            df, columns, FIVE_NUMBER_PROBABILITIES
        ).items()
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "field string, n_values bigint, n_missing bigint, minimum double, q1 double,"
        " median double, mean double, q3 double, maximum double",
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and share of every level of each column, including null."""
    return count_labels(df, columns).withColumn("share", F.col("n_rows") / df.count())


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count of each column, treating missing as one value."""
    # Columns of the same type share a slot, which keeps rows narrow and preserves value types.
    dtypes = dict(df.select(*columns).dtypes)
    slots = {
        dtype: f"slot_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    stack_args = ", ".join(
        f"{i}, "
        + ", ".join(
            quoted(name) if dtype == dtypes[name] else "NULL" for dtype in slots
        )
        for i, name in enumerate(columns)
    )
    distinct_df = (
        nan_to_null(df)
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (index, {', '.join(slots.values())})"
        )
        .distinct()
        .selectExpr(
            "index",
            "1L AS n",
            f"{null_count(slots.values())} = {len(slots)} AS missing",
        )
    )
    zero_counts = [(i, 0, False) for i in range(len(columns))]
    return (
        distinct_df.union(
            create_local_df(df.sparkSession, zero_counts, distinct_df.schema)
        )
        .groupBy(F.expr(f"get({literal(columns)}, index) AS field"))
        .agg(F.sum("n").alias("n_distinct"), F.bool_or("missing").alias("has_missing"))
    )


def approx_distinct_counts(
    df: DataFrame, by: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each column set per group, using HyperLogLog."""

    def estimate_distinct(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so also hash null flags to record which columns were null.
        row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
        return F.hll_sketch_estimate(F.hll_sketch_agg(row_hash, HLL_PRECISION))

    estimates = (
        estimate_distinct(columns).alias(name) for name, columns in column_sets.items()
    )
    return nan_to_null(df).groupBy(by).agg(F.count("*").alias("n_rows"), *estimates)


def approx_group_quantiles(
    df: DataFrame, by: str, column: str, parts: int, rank_error: float
) -> DataFrame:
    """Return per-group cut points for ``parts`` equal-frequency bins, within ``rank_error``."""
    probabilities = [i / parts for i in range(1, parts)]
    # Target half the allowed error to leave headroom for merging the per-task sketches.
    quantiles = F.percentile_approx(column, probabilities, round(2 / rank_error))
    return (
        df.groupBy(by)
        .agg(F.count(column).alias("n_rows"), quantiles.alias("cuts"))
        .select(by, "n_rows", F.posexplode("cuts").alias("index", "value"))
        .select(by, (F.col("index") + 1).alias("cut"), "n_rows", "value")
    )


def describe(df: DataFrame, by: str, always: Sequence[str] = ()) -> DataFrame:
    """Summarize all other columns per low-cardinality ``by`` group, as (field, statistic, figure).

    Every column gets a missing count. Numeric columns also get their range, quartiles and mean, and
    categorical columns their level counts. Groups in ``always`` are included even if they are empty.
    """
    columns = [name for name in df.columns if name != by]
    numeric_cols = numeric_columns(df)
    categorical_cols = [name for name in columns if name not in numeric_cols]
    value_sql = {name: quoted(name) for name in numeric_cols}
    value_sql.update(
        {name: f"if({quoted(name)} IS NULL, NULL, 0)" for name in categorical_cols}
    )

    distributions = {
        (group, name): Distribution() for group in always for name in columns
    }
    distributions.update(
        group_quantiles(
            unpivot_numeric(df, value_sql, [by]),
            [by, "field"],
            FIVE_NUMBER_PROBABILITIES,
        )
    )
    rows = []
    for (group, name), dist in distributions.items():
        stats = {
            "n_missing": float(dist.n_missing),
            **(_summary_stats(dist) if name in numeric_cols else {}),
        }
        rows.extend((group, name, *stat) for stat in stats.items())
    schema = f"{quoted(by)} string, field string, statistic string, figure double"
    stats_df = create_local_df(df.sparkSession, rows, schema)
    if not categorical_cols:
        return stats_df
    counts_df = count_labels(df, categorical_cols, [by]).filter(
        F.col("label").isNotNull()
    )
    statistic = F.concat(F.lit(LEVEL_PREFIX), "label")
    return stats_df.union(
        counts_df.select(by, "field", statistic, F.col("n_rows").cast("double"))
    )


def profile_missing_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the rows where each column is null, to assess whether it is missing at random."""
    missing_df = union_tables(
        {name: df.filter(F.isnull(name)) for name in columns}, "missing_field"
    )
    return describe(missing_df, "missing_field").filter(F.col("figure").isNotNull())


def compare_descriptions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the :func:`describe` statistics for two versions of a table, side by side."""
    sides = {"figure_before": before_df, "figure_after": after_df}
    stats_df = describe(union_tables(sides, "side"), "side", always=list(sides))
    default_count = F.when(F.col("statistic").startswith(LEVEL_PREFIX), 0.0)
    return stats_df.groupBy("field", "statistic").agg(
        *(
            F.coalesce(
                F.max(F.when(F.col("side") == side, F.col("figure"))), default_count
            ).alias(side)
            for side in sides
        )
    )


def category_shift(
    train_df: DataFrame,
    test_df: DataFrame,
    columns: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compare train and test missing rates and level shares, flagging levels unseen in training."""
    combined_df = union_tables(
        {"train": train_df.select(*columns), "test": test_df.select(*columns)}, "side"
    )
    missing_df = count_missing(combined_df, columns, ["side"]).select(
        "side",
        "field",
        F.lit("missing").alias("category"),
        F.col("n_missing").alias("n"),
    )
    zero_counts = [("train", name, "missing", 0) for name in columns]
    levels_df = count_labels(combined_df, categorical_cols, ["side"]).filter(
        F.col("label").isNotNull()
    )
    counts_df = missing_df.union(
        create_local_df(combined_df.sparkSession, zero_counts, missing_df.schema)
    ).union(
        levels_df.select(
            "side", "field", F.concat(F.lit(LEVEL_PREFIX), "label"), "n_rows"
        )
    )

    def count_rows(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(
            f"n_{side}"
        )

    return (
        counts_df.groupBy("field", "category")
        .agg(count_rows("train"), count_rows("test"))
        .withColumns(
            {
                "train_share": F.try_divide("n_train", F.lit(train_df.count())),
                "test_share": F.try_divide("n_test", F.lit(test_df.count())),
                "unseen": (F.col("category") != "missing") & (F.col("n_train") == 0),
            }
        )
    )


def top_levels(
    df: DataFrame, columns: Sequence[str], outcome: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` levels of each column, ranked by mean outcome."""
    string_cols = [F.col(name).cast("string").alias(name) for name in columns]
    # Round so that floating-point summation order cannot break ties between equal means.
    rank_window = Window.partitionBy("field").orderBy(
        F.round("mean", 4).desc(), "label"
    )
    return (
        df.unpivot([outcome], string_cols, "field", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("field", "label")
        .agg(F.count("*").alias("n_rows"), F.avg(outcome).alias("mean"))
        .select(
            "field",
            F.row_number().over(rank_window).alias("place"),
            "label",
            "n_rows",
            "mean",
        )
        .filter(F.col("place") <= top_n)
    )


def pair_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute equal-width 2D histograms for all column pairs; self-pairs give 1D histograms."""
    min_max_exprs = (
        f"{agg}(double({quoted(name)}))" for name in columns for agg in ("min", "max")
    )
    ranges = itertools.batched(df.selectExpr(*min_max_exprs).first(), 2)
    bin_exprs = []
    for name, (low, high) in zip(columns, ranges):
        bin_index = "0"
        if low != high:
            bin_index = f"floor({bins} * ({quoted(name)} - {literal(low)}) / {literal(high - low)})"
        bin_exprs.append(f"int(least({bin_index}, {bins - 1})) AS {quoted(name)}")
    pairs = [
        f"{literal(first)}, {literal(second)}, {quoted(first)}, {quoted(second)}"
        for first, second in itertools.combinations_with_replacement(columns, 2)
    ]
    group_keys = ["field_a", "field_b", "bin_a", "bin_b"]
    return (
        df.selectExpr(*bin_exprs)
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(group_keys)})"
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_rows"))
    )


def _summary_stats(dist: Distribution) -> dict[str, float | None]:
    minimum, q1, median, q3, maximum = map(dist.quantile, FIVE_NUMBER_PROBABILITIES)
    return {
        "min": minimum,
        "q1": q1,
        "median": median,
        "mean": dist.mean,
        "q3": q3,
        "max": maximum,
    }
