"""Outcome gaps between a group and the rest of the population."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.functions.terms import quoted
from earnscope.operators.quantiles import column_quantiles
from earnscope.runtime import create_local_df

CELL_TOTAL_COLUMNS = ("n_group", "n_others", "sum_group", "sum_others")


def aggregate_cell_totals(
    df: DataFrame,
    cell_columns: Sequence[str],
    in_group: Column,
    outcome: Column,
    row_weight: Column | None = None,
) -> DataFrame:
    """Aggregate row counts and outcome sums per cell, for the group and for all other rows.

    ``row_weight`` is a frequency weight; -1 retracts an earlier contribution.
    """
    row_weight = F.lit(1) if row_weight is None else row_weight
    is_member = in_group.cast("int")
    weights = {"group": row_weight * is_member, "others": row_weight * (1 - is_member)}
    return df.groupBy(*cell_columns).agg(
        *(F.sum(weight).alias(f"n_{side}") for side, weight in weights.items()),
        *(
            F.sum(weight * outcome).alias(f"sum_{side}")
            for side, weight in weights.items()
        ),
    )


def gaps_from_cells(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the raw gap in mean outcome and the adjusted (within-cell) gap.

    Cells are weighted by ``n_group * n_others / (n_group + n_others)``, which makes the adjusted
    gap the group's coefficient in a regression with one fixed effect per cell.
    """
    n_group, n_others, sum_group, sum_others = (
        F.col(name).cast("double") for name in CELL_TOTAL_COLUMNS
    )
    gap = F.try_divide(sum_group, n_group) - F.try_divide(sum_others, n_others)
    weight = F.try_divide(n_group * n_others, n_group + n_others)
    totals_df = cells_df.groupBy(*by).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in CELL_TOTAL_COLUMNS),
        F.count(gap).alias("n_cells"),
        F.try_divide(F.sum(weight * gap), F.sum(weight)).alias("adjusted_gap"),
    )
    return totals_df.select(
        *by, "n_group", "n_others", "n_cells", gap.alias("raw_gap"), "adjusted_gap"
    )


def percentiles_by_group(
    df: DataFrame, outcome: str, groups: Mapping[str, Column]
) -> DataFrame:
    """Return the outcome's exact percentiles by group, with one row per ``pct`` from 0 to 100."""
    values_df = df.select(
        *(F.when(cond, F.col(outcome)).alias(name) for name, cond in groups.items())
    )
    distributions = column_quantiles(
        values_df, list(groups), [pct / 100 for pct in range(101)]
    )
    rows = [
        (pct, *(d.quantile(pct / 100) for d in distributions.values()))
        for pct in range(101)
    ]
    schema = ", ".join(["pct int", *(f"{quoted(name)} double" for name in groups)])
    return create_local_df(df.sparkSession, rows, schema)


def group_trends(
    df: DataFrame, by: str, predictors: Sequence[str], outcome: str
) -> DataFrame:
    """Fit a simple linear regression of the outcome on each predictor, within each group."""
    return (
        df.unpivot([by, outcome], list(predictors), "predictor", "x")
        .dropna()
        .groupBy(by, "predictor")
        .agg(
            F.count("*").alias("n_rows"),
            F.regr_slope(outcome, "x").alias("slope"),
            F.regr_intercept(outcome, "x").alias("intercept"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
        )
    )
