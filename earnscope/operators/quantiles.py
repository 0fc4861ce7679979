"""Exact quantiles and order statistics without sorting or shuffling rows.

Spark's exact ``percentile`` gathers all distinct values of a group in one task. Here a histogram
locates the bucket of each target position, and further histograms refine only those buckets until
the position is a bucket's minimum or maximum. Each histogram is one scan with a map-side
aggregate, so ties and skew add no cost; two passes resolve a million values and four a trillion.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnscope.functions.terms import literal, quoted
from earnscope.runtime import create_local_df

QUARTILES = (0.25, 0.5, 0.75)
FIVE_NUMBER_PROBABILITIES = (0, *QUARTILES, 1)

# The first histogram is logarithmic: at most 182,000 buckets cover every double.
COARSE_BUCKETS_PER_E_FOLD = 128
FINE_BUCKETS = 4_096
# Bucket budget shared by all search ranges; requesting many positions takes more passes.
MAX_TOTAL_FINE_BUCKETS = 2**18


@dataclass
class Distribution:
    """Counts, mean, standard deviation and selected order statistics of one group."""

    n: int = 0
    n_missing: int = 0
    mean: float | None = None
    deviation: float | None = None
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return the quantile, linearly interpolated at position ``probability * (n - 1)``."""
        if not self.n:
            return None
        position = _quantile_position(probability, self.n)
        low = self.at[math.floor(position)]
        high = self.at[math.ceil(position)]
        if low == high or math.isinf(low):
            return float(low)
        return low + (high - low) * float(position % 1)


class _SearchRange(NamedTuple):
    """A range of one group's values that still contains unresolved positions."""

    group: tuple
    coarse: int
    low: float
    high: float
    n_below: int
    positions: list[int]


def unpivot_numeric(
    df: DataFrame, expressions: Mapping[str, str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named SQL expressions into (field, value) rows, converting NaN to null."""
    stack_args = ", ".join(
        f"{literal(name)}, nanvl(double({sql}), NULL)"
        for name, sql in expressions.items()
    )
    return df.selectExpr(
        *map(quoted, id_columns),
        f"stack({len(expressions)}, {stack_args}) AS (field, value)",
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    """Return each column's distribution, with the order statistics for ``probabilities``."""
    long_df = unpivot_numeric(df, {column: quoted(column) for column in columns})
    distributions = group_quantiles(long_df, ["field"], probabilities)
    return {column: distributions.get((column,), Distribution()) for column in columns}


def group_quantiles(
    df: DataFrame, group_by: Sequence[str], probabilities: Sequence[float]
) -> dict[tuple, Distribution]:
    """Return the distribution of ``value`` per group, resolved at ``probabilities``.

    The grouping columns must have low cardinality.
    """

    def get_bounding_positions(n: int) -> list[int]:
        positions = (
            [_quantile_position(probability, n) for probability in probabilities]
            if n
            else []
        )
        return [*map(math.floor, positions), *map(math.ceil, positions)]

    return order_statistics(
        df,
        group_by,
        lambda sizes: {group: get_bounding_positions(n) for group, n in sizes.items()},
    )


def order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    select_positions: Callable[[dict[tuple, int]], Mapping[tuple, Iterable[int]]],
) -> dict[tuple, Distribution]:
    """Find the ``value`` at selected zero-based sorted positions in each group.

    ``select_positions`` maps group sizes to target positions. Histograms are collected to the
    driver, so group keys must be non-null and inherently low-cardinality (columns, models, strata).
    """
    value = F.col("value")
    scaled = (
        F.signum(value)
        * F.log1p(F.abs(value.cast("double")))
        * COARSE_BUCKETS_PER_E_FOLD
    )
    df = df.select(*group_by, value, F.floor(scaled).alias("coarse"))
    range_aggs = [
        F.count("*").alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    moment_aggs = [F.avg(value).alias("mean"), F.var_pop(value).alias("variance")]

    histograms = _collect_histograms(
        df.groupBy(*group_by, "coarse").agg(*range_aggs, *moment_aggs), group_by
    )
    distributions = {
        group: _build_distribution(buckets) for group, buckets in histograms.items()
    }
    ranges = [
        search_range
        for group, positions in select_positions(
            {group: dist.n for group, dist in distributions.items()}
        ).items()
        for search_range in _resolve_positions(
            distributions, group, histograms[group], 0, positions
        )
    ]

    value_type = df.schema["value"].dataType
    schema = StructType([df.schema[name] for name in [*group_by, "coarse"]])
    schema = (
        schema.add("start", value_type).add("end", value_type).add("span", "integer")
    )
    start, end = F.col("start"), F.col("end")
    while ranges:
        range_rows = [
            (*r.group, r.coarse, r.low, r.high, i) for i, r in enumerate(ranges)
        ]
        ranges_df = F.broadcast(create_local_df(df.sparkSession, range_rows, schema))
        unresolved_df = df.filter(
            F.col(group_by[-1]).isin({r.group[-1] for r in ranges})
        )
        in_range_df = unresolved_df.join(ranges_df, [*group_by, "coarse"]).filter(
            value.between(start, end)
        )
        n_buckets = min(FINE_BUCKETS, max(2, MAX_TOTAL_FINE_BUCKETS // len(ranges)))
        fine_bucket = F.floor((value - start) / (end - start) * n_buckets).alias("fine")
        histograms = _collect_histograms(
            in_range_df.groupBy("span", "coarse", fine_bucket).agg(*range_aggs),
            ["span"],
        )
        ranges = [
            subrange
            for i, r in enumerate(ranges)
            for subrange in _resolve_positions(
                distributions, r.group, histograms[(i,)], r.n_below, r.positions
            )
        ]
    return distributions


def _quantile_position(probability: float, n: int) -> Fraction:
    """Return the position as an exact fraction, so 1/3 of 3 is 1 rather than just below it."""
    return Fraction(probability).limit_denominator(10**9) * (n - 1)


def _collect_histograms(
    buckets_df: DataFrame, group_by: Sequence[str]
) -> dict[tuple, list[dict]]:
    histograms = defaultdict(list)
    for bucket in buckets_df.toArrow().to_pylist():
        histograms[tuple(bucket[name] for name in group_by)].append(bucket)
    return histograms


def _build_distribution(buckets: list[dict]) -> Distribution:
    non_null_buckets = _sort_buckets(buckets)
    n = sum(bucket["n"] for bucket in non_null_buckets)
    result = Distribution(n, sum(bucket["n"] for bucket in buckets) - n)
    if n:
        result.mean = (
            sum(bucket["mean"] * bucket["n"] for bucket in non_null_buckets) / n
        )
    if n > 1:
        offsets = [bucket["mean"] - result.mean for bucket in non_null_buckets]
        sum_of_squares = sum(
            bucket["n"] * (bucket["variance"] + offset * offset)
            for bucket, offset in zip(non_null_buckets, offsets)
        )
        result.deviation = math.sqrt(sum_of_squares / (n - 1))
    return result


def _sort_buckets(buckets: list[dict]) -> list[dict]:
    return sorted((b for b in buckets if b["low"] is not None), key=lambda b: b["low"])


def _resolve_positions(
    distributions: dict[tuple, Distribution],
    group: tuple,
    histogram: list[dict],
    n_below: int,
    positions: Iterable[int],
) -> list[_SearchRange]:
    """Store resolved positions in ``distributions`` and return search ranges for the rest."""
    buckets = _sort_buckets(histogram)
    cumulative_counts = n_below + np.cumsum([bucket["n"] for bucket in buckets])
    unresolved: dict[int, _SearchRange] = {}
    for position in set(positions):
        index = int(np.searchsorted(cumulative_counts, position, side="right"))
        bucket, end = buckets[index], int(cumulative_counts[index])
        start = end - bucket["n"]
        if position == start or bucket["low"] == bucket["high"]:
            distributions[group].at[position] = bucket["low"]
        elif position == end - 1:
            distributions[group].at[position] = bucket["high"]
        else:
            search_range = _SearchRange(
                group, bucket["coarse"], bucket["low"], bucket["high"], start, []
            )
            unresolved.setdefault(index, search_range).positions.append(position)
    return list(unresolved.values())
