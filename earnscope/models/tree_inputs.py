"""Feature encoding for MLlib trees: binned numeric inputs and unordered categorical inputs.

MLlib uses one limit for both bins and categories, so numeric inputs are binned here, using only
their own quantiles. Rows are first encoded as integer codes that are independent of the bin count;
the features for a given binning then take one array lookup per numeric input.
"""

import bisect
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.functions.terms import array_lookup, quoted
from earnscope.operators.design import Design, select_sources
from earnscope.operators.quantiles import order_statistics, unpivot_numeric
from earnscope.runtime import cached, run_concurrently, ensure_parallelism

# MLlib keeps statistics per node and category, and stores category sets in the model itself. That
# does not scale beyond this cardinality, so fitting fails rather than merging labels.
MAX_CATEGORIES = 1_000_000
# Bin edges are chosen among this many exact quantiles.
QUANTILE_GRID_SIZE = 256
CODES_COLUMN = "_codes"


class TooManyLabelsError(ValueError):
    """Raised when a column has more distinct labels than a tree supports as categories."""


@dataclass(frozen=True)
class TreeInputs:
    """The inputs' SQL expressions, and the encodings learned from the training data.

    ``categories`` holds each categorical input's hashed labels, most frequent first. Null is a
    regular label, and unseen labels are scored as the most frequent one. ``grids`` holds each
    numeric input's quantiles; a missing value is scored as the lowest value.
    """

    numbers: Design
    labels: Mapping[str, str]
    categories: Sequence[Sequence[str]] = ()
    grids: Sequence[Sequence[float]] = ()
    bins: int = QUANTILE_GRID_SIZE

    @property
    def names(self) -> list[str]:
        """The input names, in feature vector order."""
        return [*self.numbers.terms, *self.labels]

    @property
    def counts(self) -> tuple[int, ...]:
        """The cardinality of each categorical input in the training data."""
        return tuple(map(len, self.categories))

    @property
    def edges(self) -> list[list[float]]:
        """The inclusive upper edges of all bins but the last, per numeric input."""
        edge_indices = [
            round(i * QUANTILE_GRID_SIZE / self.bins) for i in range(1, self.bins)
        ]
        edge_sets = (
            (
                set(grid)
                if len(set(grid)) <= self.bins
                else {grid[index] for index in edge_indices}
            )
            for grid in self.grids
        )
        return [
            sorted(edge_set - set(grid[-1:]))
            for edge_set, grid in zip(edge_sets, self.grids)
        ]

    @property
    def max_bins(self) -> int:
        """A ``maxBins`` at which MLlib merges no bins, even if it reserves one for the value 0."""
        return max([self.bins + 1, *self.counts])

    def learn(self, df: DataFrame) -> "TreeInputs":
        """Learn the categories and quantile grids from ``df``."""
        category_fit, grid_fit = run_concurrently(
            df.sparkSession,
            lambda: self.with_categories(df),
            lambda: self.with_grids(df),
        )
        return replace(category_fit, grids=grid_fit.grids)

    def with_categories(self, df: DataFrame) -> "TreeInputs":
        """Return a copy with a category for every distinct label in ``df``."""
        if not self.labels:
            return self
        # Pre-aggregate by label combination, so that fewer keys have to be exploded and hex-encoded.
        hash_exprs = {
            f"_{i}": f"xxhash64({label})"
            for i, label in enumerate(self.labels.values())
        }
        combinations_df = df.groupBy(
            *(F.expr(sql).alias(name) for name, sql in hash_exprs.items())
        ).count()
        exploded_df = combinations_df.select(
            "count", F.posexplode(F.array(*hash_exprs)).alias("input", "hash")
        )
        by_key = exploded_df.groupBy("input", F.hex("hash").alias("key"))
        with cached(by_key.agg(F.sum("count").alias("count"))) as counts_df:
            for i, cardinality in counts_df.groupBy("input").count().collect():
                if cardinality > MAX_CATEGORIES:
                    name = list(self.labels)[i]
                    raise TooManyLabelsError(
                        f"{name} has about {cardinality} labels; trees hold fewer."
                    )
            ranked_keys = sorted(
                counts_df.selectExpr("-count", "key", "input").collect()
            )
        input_indices = range(len(self.labels))
        return replace(
            self,
            categories=[
                [key for _, key, j in ranked_keys if j == i] for i in input_indices
            ],
        )

    def with_grids(self, df: DataFrame) -> "TreeInputs":
        """Return a copy with each numeric input's values at evenly spaced ranks in ``df``."""

        def grid_ranks(n: int) -> list[int]:
            return (
                [
                    i * (n - 1) // QUANTILE_GRID_SIZE
                    for i in range(QUANTILE_GRID_SIZE + 1)
                ]
                if n
                else []
            )

        if not self.numbers.inputs:
            return self
        values_df = select_sources(ensure_parallelism(df), self.numbers)
        # Most inputs are indicators, whose quantiles can be derived from their counts of 0 and 1.
        count_exprs = (
            f"(count({col}), count_if({col} = 0), count_if({col} = 1))"
            for col in values_df.columns
        )
        grids = {
            name: [float(rank >= zeros) for rank in grid_ranks(n)]
            for name, (n, zeros, ones) in zip(
                values_df.columns, values_df.selectExpr(*count_exprs).first()
            )
            if zeros + ones == n
        }
        if non_binary_cols := {
            name: name for name in values_df.columns if name not in grids
        }:
            unpivoted_df = unpivot_numeric(values_df, non_binary_cols)
            field_stats = order_statistics(
                unpivoted_df,
                ["field"],
                lambda counts: {key: grid_ranks(counts[key]) for key in counts},
            )
            grids |= {
                name: list(map(stats.at.get, grid_ranks(stats.n)))
                for (name,), stats in field_stats.items()
            }
        return replace(self, grids=[grids[name] for name in values_df.columns])

    def binned(self, bins: int) -> "TreeInputs":
        """Return a copy with at most ``bins`` roughly equal-frequency bins per numeric input."""
        if not 2 <= bins <= QUANTILE_GRID_SIZE:
            raise ValueError(
                f"A number takes from 2 to {QUANTILE_GRID_SIZE} bins, not {bins}."
            )
        return replace(self, bins=bins)

    def stacked_labels(self, df: DataFrame) -> DataFrame:
        """Unpivot categorical inputs into zero-based ``input``, hashed ``key`` and ``label``."""
        labels = enumerate(self.labels.values())
        stack_args = ", ".join(
            f"{i}, {_hash_label(label)}, string({label})" for i, label in labels
        )
        return df.selectExpr(
            f"stack({len(self.labels)}, {stack_args}) AS (input, key, label)"
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``CODES_COLUMN``: each number's quantile bucket and each label's category index."""
        bucket_splits = [np.array(_bucket_splits(grid)[1:-1]) for grid in self.grids]
        vocabularies = [
            np.array([int(key, 16) for key in keys], np.uint64)
            for keys in self.categories
        ]

        # Use a UDF: the equivalent SQL would generate a method too large for the JVM to optimise.
        @F.arrow_udf("array<int>")
        def encode(*columns: pa.Array) -> pa.Array:
            codes = np.empty((len(columns[0]), len(columns)), np.int32)
            for i, splits in enumerate(bucket_splits):
                values = columns[i].to_numpy(zero_copy_only=False)
                codes[:, i] = np.where(
                    np.isnan(values), 0, splits.searchsorted(values, "right")
                )
            for i, vocabulary in enumerate(vocabularies, len(bucket_splits)):
                codes[:, i] = pc.index_in(
                    columns[i], pa.array(vocabulary.view(np.int64))
                ).fill_null(0)
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * len(columns)
            return pa.ListArray.from_arrays(offsets, codes.ravel())

        numeric_cols = (F.expr(sql).cast("double") for sql in self.numbers.sources)
        hash_cols = (F.xxhash64(F.expr(label)) for label in self.labels.values())
        return df.select("*", encode(*numeric_cols, *hash_cols).alias(CODES_COLUMN))

    @property
    def feature_values(self) -> list[list[int]]:
        """The lookup table from code to feature value, per numeric input.

        Bins are numbered from 1. An input with two bins is categorical instead (1 up to its edge,
        otherwise 0), because MLlib finds thresholds on a sample and would miss a rare indicator.
        """
        values = []
        for grid, edges in zip(self.grids, self.edges, strict=True):
            bins = [
                bisect.bisect_left(edges, lower_bound) + 1
                for lower_bound in _bucket_splits(grid)[:-1]
            ]
            values.append(
                bins if len(edges) > 1 else [bin_number % 2 for bin_number in bins]
            )
        return values

    @property
    def category_counts(self) -> list[int]:
        """The number of categories of each feature, or 0 for an ordered feature."""
        numeric_arities = (0 if len(edges) > 1 else 2 for edges in self.edges)
        return [*numeric_arities, *(max(count, 2) for count in self.counts)]

    def features(self) -> Column:
        """Build the feature vector from ``CODES_COLUMN``; ``VectorAssembler``'s is sparse and slow."""
        values = []
        offsets = []
        arities = self.category_counts
        for input_values in self.feature_values:
            offsets.append(len(values))
            values += input_values
        bin_sql = array_lookup(values, f"int({array_lookup(offsets, 'i')}) + code")
        array_sql = f"transform({CODES_COLUMN}, (code, i) -> if(i < {len(offsets)}, {bin_sql}, code))"
        attributes = {
            "numeric": [{"idx": i} for i, arity in enumerate(arities) if not arity],
            "nominal": [
                {"idx": i, "num_vals": arity}
                for i, arity in enumerate(arities)
                if arity
            ],
        }
        non_empty_attrs = {
            attr_type: attrs for attr_type, attrs in attributes.items() if attrs
        }
        metadata = {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(arities)}}
        return array_to_vector(F.expr(array_sql)).alias("features", metadata=metadata)

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        return self.with_codes(df).select(*map(quoted, df.columns), self.features())


def _hash_label(label: str) -> str:
    """Build SQL that hashes a label, since labels can be null or thousands of characters long."""
    return f"hex(xxhash64({label}))"


def _bucket_splits(grid: Sequence[float]) -> list[float]:
    """Return bucket boundaries. Buckets are left-closed, so each starts just above a quantile."""
    inner_quantiles = sorted(set(grid))[:-1] or [0.0]
    return [
        -math.inf,
        *(math.nextafter(value, math.inf) for value in inner_quantiles),
        math.inf,
    ]
