"""Feature engineering: quantile bins, categorical interactions and z-score standardization."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnscope.functions.terms import bin_number, literal, quoted
from earnscope.operators.clean import with_sql_columns
from earnscope.operators.design import Design, Factor, product_name
from earnscope.operators.moments import Moments, table_moments
from earnscope.operators.quantiles import column_quantiles
from earnscope.runtime import create_local_df


def fit_quantile_bins(df: DataFrame, bins: Mapping[str, int]) -> dict[str, str]:
    """Return SQL for ``<column>_bin`` terms using exact quantiles, with duplicate edges dropped."""
    column_probs = {
        column: [i / count for i in range(count + 1)] for column, count in bins.items()
    }
    distributions = column_quantiles(
        df, list(bins), sorted(set(itertools.chain(*column_probs.values())))
    )
    terms = {}
    for column, probabilities in column_probs.items():
        edges = sorted({distributions[column].quantile(p) for p in probabilities})
        terms[f"{column}_bin"] = bin_number(quoted(column), edges[1:-1])
    return terms


@dataclass(frozen=True)
class Interactions:
    """All pairwise interactions between indicators of different factors.

    A row has at most one active interaction per pair of factors, so each pair is represented by a
    single code. The hundreds of sparse indicator columns are only materialized on request.
    """

    factors: tuple[Factor, ...]

    def names(self, factor_names: Iterable[str] | None = None) -> list[str]:
        """Return the interaction names, optionally only those between ``factor_names``."""
        selected = [
            f for f in self.factors if factor_names is None or f.name in factor_names
        ]
        pairs = itertools.combinations(selected, 2)
        return [term for first, second in pairs for term in first.crossed(second).terms]

    def with_names(self, df: DataFrame, output_col: str = "products") -> DataFrame:
        """Add a sorted array column with the names of each row's active interactions."""
        names_sql = f"sort_array({self._set_products()})"
        return with_sql_columns(
            with_sql_columns(df, self._codes()), {output_col: names_sql}
        ).drop(*self._codes())

    def with_columns(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add a 0/1 column for each of the named interactions."""
        pairs = self._pairs()
        pair_codes = {f"_pair_{i}": pair.sql for i, pair in enumerate(pairs)}
        indicator_sql = {}
        for code, pair in zip(pair_codes, pairs):
            indicator_sql.update(Factor(pair.name, code, pair.terms).term_sql())
        encoded_df = with_sql_columns(with_sql_columns(df, self._codes()), pair_codes)
        wide_df = with_sql_columns(
            encoded_df, {name: indicator_sql[name] for name in names}
        )
        return wide_df.drop(*self._codes(), *pair_codes)

    def support(self, df: DataFrame) -> DataFrame:
        """Return (product, n_rows) for every interaction, including those with a zero count."""
        counts_df = (
            with_sql_columns(df, self._codes())
            .groupBy(*self._codes())
            .count()
            .selectExpr(f"explode({self._set_products()}) AS product", "count")
        )
        zero_counts_df = create_local_df(
            df.sparkSession, [(name, 0) for name in self.names()], counts_df.schema
        )
        return (
            counts_df.union(zero_counts_df)
            .groupBy("product")
            .agg(F.sum("count").alias("n_rows"))
        )

    def occurring(self, df: DataFrame) -> list[str]:
        """Return the interactions active in at least one row; the rest would be all zeros."""
        counts = dict(self.support(df).collect())
        return [name for name in self.names() if counts[name]]

    def _codes(self) -> dict[str, str]:
        return {f"_code_{i}": factor.sql for i, factor in enumerate(self.factors)}

    def _set_products(self) -> str:
        """Return SQL for a row's active interaction names, using one lookup per factor pair."""
        lookups = []
        factor_codes = zip(self.factors, self._codes())
        for (first, row_code), (second, col_code) in itertools.combinations(
            factor_codes, 2
        ):
            term_pairs = itertools.product(["", *first.terms], ["", *second.terms])
            names = [product_name(*pair) if all(pair) else "" for pair in term_pairs]
            lookups.append(
                f"{literal(names)}[{row_code} * {len(second.terms) + 1} + {col_code}]"
            )
        return f"array_remove(array({', '.join(lookups)}), '')"

    def _pairs(self) -> list[Factor]:
        encoded = [
            Factor(f.name, code, f.terms)
            for f, code in zip(self.factors, self._codes())
        ]
        return [
            first.crossed(second)
            for first, second in itertools.combinations(encoded, 2)
        ]


def drop_empty_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the indicator ``columns`` that have no nonzero values."""
    if not columns:
        return df
    nonzero_flags = df.selectExpr(
        *(f"bool_or({quoted(name)} != 0)" for name in columns)
    ).first()
    return df.drop(
        *(name for name, has_nonzero in zip(columns, nonzero_flags) if not has_nonzero)
    )


@dataclass(frozen=True)
class Standardized:
    """A design whose terms are z-scored using fitted means and sample standard deviations.

    A term that was constant in the training data is always scaled to 0.
    """

    design: Design
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def learn(cls, df: DataFrame, design: Design) -> "Standardized":
        """Fit the means and standard deviations on ``df``."""
        return cls.from_moments(table_moments(df, design), design)

    @classmethod
    def from_moments(cls, moments: Moments, design: Design) -> "Standardized":
        """Fit from precomputed moments that include the design's terms."""
        design_moments = moments.select(design.terms)
        stddevs = design_moments.deviations()
        return cls(
            design, design_moments.mean, 1 / np.where(stddevs > 0, stddevs, np.inf)
        )

    @property
    def terms(self) -> tuple[str, ...]:
        return self.design.terms

    @property
    def sources(self) -> tuple[str, ...]:
        return self.design.sources

    def matrix(self, values: Sequence[np.ndarray]) -> np.ndarray:
        return (self.design.matrix(values) - self.mean) * self.factor

    def term_sql(self) -> dict[str, str]:
        """Map each term name to the SQL expression for its standardized value."""
        scaling_params = zip(self.design.term_sql().items(), self.mean, self.factor)
        return {
            term: f"({sql} - {literal(mean)}) * {literal(scale)}" if scale else "0D"
            for (term, sql), mean, scale in scaling_params
        }
