"""Sufficient statistics for least squares: the counts, means and cross products of a design.

A single scan computes them for every fold or chain. They are mergeable, so a fold's training
moments are the sum over the other folds, and a whole penalty grid can be tuned without rescanning.
"""

import functools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from earnscope.operators.design import DesignInput, select_sources
from earnscope.operators.summaries import (
    collect_summaries,
    map_summaries,
    rows_by_group,
)

# Above this many terms, a single group's moments can take up megabytes.
WIDE_DESIGN_THRESHOLD = 256


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix (centered sums of squares and cross products)."""

    terms: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, terms: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(
            tuple(terms), 0, np.zeros(len(terms)), np.zeros((len(terms), len(terms)))
        )

    @classmethod
    def of(cls, terms: tuple[str, ...], matrix: np.ndarray) -> "Moments":
        """Compute the moments of a batch. Constant columns get a scatter of exactly 0."""
        deviations = matrix - matrix[0]
        offset = deviations.mean(axis=0)
        deviations -= offset
        return cls(terms, len(matrix), matrix[0] + offset, deviations.T @ deviations)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta * (self.n * other.n / n), delta)
        mean = self.mean + delta * (other.n / n)
        return Moments(
            self.terms, n, mean, self.scatter + other.scatter + between_scatter
        )

    def select(self, terms: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the terms, in the given order."""
        positions = {term: i for i, term in enumerate(self.terms)}
        index = [positions[term] for term in terms]
        return Moments(
            tuple(terms), self.n, self.mean[index], self.scatter[np.ix_(index, index)]
        )

    def mean_of(self, term: str) -> float | None:
        """Return the term's mean, or None if there are no rows."""
        return float(self.mean[self.terms.index(term)]) if self.n else None

    def deviations(self, ddof: int = 1) -> np.ndarray:
        """Return standard deviations with divisor ``n - ddof``; 0 if there are too few rows."""
        return np.sqrt(np.diag(self.scatter) / max(self.n - ddof, 1))

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN rows and columns for constant terms."""
        norms = np.sqrt(np.diag(self.scatter))
        norms[norms == 0] = np.nan
        result = np.clip(self.scatter / norms / norms[:, None], -1, 1)
        np.fill_diagonal(result, norms / norms)
        return result


def total(partials: Iterable[Moments], terms: Sequence[str] = ()) -> Moments:
    """Merge partial moments into one. Pass ``terms`` if ``partials`` may be empty."""
    return sum(partials, Moments.empty(terms))


def leave_one_fold_out(folds: Mapping[int, Moments]) -> dict[int, Moments]:
    """Map each fold to the merged moments of all other folds; empty for fewer than two folds."""
    if len(folds) < 2:
        return {}
    return {
        fold: total(folds[other] for other in folds if other != fold) for fold in folds
    }


def table_moments(df: DataFrame, design: DesignInput) -> Moments:
    """Compute the design's moments over all rows. Its source values must not be null."""
    return group_moments(df, design, "0").get(0, Moments.empty(design.terms))


def group_moments(df: DataFrame, design: DesignInput, by: str) -> dict[int, Moments]:
    """Compute moments grouped by ``by``, a low-cardinality integer SQL expression."""
    summarize = functools.partial(_iter_group_moments, design)
    return collect_summaries(
        select_sources(df, design, by),
        summarize,
        len(design.terms) > WIDE_DESIGN_THRESHOLD,
    )


def map_group_moments(
    df: DataFrame,
    design: DesignInput,
    by: str,
    finalize: Callable[[int, Moments], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to each group's moments on the executors, returning one row per group."""
    summarize = functools.partial(_iter_group_moments, design)
    return map_summaries(select_sources(df, design, by), summarize, finalize, schema)


def _iter_group_moments(
    design: DesignInput, columns: list[np.ndarray]
) -> Iterator[tuple[int, Moments]]:
    *values, groups = columns
    terms = design.terms
    for group, rows in rows_by_group(groups):
        matrix = design.matrix([column[rows] for column in values])
        yield group, Moments.of(terms, np.asarray(matrix, dtype=float))
