"""Pearson and Spearman correlations between the terms of a design."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from earnscope.functions.terms import quoted
from earnscope.operators.clean import with_sql_columns
from earnscope.operators.design import Design, Number, select_sources
from earnscope.operators.moments import Moments, table_moments
from earnscope.operators.ranks import with_average_ranks
from earnscope.runtime import create_local_df

# Correlations within this tolerance are ties, so rounding error never decides which term is dropped.
TIE_TOLERANCE = 1e-9


class PrunedTerm(NamedTuple):
    """A term that was dropped for being too highly correlated with ``partner``."""

    term: str
    partner: str
    strength: float


@dataclass(frozen=True)
class _ApproxRank:
    """A numeric input's approximate average rank: its position among evenly spaced quantiles."""

    terms: tuple[str, ...]
    sources: tuple[str, ...]
    quantiles: np.ndarray

    def matrix(self, values: Sequence[np.ndarray]) -> np.ndarray:
        lower_rank = np.searchsorted(self.quantiles, values[0], side="left")
        upper_rank = np.searchsorted(self.quantiles, values[0], side="right")
        return ((lower_rank + upper_rank) / 2)[:, None]


def rank_moments(df: DataFrame, design: Design, key_col: str) -> Moments:
    """Compute the moments of the terms' exact average ranks, for Spearman correlations.

    An indicator is a linear function of its own rank, so only numeric inputs are ranked.
    """
    encoded_cols, encoded_design = design.encoded()
    numeric_cols = [
        name
        for name, design_input in zip(encoded_cols, design.inputs)
        if isinstance(design_input, Number)
    ]
    rank_cols = {name: f"{name}_rank" for name in numeric_cols}
    ranked_df = with_average_ranks(
        with_sql_columns(df, encoded_cols).select(key_col, *encoded_cols),
        rank_cols,
        key_col,
    )
    return table_moments(
        with_sql_columns(
            ranked_df, {name: quoted(rank_cols[name]) for name in rank_cols}
        ),
        encoded_design,
    )


def approx_rank_moments(
    df: DataFrame, design: Design, rank_error: float = 0.001
) -> Moments:
    """Approximate :func:`rank_moments` with quantile sketches, using two scans and no shuffle."""
    numeric_inputs = [
        design_input
        for design_input in design.inputs
        if isinstance(design_input, Number)
    ]
    values_df = select_sources(df, Design.of(*numeric_inputs))
    probabilities = np.linspace(0, 1, round(1 / rank_error) + 1).tolist()
    quantiles = dict(
        zip(
            numeric_inputs,
            values_df.approxQuantile(values_df.columns, probabilities, rank_error),
        )
    )
    ranked_inputs = (
        (
            _ApproxRank(
                design_input.terms,
                design_input.sources,
                np.array(quantiles[design_input]),
            )
            if design_input in quantiles
            else design_input
        )
        for design_input in design.inputs
    )
    return table_moments(df, Design.of(*ranked_inputs))


def correlation_table(
    spark: SparkSession, moments: Moments, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return (field_a, field_b, n_rows, correlation) rows; a constant term has null correlation."""
    matrix = moments.correlations()
    term_index = {term: i for i, term in enumerate(moments.terms)}
    rows = []
    for first, second in pairs:
        correlation = float(
            matrix[tuple(sorted((term_index[first], term_index[second])))]
        )
        rows.append(
            (first, second, moments.n, None if np.isnan(correlation) else correlation)
        )
    return create_local_df(
        spark, rows, "field_a string, field_b string, n_rows bigint, correlation double"
    )


def prune_correlated(moments: Moments, cutoff: float) -> list[PrunedTerm]:
    """Return the terms to drop, in order, so that no absolute correlation exceeds ``cutoff``.

    From the most correlated remaining pair, drop the term with the higher mean absolute correlation
    with the other remaining terms, or the later one on a tie. Constant terms are ignored.
    """
    abs_corr = np.abs(moments.correlations())
    remaining = [i for i in range(len(moments.terms)) if not np.isnan(abs_corr[i, i])]
    dropped = []
    while len(remaining) > 1:
        remaining_corr = abs_corr[np.ix_(remaining, remaining)]
        pair_corr = np.triu(remaining_corr, 1)
        if pair_corr.max() <= cutoff:
            break
        first, second = np.argwhere(
            (pair_corr >= pair_corr.max() - TIE_TOLERANCE) & (pair_corr > cutoff)
        )[0]
        mean_corr = (remaining_corr.sum(axis=0) - 1) / (len(remaining) - 1)
        drop_first = mean_corr[first] > mean_corr[second] + TIE_TOLERANCE
        drop_index, partner_index = (first, second) if drop_first else (second, first)
        names = (
            moments.terms[remaining[drop_index]],
            moments.terms[remaining[partner_index]],
        )
        dropped.append(PrunedTerm(*names, float(pair_corr[first, second])))
        del remaining[drop_index]
    return dropped
