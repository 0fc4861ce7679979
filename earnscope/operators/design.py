"""Declarative design matrices that are expanded on demand.

A design is a list of inputs. Each input declares the SQL expressions it reads from a row and
converts a batch of their values into matrix columns. A categorical value is therefore shuffled and
cached as one integer code instead of many indicator columns, and a linear model scores it with a
single array lookup in the JVM.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from earnscope.functions.columns import indicator_name
from earnscope.functions.terms import level_code, literal, array_lookup, quoted


class DesignInput(Protocol):
    """A block of columns in a design matrix."""

    @property
    def terms(self) -> tuple[str, ...]:
        """The names of the matrix columns."""

    @property
    def sources(self) -> tuple[str, ...]:
        """The SQL expressions that the columns are computed from."""

    def matrix(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Build the matrix columns for a batch of source values."""


@dataclass(frozen=True)
class Number:
    """A single numeric term: a column or a named SQL expression."""

    name: str
    expression: str | None = None

    @property
    def sql(self) -> str:
        return f"double({self.expression or quoted(self.name)})"

    @property
    def terms(self) -> tuple[str, ...]:
        return (self.name,)

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.sql,)

    def matrix(self, values: Sequence[np.ndarray]) -> np.ndarray:
        return values[0][:, None]

    def read_from(self, sql: str) -> "Number":
        """Return a copy of this term that reads its precomputed value from ``sql``."""
        return replace(self, expression=sql)

    def decode(self, value: str) -> str:
        """Return SQL that decodes a value of :attr:`sql`; a no-op for numeric terms."""
        return value

    def term_sql(self) -> dict[str, str]:
        """Map the term name to its SQL expression."""
        return {self.name: self.sql}

    def effect_sql(self, weights: list[list[float]], row_index_sql: str) -> str:
        """Return SQL for the term times its weight in row ``row_index_sql`` of ``weights``."""
        return (
            f"{array_lookup((row[0] for row in weights), row_index_sql)} * {self.sql}"
        )

    def effect(self, weights: list[float], values: np.ndarray) -> np.ndarray:
        """Multiply a batch of values by the term's weight."""
        return weights[0] * values


@dataclass(frozen=True)
class Factor:
    """A one-hot encoded input. ``sql`` gives the active indicator's 1-based code, or 0 for none."""

    name: str
    sql: str
    terms: tuple[str, ...]
    levels: tuple[str, ...] = ()

    @classmethod
    def of(cls, column: str, levels: Iterable[str]) -> "Factor":
        """Create one indicator per level. Nulls and unlisted levels (e.g. a baseline) set none."""
        levels = tuple(levels)
        names: list[str] = []
        for level in levels:
            name = indicator_name(column, level)
            names.append(f"{name}__{len(names) + 1}" if name in names else name)
        return cls(column, level_code(quoted(column), levels), tuple(names), levels)

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.sql,)

    def matrix(self, values: Sequence[np.ndarray]) -> np.ndarray:
        return (np.arange(1, len(self.terms) + 1)[:, None] == values[0]).T

    def read_from(self, sql: str) -> "Factor":
        """Return a copy of this factor that reads its precomputed code from ``sql``."""
        return replace(self, sql=f"int({sql})")

    def decode(self, value: str) -> str:
        """Return SQL that maps a code back to its level."""
        return f"string(get({literal(self.levels)}, int({value}) - 1))"

    def crossed(self, other: "Factor") -> "Factor":
        """Return the interaction factor, with one indicator per pair of input indicators."""
        width = len(other.terms)
        codes = [[0] * (width + 1)]
        codes += [
            [0, *range(i * width + 1, (i + 1) * width + 1)]
            for i in range(len(self.terms))
        ]
        return Factor(
            product_name(self.name, other.name),
            f"get(get({literal(codes)}, {self.sql}), {other.sql})",
            tuple(
                product_name(first, second)
                for first in self.terms
                for second in other.terms
            ),
        )

    def term_sql(self) -> dict[str, str]:
        """Map each indicator name to its 0/1 SQL expression."""
        return {
            term: f"int({self.sql} = {code})" for code, term in enumerate(self.terms, 1)
        }

    def effect_sql(self, weights: list[list[float]], row_index_sql: str) -> str:
        """Return SQL for the active indicator's weight in row ``row_index_sql`` of ``weights``."""
        flat_weights = (weight for row in weights for weight in (0.0, *row))
        return array_lookup(
            flat_weights, f"({row_index_sql}) * {len(self.terms) + 1} + {self.sql}"
        )

    def effect(self, weights: list[float], values: np.ndarray) -> np.ndarray:
        """Look up the indicator weight for each code in a batch."""
        return np.array([0.0, *weights])[values]


def product_name(first: str, second: str) -> str:
    """Return the name of the interaction between two terms."""
    return f"{first}_x_{second}"


@dataclass(frozen=True)
class Design:
    """A column-wise concatenation of inputs. A design is itself an input, so designs can nest."""

    inputs: tuple[DesignInput, ...]

    @classmethod
    def of(cls, *parts: DesignInput | str) -> "Design":
        """Build a design from inputs, other designs and numeric column names."""
        inputs: list[DesignInput] = []
        for part in parts:
            if isinstance(part, Design):
                inputs.extend(part.inputs)
            else:
                inputs.append(Number(part) if isinstance(part, str) else part)
        return cls(tuple(inputs))

    @classmethod
    def of_columns(
        cls, columns: Iterable[str], levels: Mapping[str, Sequence[str]]
    ) -> "Design":
        """Build a design that treats columns in ``levels`` as factors and the rest as numeric."""
        return cls.of(
            *(
                Factor.of(name, levels[name]) if name in levels else name
                for name in columns
            )
        )

    @property
    def terms(self) -> tuple[str, ...]:
        return tuple(term for part in self.inputs for term in part.terms)

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(source for part in self.inputs for source in part.sources)

    def matrix(self, values: Sequence[np.ndarray]) -> np.ndarray:
        result = np.empty((len(values[0]), len(self.terms)), order="F")
        values_iter, start = iter(values), 0
        for part in self.inputs:
            block = part.matrix([next(values_iter) for _ in part.sources])
            result[:, start : start + block.shape[1]] = block
            start += block.shape[1]
        return result

    def without(self, *names: str) -> "Design":
        """Return a copy of the design without the named inputs."""
        return Design(tuple(part for part in self.inputs if part.name not in names))

    def as_numbers(self) -> "Design":
        """Make each term a numeric input, for models that weight or split inputs individually."""
        return Design(tuple(Number(term, sql) for term, sql in self.term_sql().items()))

    def encoded(self) -> tuple[dict[str, str], "Design"]:
        """Return SQL for each input's encoded column, and a design that reads those columns."""
        columns = {f"{part.name}_encoded": part.sql for part in self.inputs}
        encoded_inputs = (
            part.read_from(quoted(name)) for part, name in zip(self.inputs, columns)
        )
        return columns, Design(tuple(encoded_inputs))

    def term_sql(self) -> dict[str, str]:
        """Map each term name to its SQL expression. Inputs must be numbers or factors."""
        return {
            term: sql for part in self.inputs for term, sql in part.term_sql().items()
        }


def select_sources(df: DataFrame, design: DesignInput, *extra: str) -> DataFrame:
    """Select the design's source expressions, followed by any ``extra`` SQL expressions."""
    return df.selectExpr(
        *(f"{sql} AS _{i}" for i, sql in enumerate([*design.sources, *extra]))
    )


def build_design_matrix(
    df: DataFrame, design: Design, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` followed by one double column per design term."""
    term_exprs = (
        f"double({sql}) AS {quoted(term)}" for term, sql in design.term_sql().items()
    )
    return df.selectExpr(*map(quoted, keep_columns), *term_exprs)
