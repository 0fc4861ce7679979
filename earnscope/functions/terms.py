"""Build model terms as Spark SQL expression strings.

A feature table has hundreds of derived columns. As strings, they can be declared without a session
and passed to Spark in a single ``selectExpr`` call. Every function takes SQL expressions; wrap a
column name in :func:`quoted` first if it is not a plain identifier.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

# A dollar sign is escaped because Spark substitutes ${...} in SQL text, even inside quotes.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | Iterable) -> str:
    """Format a string, a number or a nested list of them as an exact SQL literal."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, Iterable):
        return f"array({', '.join(literal(item) for item in value)})"
    if isinstance(value, Integral):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array_lookup(numbers: Iterable[float | None], index: str) -> str:
    """Return SQL for the number at the 0-based ``index``.

    The numbers are serialized as one string that Catalyst constant-folds into an array. As hundreds
    of separate literals, a model's coefficients would take longer to plan than to apply.
    """
    serialized = ",".join(
        "" if number is None else repr(float(number)) for number in numbers
    )
    return f"get(try_cast(split('{serialized}', ',') AS array<double>), {index})"


def group_indicator(
    value: str, levels: Sequence[str], *, null_is_zero: bool = False
) -> str:
    """Return SQL that yields 1 if the value exactly matches one of ``levels``, else 0."""
    indicator = f"int({value} IN ({', '.join(literal(level) for level in levels)}))"
    return f"coalesce({indicator}, 0)" if null_is_zero else indicator


def level_indicator(value: str, level: str, *, null_is_zero: bool = False) -> str:
    """Return SQL that yields 1 if the value exactly matches ``level``, else 0."""
    return group_indicator(value, [level], null_is_zero=null_is_zero)


def level_code(value: str, levels: Sequence[str]) -> str:
    """Return SQL for the value's 1-based index in ``levels``, or 0 if it is null or unknown."""
    if not levels:
        return "0"
    return f"int(coalesce(array_position({literal(levels)}, {value}), 0))"


def product(*values: str) -> str:
    """Return SQL for the product of the values, cast to double to avoid integer overflow."""
    return " * ".join(f"double({value})" for value in values)


def power(value: str, exponent: int) -> str:
    """Return SQL that raises the value to a positive integer power."""
    return product(*[value] * exponent)


def natural_log(value: str) -> str:
    """Return SQL for the natural logarithm, which is null unless the value is positive."""
    return f"ln({value})"


def null_count(values: Iterable[str]) -> str:
    """Return SQL that counts the null values."""
    return " + ".join(f"int({value} IS NULL)" for value in values)


def any_null_indicator(values: Iterable[str]) -> str:
    """Return SQL that yields 1 if any of the values is null, else 0."""
    return f"int({null_count(values)} > 0)"


def bin_number(value: str, inner_edges: Iterable[float]) -> str:
    """Return SQL for the value's 1-based bin number. Upper edges are inclusive."""
    edges = sorted(inner_edges)

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return str(low + 1)
        mid = (low + high) // 2
        left = build_binary_search(low, mid)
        right = build_binary_search(mid + 1, high)
        return f"if({value} <= {literal(edges[mid])}, {left}, {right})"

    return f"if({value} IS NULL, NULL, {build_binary_search(0, len(edges))})"


def band_label(value: str, lower_bound: float, upper_edges: Mapping[str, float]) -> str:
    """Return SQL for the label of the first band whose upper edge is at least the value.

    Values below ``lower_bound`` or above every edge map to null.
    """
    when_clauses = " ".join(
        f"WHEN {value} <= {literal(edge)} THEN {literal(label)}"
        for label, edge in upper_edges.items()
    )
    return f"CASE WHEN {value} < {literal(lower_bound)} THEN NULL {when_clauses} END"
