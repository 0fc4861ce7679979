"""General-purpose column functions."""

import math
import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_ALPHANUMERIC = "[^a-zA-Z0-9]+"


def is_finite(column: str) -> Column:
    """Return a range filter for null, NaN and infinity that supports Parquet predicate pushdown."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide integers exactly, rounding half to even; return null unless the denominator is > 0."""
    divisor = F.when(denominator > 0, denominator)
    remainder = F.pmod(numerator, divisor)
    quotient = F.call_function("div", numerator - remainder, divisor)
    return quotient + (2 * remainder + F.pmod(quotient, 2) > divisor).cast("long")


def normalize_label(label: Column) -> Column:
    """Convert a label to snake_case, keeping only ASCII letters and digits."""
    underscored = F.btrim(F.regexp_replace(label, _NOT_ALPHANUMERIC, "_"), F.lit("_"))
    return F.translate(underscored, string.ascii_uppercase, string.ascii_lowercase)


def indicator_name(column: str, level: str) -> str:
    """Return a level's indicator column name, using the same rules as :func:`normalize_label`."""
    return f"{column}_{re.sub(_NOT_ALPHANUMERIC, '_', level).strip('_').lower()}"


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
