"""Strict parsing of CSV records stored in a string column.

Spark's built-in CSV parser tolerates stray and unclosed quotes and accepts ``NaN`` or ``1d`` as
numbers. Ingestion must distinguish such lines from valid ones, so it validates them with regexes.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

NULL_MARKER = "NA"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def split_record(line: Column) -> Column:
    """Split a CSV line into fields, with missing values as null; return null on invalid quoting."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote_field),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``; return null for malformed or out-of-range numbers."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)
    return value


def _unquote_field(field: Column) -> Column:
    """Unquote a field; return null if the result is empty or ``NA``."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""', NULL_MARKER, f'"{NULL_MARKER}"'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
