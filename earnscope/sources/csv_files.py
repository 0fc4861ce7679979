"""Read and write CSV directories with lossless round trips.

``NA`` marks a null, embedded quotes are escaped by doubling, and backslashes are literal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from earnscope.functions.csv_text import NULL_MARKER
from earnscope.functions.terms import quoted
from earnscope.operators.clean import nan_to_null, with_sql_columns
from earnscope.sources.csv_records import csv_records
from earnscope.workspace import SUCCESS_MARKER_OPTIONS, keeps_only_result

# Each file is read by a single task, so file size must stay bounded as the table grows.
MAX_CELLS_PER_FILE = 4_000_000

_UNNAMED_FIRST_COLUMN = "_c0"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Set this and the line separator explicitly, or the parser drops NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EMPTY_AS_NULL = "nullif({}, '')"
# `from_csv` treats U+FFFF as the end of a record, so escape it with the noncharacter U+FFFE.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as CSV files of bounded size, each with a header."""
    max_records = max(1, MAX_CELLS_PER_FILE // len(df.columns))
    writer = nan_to_null(df).write.mode(mode)
    writer.options(
        **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=max_records
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    **options: str | bool | None,
) -> DataFrame:
    """Read CSV files with an explicit schema. Empty strings and unparsable values become null.

    Values may contain line breaks, so each file is read by a single task. This suits the many
    small files from :func:`write_csv`; for a few large files, use :func:`read_csv_in_ranges`.
    """
    df = spark.read.csv(path, schema, **{**_CSV_OPTIONS, "multiLine": True, **options})
    return _transform_string_columns(df, _EMPTY_AS_NULL)


@keeps_only_result
def read_csv_in_ranges(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV like :func:`read_csv`, but split each file across tasks and materialize the result.

    An unterminated quote raises an error; see :mod:`earnscope.sources.csv_records`.
    """
    record = F.col("record")
    for character, escape in _ESCAPES.items():
        record = F.replace(record, F.lit(character), F.lit(escape))
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    row = F.from_csv(
        record, schema_ddl, {name: str(value) for name, value in _CSV_OPTIONS.items()}
    )
    # Wrap the parser in a generator so it runs once per record rather than once per column.
    df = csv_records(spark, path).select(F.inline(F.array(row)))
    for character, escape in reversed(_ESCAPES.items()):
        df = _transform_string_columns(df, f"replace({{}}, '{escape}', '{character}')")
    return _transform_string_columns(df, _EMPTY_AS_NULL)


def read_csv_by_name(
    spark: SparkSession, path: str, declared_schema: StructType, in_ranges: bool = False
) -> DataFrame:
    """Read CSV columns by header name, using their declared types and defaulting to string.

    Accepts both LF and CRLF line endings. An unnamed first column holds row numbers and takes the
    name of the first field in ``declared_schema``.
    """
    schema = StructType()
    for header_name in spark.read.csv(
        path, **{**_CSV_OPTIONS, "lineSep": None}
    ).columns:
        name = (
            declared_schema.names[0]
            if header_name == _UNNAMED_FIRST_COLUMN
            else header_name
        )
        schema.add(
            name,
            (
                declared_schema[name].dataType
                if name in declared_schema.names
                else StringType()
            ),
        )
    if in_ranges:
        return read_csv_in_ranges(spark, path, schema)
    return read_csv(spark, path, schema, lineSep=None)


def _transform_string_columns(df: DataFrame, sql_template: str) -> DataFrame:
    """Apply a SQL template to every string column, with ``{}`` as the column placeholder."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return with_sql_columns(
        df, {name: sql_template.format(quoted(name)) for name in string_columns}
    )
