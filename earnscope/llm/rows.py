"""Helpers for identifying rows and streaming them through Python in size-bounded batches."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnscope.functions.terms import quoted
from earnscope.workspace import ship_package

ROW_BATCH_SIZE = 256
BATCH_BYTES = 4 * 2**20
# Estimated Python memory overhead per row, excluding string and binary values.
ROW_OVERHEAD_BYTES = 200
# Chunk size for splitting long texts into words.
PIECE_BYTES = 2**18

_WHITESPACE_PATTERN = re.compile(rb"\s")


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, which may contain dots."""
    return F.col(quoted(name))


def id_col(name: str, alias: str = "doc_id") -> Column:
    """Return the named id column cast to a 64-bit integer."""
    return quoted_col(name).cast("bigint").alias(alias)


def utf8_bytes(name: str) -> Column:
    """Return the named column cast to binary, treating null as empty."""
    return F.coalesce(quoted_col(name).cast("binary"), F.lit(b""))


def row_hash(key_col: str, *content_cols: str) -> Column:
    """Return a non-null 16-byte hash that identifies a row by its id and content columns.

    Used as a join key, so results match the right text even when ids are null or duplicated.
    """
    hashes = (F.xxhash64(quoted_col(name)) for name in content_cols)
    return F.unhex(F.md5(F.concat_ws(":", quoted_col(key_col), *hashes)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_rows(
    rows: Iterable[Sequence], columns: Sequence[int], chunk_bytes: int
) -> Iterator[list]:
    """Batch consecutive rows, flushing once ``columns`` plus row overhead reach ``chunk_bytes``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += ROW_OVERHEAD_BYTES
        for column in columns:
            size += len(row[column] or b"")
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def split_text(text: bytes) -> Iterator[bytes]:
    """Split ``text`` into chunks at the first ASCII whitespace after every ``PIECE_BYTES``."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + PIECE_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def get_arrow_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the Arrow data buffer and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    varlen_cols = [
        i
        for i, dtype in enumerate(arrow_schema.types)
        if dtype in (pa.binary(), pa.string())
    ]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(func(_iter_rows(batches)), varlen_cols, BATCH_BYTES):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_BATCH_SIZE):
            batch_slice = batch.slice(start, ROW_BATCH_SIZE)
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))
