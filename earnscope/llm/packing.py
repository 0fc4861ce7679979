"""Packs tokenised documents into training sequences, splitting only those that are too long.

Best-fit-decreasing bin packing is applied globally across the corpus. Each task tokenises its
documents and ranks its pieces within each length. :mod:`~earnscope.llm.best_fit` needs only the
length histogram, and a piece's rank among those of the same length then determines its placement.
Token ids are shuffled once, by sequence.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnscope.llm.best_fit import PlacementRun, best_fit_decreasing
from earnscope.llm.encoding import Encoder, worker_encoder
from earnscope.llm.rows import id_col, map_rows, utf8_bytes
from earnscope.runtime import create_local_df
from earnscope.workspace import bucketed_table

DEFAULT_SEQUENCE_LENGTH = 2_048
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_ORIGIN_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary,"
    f" pieces array<struct<{_PIECE_ORIGIN_SCHEMA}, offset bigint>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    Returns a zero-based ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``. Each document is
    encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are
    split, into full sequences and a remainder. ``ids`` holds little-endian 32-bit integers:
    ``n_tokens`` token ids, padded to ``capacity`` with ``pad_id``. Trainers that batch by length
    can disable ``pad_powers_of_two`` to skip padding when ``n_tokens`` is a power of two. Each
    entry in ``pieces`` has a ``doc_id``, its ``start`` within that document's ``doc_tokens``
    tokens, its ``length`` and its ``offset`` in the sequence.

    Null or empty text is encoded as just ``end_id``, and no text is truncated. Pieces of equal
    length are placed in scan order. Document ids are only labels and may be null or non-unique;
    duplicate rows are each packed. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    dtype = Encoder(broadcast_tokenizer.value).dtype
    eos_bytes = np.array([end_id], dtype).tobytes()

    def tokenize_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        length_counts = Counter()
        for doc_id, encoded in worker_encoder(broadcast_tokenizer.value).encode_rows(
            rows
        ):
            ids = np.frombuffer(encoded + eos_bytes, dtype)
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                yield doc_id, start, len(piece), len(
                    ids
                ), piece.tobytes(), partition_id, length_counts[len(piece)]
                length_counts[len(piece)] += 1

    def assemble_sequences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for sequence_id, piece_rows in groupby(rows, itemgetter(0)):
            token_buffers, pieces = zip(*((row[1], row[2:]) for row in piece_rows))
            unpadded_ids = np.frombuffer(b"".join(token_buffers), dtype)
            should_pad = pad_powers_of_two or len(unpadded_ids).bit_count() > 1
            ids = np.full(
                capacity if should_pad else len(unpadded_ids), pad_id, TOKEN_ID_DTYPE
            )
            ids[: len(unpadded_ids)] = unpadded_ids
            yield sequence_id, len(unpadded_ids), ids.tobytes(), pieces

    texts_df = docs.select(id_col(key), utf8_bytes(text).alias("text"))
    pieces_df = map_rows(
        texts_df,
        tokenize_and_split,
        f"{_PIECE_ORIGIN_SCHEMA}, ids binary, block int, rank bigint",
    )
    assigned_df = _assign_sequence_positions(
        bucketed_table(pieces_df, "block"), capacity
    ).select("sequence_id", "ids", "doc_id", "start", "length", "doc_tokens", "offset")
    sorted_df = assigned_df.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )
    return map_rows(sorted_df, assemble_sequences, _SEQUENCE_SCHEMA)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def with_ids(piece: Column) -> Column:
        ids = F.substring(
            "ids", piece.offset * bytes_per_token + 1, piece.length * bytes_per_token
        )
        return piece.withField("ids", ids)

    return sequences.select(F.inline(F.transform("pieces", with_ids)), "sequence_id")


def _assign_sequence_positions(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces bucketed by ``block``, without shuffling them."""
    runs = best_fit_decreasing(
        dict(pieces_df.groupBy("length").count().collect()), capacity
    )
    schema = ", ".join(f"{name} bigint" for name in PlacementRun._fields)
    plan_df = F.broadcast(create_local_df(pieces_df.sparkSession, runs, schema))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    rank_offsets_df = (
        pieces_df.groupBy("block", "length")
        .count()
        .select(
            "block", F.struct("length", running_count - F.col("count")).alias("entry")
        )
        .groupBy("block")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("earlier"))
    )
    return (
        pieces_df.join(rank_offsets_df.hint("shuffle_hash"), "block")
        .withColumn("rank", F.expr("rank + earlier[length]"))
        .join(plan_df, "length")
        .filter("rank >= low AND rank < high")
        .withColumn("sequence_id", F.expr("first_window + (rank - low) div per_window"))
        .withColumn(
            "offset", F.expr("first_offset + (rank - low) % per_window * length")
        )
    )
