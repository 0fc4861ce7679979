"""Exact substring deduplication: removes long passages repeated in the corpus (Lee et al., 2022).

A :class:`~earnscope.llm.suffix_index.SuffixIndex` selects candidate windows whose indexed suffixes
match. Only those candidates are read again, as :mod:`~earnscope.llm.pieces`. Pieces with equal
suffixes are shuffled to the same task, which sorts them on their full length and compares them byte
by byte, so the result is exact. The texts themselves are shuffled once.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.llm import pieces
from earnscope.llm.rows import id_col, map_rows, quoted_col, row_hash, utf8_bytes
from earnscope.llm.spans import total_span_length, gaps, merge_spans, with_spans
from earnscope.llm.suffix_index import MIN_LENGTH, WINDOW_SCHEMA, SuffixIndex
from earnscope.operators.joins import broadcast_or_salted_join
from earnscope.workspace import (
    ScratchDir,
    bucketed_table,
    clean_up_shuffle_files,
    keeps_only_result,
    scratch_table,
    shared_dir,
)

NUM_BATCHES = 4
# Groups larger than the average partition are split, unless they have at most this many pieces.
PIECE_SPLIT_THRESHOLD = 500


def remove_repeated_substrings(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_length: int = MIN_LENGTH,
    n_batches: int = NUM_BATCHES,
    report_length: int | None = None,
) -> DataFrame:
    """Index ``docs`` in ``n_batches`` id ranges, then apply :func:`remove_indexed_repeats`.

    Repeats of at least ``report_length`` bytes but shorter than ``min_length`` are reported without
    being removed. The index is temporary; to reuse one for later batches, build it separately.
    """
    spark = docs.sparkSession
    index_dir = ScratchDir(spark, shared_dir(spark), "suffix_index")
    try:
        index = SuffixIndex(
            spark, index_dir.path, min(report_length or min_length, min_length)
        )
        batches = list(_split_by_id_range(docs, key, n_batches))
        for batch in batches:
            index.add(batch, key, text, merge=batch is not batches[-1])
        return remove_indexed_repeats(docs, index, key, text, min_length=min_length)
    finally:
        index_dir.delete()


def remove_indexed_repeats(
    docs: DataFrame,
    index: SuffixIndex,
    key: str = "doc_id",
    text: str = "text",
    pieces_at_once: int = pieces.PIECE_BATCH_SIZE,
    min_length: int | None = None,
) -> DataFrame:
    """Remove repeated substrings from ``docs`` using an existing suffix index.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``, ``kept`` and ``repeats`` per row.

    ``docs`` must be the union of all batches added to ``index``. A byte is removed if it is part of
    a ``min_length``-byte substring that also occurs at another position, including in the same
    document. All occurrences are removed, and they may overlap. Removal can split a multi-byte
    character, so ``kept`` is binary. ``spans`` holds the removed ranges, and ``repeats`` holds the
    ranges repeated at ``index.min_length``, which is both the default and the lower bound for
    ``min_length``.

    Null texts are treated as empty, and long texts are not truncated. Ids only label the rows and
    may be null or duplicated; a duplicate row counts as another occurrence of its text. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    lengths = sorted({index.min_length, min_length or index.min_length})
    if lengths[0] < index.min_length:
        raise ValueError(
            f"The index misses repeats of fewer than {index.min_length} bytes."
        )
    spark = docs.sparkSession
    tagged = docs.select(
        id_col(key), row_hash(key, text).alias("tag"), utf8_bytes(text).alias("bytes")
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = bucketed_table(tagged.repartition(n_partitions, "tag"), "tag", n_partitions)
    repeated_spans = _find_repeated_spans(
        texts, index, lengths, pieces_at_once, n_partitions
    )
    clean_up_shuffle_files(spark)

    with_repeats = with_spans(texts, repeated_spans).withColumnRenamed(
        "spans", "repeats"
    )
    annotated = with_spans(
        with_repeats, repeated_spans.filter(F.col("length") == lengths[-1])
    )
    kept_segments = F.transform(
        gaps(F.col("spans"), F.length("bytes")),
        lambda gap: F.substring("bytes", gap.start + 1, gap.end - gap.start).cast(
            "string"
        ),
    )

    def with_span_bytes(span: Column) -> Column:
        return span.withField(
            "bytes", F.substring("bytes", span.start + 1, span.end - span.start)
        )

    return annotated.select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        total_span_length(F.col("spans")).alias("n_removed"),
        "spans",
        F.array_join(kept_segments, "").cast("binary").alias("kept"),
        F.transform("repeats", with_span_bytes).alias("repeats"),
    )


def _split_by_id_range(
    docs: DataFrame, key: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split ``docs`` into up to ``n_batches`` id ranges, so scans can skip files by statistics."""
    key_col = quoted_col(key)
    fractions = [i / n_batches for i in range(1, n_batches)]
    quantiles = (
        fractions and docs.agg(F.percentile_approx(key_col, fractions)).first()[0]
    )
    if not quantiles:
        yield docs
        return
    boundaries = sorted(set(quantiles))
    yield docs.filter(key_col.isNull() | (key_col <= boundaries[0]))
    for low, high in pairwise(boundaries):
        yield docs.filter((key_col > low) & (key_col <= high))
    yield docs.filter(key_col > boundaries[-1])


@keeps_only_result
def _find_repeated_spans(
    texts: DataFrame,
    index: SuffixIndex,
    lengths: Sequence[int],
    at_once: int,
    n_partitions: int,
) -> DataFrame:
    """Find the byte ranges covered by repeated windows, labeled with the window ``length``.

    A range that is repeated at one length is also repeated at any shorter length.

    Pieces are grouped by their core, the bytes common to all their windows, which is initially the
    indexed suffix. Pieces in a skewed group are split into narrower offset bands with longer cores,
    until the groups are small enough or the core is a full window and therefore a known repeat.
    """
    candidates = texts.join(merge_spans(index.matches()), "tag").select(
        "tag", "bytes", "spans"
    )
    extract_pieces = partial(pieces.in_spans, lengths[0], lengths[-1], index.depth)
    pieces_df = scratch_table(map_rows(candidates, extract_pieces, pieces.PIECE_SCHEMA))
    clean_up_shuffle_files(texts.sparkSession)

    max_group_size = min(
        at_once, max(PIECE_SPLIT_THRESHOLD, pieces_df.count() // n_partitions)
    )
    repeated_dfs = []
    candidate_dfs = []
    band_width = lengths[0] - index.depth + 1
    while True:
        repeated_dfs.append(pieces_df.filter("content IS NULL"))
        keyed = pieces_df.filter("content IS NOT NULL").withColumn(
            "core", _core_grouping_key(band_width)
        )
        hot_keys = scratch_table(
            keyed.groupBy("core").count().filter(F.col("count") > max_group_size)
        )
        if not (n_hot_keys := hot_keys.count()):
            candidate_dfs.append(keyed)
            break
        joined = broadcast_or_salted_join(
            keyed, hot_keys, ["core"], "tag", n_hot_keys * 2 * lengths[-1]
        )
        candidate_dfs.append(joined.filter("count IS NULL").select(keyed.columns))
        skewed = joined.filter("count IS NOT NULL").select(pieces_df.columns)
        if band_width == 1:
            repeated_dfs.append(skewed)
            break
        band_width = math.ceil(band_width / 4)
        pieces_df = scratch_table(
            map_rows(skewed, partial(pieces.in_bands, band_width), pieces.PIECE_SCHEMA)
        )

    grouped = (
        reduce(DataFrame.union, candidate_dfs)
        .select(F.xxhash64("core").alias("group"), *pieces_df.columns)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    known_repeats = reduce(DataFrame.union, repeated_dfs).selectExpr(
        "tag", "anchor - far", "anchor + least(long - near, size - far)", "long"
    )
    return map_rows(
        grouped, pieces.repeated_spans, f"{WINDOW_SCHEMA}, length int"
    ).union(known_repeats)


def _core_grouping_key(band_width: int) -> Column:
    """Build a grouping key from a piece's offset band and the bytes common to that band's windows."""
    band_start = F.col("near") - F.col("near") % band_width
    core_bytes = F.substring(
        "content", F.col("far") - band_start + 1, F.col("short") - band_width + 1
    )
    return F.struct(band_start.alias("band"), core_bytes.alias("bytes"))
