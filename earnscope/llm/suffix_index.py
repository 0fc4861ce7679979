"""Incremental suffix index over a corpus, stored as LSM-style sorted levels.

Each new batch of documents gets its own suffix array, which is sort-merge joined with the existing
levels to find shared suffixes and then added as a new level. Levels of similar size are merged, so
both the level count and the rewrites per suffix stay logarithmic (Bentley and Saxe, 1980).

The arrays are sparse (see :mod:`earnscope.llm.suffixes`) and sorted to a fixed depth. Each is a
bucketed, sorted table, so scanning it needs no shuffle. A passage shared by millions of documents
is indexed only once per batch of a million suffixes. Windows with equal suffixes are recorded as
candidate matches, which :mod:`earnscope.llm.substrings` verifies at their full length.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnscope.functions.terms import literal
from earnscope.llm.rows import get_arrow_buffers, row_hash, utf8_bytes
from earnscope.llm.suffixes import GRAM_BYTES, find_anchors
from earnscope.runtime import create_local_df
from earnscope.sources.output import Output
from earnscope.workspace import (
    ScratchDir,
    join_path,
    list_committed_dirs,
    clean_up_shuffle_files,
    release,
    scratch_table,
    ship_package,
)

MIN_LENGTH = 400
SORT_DEPTH = 32
SUFFIXES_PER_BUCKET = 250_000
SUFFIX_BATCH_SIZE = 1_000_000
# Largest power-of-two bucket count Spark accepts. Past this cap, buckets grow and sorts spill.
MAX_BUCKETS = 2**16

WINDOW_SCHEMA = "tag binary, start int, end int"
# is_first marks the representative among equal suffixes. is_repeated means the entry's windows
# are already recorded as matches.
_ENTRY_SCHEMA = f"suffix binary, {WINDOW_SCHEMA}, is_repeated boolean, is_first boolean"
_STATE_SCHEMA = "min_length int, depth int, name string, buckets int, suffixes bigint"


class IndexLevel(NamedTuple):
    """Metadata for one level (suffix array) of the index."""

    name: str
    buckets: int
    suffixes: int


class SuffixIndex:
    """Suffix index stored in a shared ``folder``; reopening resumes after the last committed batch.

    Concurrent writers are not supported. Levels superseded by a merge are deleted only if this
    instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        depth: int = SORT_DEPTH,
    ) -> None:
        self.min_length = min_length
        self.depth = min(depth, min_length)
        if self.depth < GRAM_BYTES:
            raise ValueError(f"Length and depth must be at least {GRAM_BYTES} bytes.")
        self._spark = spark
        self._output = Output(spark, folder)
        self._written: dict[str, ScratchDir] = {}
        self.batches = len(list_committed_dirs(spark, self._output.path("states")))
        self.levels: list[IndexLevel] = []
        if self.batches:
            for row in self._output.read(
                join_path("states", str(self.batches - 1))
            ).collect():
                if (row.min_length, row.depth) != (self.min_length, self.depth):
                    raise ValueError(
                        f"{folder} has length {row.min_length}, depth {row.depth}."
                    )
                self.levels.append(IndexLevel(row.name, row.buckets, row.suffixes))
            self.levels.sort(key=lambda level: -level.suffixes)

    def add(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        merge: bool = True,
    ) -> None:
        """Index a batch and record its matches, both within the batch and with earlier batches.

        Merging levels only benefits later batches, so the last batch can use ``merge=False``.
        """
        ship_package(self._spark)
        texts = docs.select(row_hash(key, text), utf8_bytes(text))
        extract_entries = partial(_entries, self.min_length, self.depth)
        occurrences = scratch_table(texts.mapInArrow(extract_entries, _ENTRY_SCHEMA))
        new_level = self._write_level(occurrences, occurrences.count())
        match_dfs = [
            occurrences.filter("NOT is_first"),
            self._table(new_level).filter("is_repeated"),
        ]
        match_dfs += (
            self._merge_scan(old_level, new_level) for old_level in self.levels
        )
        windows = reduce(
            DataFrame.union, (df.select("tag", "start", "end") for df in match_dfs)
        )
        self._output.write(join_path("matches", str(self.batches)), windows)
        release(occurrences)

        levels, superseded = [*self.levels, new_level], []
        while (
            merge
            and len(levels) > 1
            and levels[-2].suffixes <= 1.5 * levels[-1].suffixes
        ):
            superseded += levels[-2:]
            levels[-2:] = [self._merge(*levels[-2:])]

        # Writing the state commits the batch; after any earlier failure, it must be added again.
        state_rows = [(self.min_length, self.depth, *level) for level in levels]
        state_df = create_local_df(self._spark, state_rows, _STATE_SCHEMA).coalesce(1)
        self._output.write(join_path("states", str(self.batches)), state_df)
        self.levels, self.batches = levels, self.batches + 1
        for level in [*superseded, *levels]:
            self._spark.sql(f"DROP TABLE IF EXISTS {level.name}")
        for name in self._written.keys() & {level.name for level in superseded}:
            self._written.pop(name).delete()
        clean_up_shuffle_files(self._spark)

    def matches(self) -> DataFrame:
        """Return candidate ranges of window starts per ``tag``, covering every repeated window."""
        paths = [
            self._output.path("matches", str(batch_id))
            for batch_id in range(self.batches)
        ]
        return self._spark.read.schema(WINDOW_SCHEMA).parquet(*paths)

    def _merge_scan(self, old_level: IndexLevel, new_level: IndexLevel) -> DataFrame:
        """Return entries whose suffix occurs in both levels and that are not yet marked repeated."""
        entry = F.struct("tag", "start", "end", "is_repeated")
        left, right = (
            self._table(level).filter("is_first").select("suffix", entry.alias(name))
            for level, name in ((old_level, "older"), (new_level, "new"))
        )
        joined = left.join(right.hint("merge"), "suffix")
        return joined.select(F.inline(F.array("older", "new"))).filter(
            "NOT is_repeated"
        )

    def _merge(self, old_level: IndexLevel, new_level: IndexLevel) -> IndexLevel:
        entries = self._table(old_level).union(self._table(new_level))
        return self._write_level(entries, old_level.suffixes + new_level.suffixes)

    def _write_level(self, entries: DataFrame, n_suffixes: int) -> IndexLevel:
        n_buckets = min(
            MAX_BUCKETS, 2 ** (n_suffixes // SUFFIXES_PER_BUCKET).bit_length()
        )
        level_dir = ScratchDir(self._spark, self._output.path("levels"), "suffixes")
        name, path = level_dir.name, level_dir.path
        self._written[name] = level_dir
        suffix_window = Window.partitionBy("suffix").orderBy("suffix")
        is_first, is_last = (
            offset_fn("start").over(suffix_window).isNull()
            for offset_fn in (F.lag, F.lead)
        )
        flags = {
            "is_first": is_first,
            "is_repeated": F.col("is_repeated") | ~(is_first & is_last),
        }
        flagged = (
            entries.filter("is_first")
            .repartition(n_buckets, "suffix")
            .withColumns(flags)
        )
        writer = flagged.write.bucketBy(n_buckets, "suffix").sortBy("suffix")
        writer.saveAsTable(name, "parquet", path=path, compression="zstd")
        return IndexLevel(name, n_buckets, n_suffixes)

    def _table(self, level: IndexLevel) -> DataFrame:
        """Register and read the level's table. Spark gets bucketing metadata only from the catalog."""
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {level.name} ({_ENTRY_SCHEMA}) USING parquet"
            f" CLUSTERED BY (suffix) SORTED BY (suffix) INTO {level.buckets} BUCKETS"
            f" LOCATION {literal(self._output.path('levels', level.name))}"
        )
        return self._spark.table(level.name)


def _entries(
    length: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract suffix entries from (tag, text) batches, flagging duplicates within each buffer."""
    buffered = []
    for tags, texts in (batch.columns for batch in batches):
        content, offsets = get_arrow_buffers(texts)
        row_indices, positions, *window_bounds = find_anchors(
            content, offsets, length, depth
        )
        suffixes = content[
            (offsets[row_indices] + positions)[:, None] + np.arange(depth)
        ]
        fixed_width = pa.Array.from_buffers(
            pa.binary(depth), len(row_indices), [None, pa.py_buffer(suffixes)]
        )
        columns = [
            fixed_width.cast(pa.binary()),
            tags.take(row_indices),
            *np.int32(window_bounds),
        ]
        buffered.append(pa.record_batch(columns, ["suffix", "tag", "start", "end"]))
        if sum(map(len, buffered)) >= SUFFIX_BATCH_SIZE:
            yield from _merge_flagged_windows(buffered)
            buffered = []
    if any(map(len, buffered)):
        yield from _merge_flagged_windows(buffered)


def _merge_flagged_windows(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    # Dictionary codes are assigned to distinct suffixes in order of first appearance.
    codes = table["suffix"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    flags = {"is_repeated": np.bincount(codes)[codes] > 1, "is_first": is_first}
    # Periodic text yields a suffix every few bytes, so merge the adjacent windows of duplicates.
    starts = table["start"].to_numpy()
    ends = table["end"].to_numpy()
    is_boundary = is_first[:-1] | is_first[1:] | (ends[:-1] != starts[1:])
    merged = pa.table(dict(zip(table.column_names, table)) | flags).filter(
        np.append(True, is_boundary)
    )
    return merged.set_column(
        3, "end", [ends[np.append(is_boundary, True)]]
    ).to_batches()
