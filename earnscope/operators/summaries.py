"""Aggregation of array-valued summaries, such as cross-product matrices and gradients.

Spark SQL has no aggregate for matrices. Here each task reduces its Arrow batches to one partial
summary per group, and the partials are merged by tree aggregation, so the driver only collects
the results of a few tasks. Partials are always summed in task order, which makes the results
bitwise reproducible.
"""

import functools
import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnscope.workspace import checkpoint, release, ship_package

# Per-group limits on the partials that one task merges sequentially and that the driver collects.
FAN_IN = 256
MAX_COLLECTED_PARTIALS = 64
MAX_GROUPS_IN_MEMORY = 5_000

# Takes the columns of a batch and yields (group, summary); summaries must support `+`.
SummariseFn = Callable[[list[np.ndarray]], Iterable[tuple[int, Any]]]

_PARTIALS_SCHEMA = "group bigint, task bigint, summary binary"


def to_numpy_arrays(columns: Iterable[pa.Array | pa.ChunkedArray]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def rows_by_group(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray | slice]]:
    """Yield each group ID in a batch with the indices or slice that select its rows."""
    if len(group_ids) == 0:
        return
    if group_ids.min() == group_ids.max():
        yield int(group_ids[0]), slice(None)
        return
    order = np.argsort(group_ids, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1):
        yield int(group_ids[indices[0]]), indices


def collect_summaries(
    df: DataFrame, summarise: SummariseFn, large: bool = False
) -> dict[int, Any]:
    """Collect one summary per group. Groups must be inherently few (folds, chains, models).

    Set ``large`` for megabyte-sized summaries to merge them fully before collecting.
    """
    totals: dict[int, Any] = {}
    partials_df = _aggregate_partials(
        df, summarise, 1 if large else MAX_COLLECTED_PARTIALS
    )
    for group, _, summary in sorted(partials_df.collect()):
        _add_summary(totals, group, pickle.loads(summary))
    release(partials_df)
    return totals


def map_summaries(
    df: DataFrame,
    summarise: SummariseFn,
    finalise: Callable[[int, Any], Sequence],
    schema: str,
) -> DataFrame:
    """Build one row per group with ``finalise`` on the executors, for any number of groups."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def finalise_group(partials: pa.Table) -> pa.Table:
        summaries = (
            summary
            for _, summary in _deserialize_summaries(
                partials.sort_by("task").to_batches()
            )
        )
        row = finalise(
            partials["group"][0].as_py(), functools.reduce(operator.add, summaries)
        )
        return pa.Table.from_pylist([dict(zip(arrow_schema.names, row))], arrow_schema)

    partials_df = checkpoint(_aggregate_partials(df, summarise, FAN_IN))
    return partials_df.groupBy("group").applyInArrow(finalise_group, schema)


def _aggregate_partials(
    df: DataFrame, summarise: SummariseFn, max_partitions: int
) -> DataFrame:
    """Tree-aggregate per-group summaries until at most ``max_partitions`` partitions remain."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        entries = (
            entry
            for batch in batches
            for entry in summarise(to_numpy_arrays(batch.columns))
        )
        return _merge_summaries(
            ((group, partition_id), summary) for group, summary in entries
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_summaries(_deserialize_summaries(batches))

    ship_package(df.sparkSession)
    partials_df = df.mapInArrow(summarise_partition, _PARTIALS_SCHEMA)
    # Counting partitions triggers any shuffle in `df`. Collecting or checkpointing this same
    # DataFrame reuses the shuffle output, whereas a derived plan would recompute it.
    n_partitions = partials_df.rdd.getNumPartitions()
    if n_partitions <= max_partitions:
        return partials_df
    partials_df = leaf_df = checkpoint(partials_df)
    while n_partitions > max_partitions:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials_df = (
            partials_df.withColumn("branch", F.floor(F.col("task") / FAN_IN))
            .repartition(n_partitions, "group", "branch")
            .sortWithinPartitions("group", "task")
            .select("group", F.col("branch").alias("task"), "summary")
            .mapInArrow(merge_partials, _PARTIALS_SCHEMA)
        )
    merged_df = checkpoint(partials_df)
    release(leaf_df)
    return merged_df


def _merge_summaries(
    entries: Iterable[tuple[tuple[int, int], Any]],
) -> Iterator[pa.RecordBatch]:
    """Sum summaries by (group, task) key, flushing batches to bound memory use."""
    totals: dict[tuple[int, int], Any] = {}
    for key, summary in entries:
        if key not in totals and len(totals) >= MAX_GROUPS_IN_MEMORY:
            yield _serialize_summaries(totals)
            totals = {}
        _add_summary(totals, key, summary)
    if totals:
        yield _serialize_summaries(totals)


def _add_summary(totals: dict, key: Hashable, summary: Any) -> None:
    totals[key] = totals[key] + summary if key in totals else summary


def _serialize_summaries(totals: dict[tuple[int, int], Any]) -> pa.RecordBatch:
    groups, tasks = zip(*totals)
    summaries = [pickle.dumps(summary) for summary in totals.values()]
    return pa.record_batch({"group": groups, "task": tasks, "summary": summaries})


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Any]]:
    for batch in batches:
        for group, task, summary in zip(*batch.columns):
            yield (group.as_py(), task.as_py()), pickle.loads(summary.as_py())
