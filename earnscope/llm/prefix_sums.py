"""Distributed prefix sums that avoid an unpartitioned window, which would run in a single task."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.runtime import create_local_df
from earnscope.workspace import scratch_table


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its exclusive prefix sum in sort order.

    Amounts must be non-negative integers. Each range partition computes its own running totals;
    only one total per partition is collected, and the resulting offsets are broadcast back. ``df``
    is scanned twice, once to sample the range bounds, so it should be materialised.
    """
    names = list(amounts)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                values = batch[name].to_numpy()
                sums = pa.array(running_totals[name] + np.cumsum(values))
                batch = batch.set_column(batch.schema.get_field_index(name), name, sums)
                running_totals[name] += int(values.sum())
            yield batch

    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({name: amount.cast("bigint") for name, amount in amounts.items()})
        .withColumn("_range", F.spark_partition_id())
    )
    # Range bounds are sampled, so materialise to give the totals and the result the same bounds.
    local_sums_df = scratch_table(
        partitioned_df.mapInArrow(accumulate, partitioned_df.schema)
    )

    offsets, next_offsets = [], [0] * len(names)
    for partition_id, *totals in sorted(
        local_sums_df.groupBy("_range").max(*names).collect()
    ):
        offsets.append((partition_id, next_offsets))
        next_offsets = [offset + total for offset, total in zip(next_offsets, totals)]
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_range int, _offsets array<bigint>"
    )
    prefix_sum_cols = {
        name: F.col("_offsets")[i] + F.col(name) - amounts[name]
        for i, name in enumerate(names)
    }
    joined_df = local_sums_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumns(prefix_sum_cols).drop("_range", "_offsets")
