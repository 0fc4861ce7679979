"""Tests for caching, intermediate tables, partition sizing and concurrent jobs."""

from pathlib import Path

import pytest

from earnscope.runtime import (
    MAX_ROWS_PER_TASK,
    cached,
    parallel_map,
    choose_partition_count,
    ensure_parallelism,
)
from earnscope.workspace import (
    checkpoint,
    keeps_only_result,
    release,
    scratch_table,
    shared_dir,
)


def is_cached(df):
    return df.storageLevel.useMemory


def shared_files(spark):
    return set(Path(shared_dir(spark)).rglob("part-*"))


def test_shared_cache_persists_until_last_context_exits(spark):
    first = cached(spark.range(77))
    second = cached(spark.range(77))
    first.__enter__()
    with second as df:
        first.__exit__(None, None, None)
        assert is_cached(df)
    assert not is_cached(df)


def test_already_cached_df_is_not_unpersisted(spark):
    df = spark.range(78).cache()
    with cached(df):
        pass
    assert is_cached(df)
    df.unpersist()


def test_partition_count_bounds_rows_per_task():
    assert choose_partition_count(0) == choose_partition_count(1_000) == 1
    assert all(
        10**power / choose_partition_count(10**power) <= MAX_ROWS_PER_TASK
        for power in range(14)
    )


def test_df_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 10, 1, spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_column_named_exchange_is_not_mistaken_for_shuffle(spark):
    df = spark.range(0, 10, 1, 1).toDF("Exchange rate")
    assert (
        ensure_parallelism(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert ensure_parallelism(shuffled_df := df.repartition(2)) is shuffled_df


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("store", [checkpoint, scratch_table])
def test_release_deletes_only_intermediate_tables(spark, output, store):
    files_before = shared_files(spark)
    result_df = output.write("result", spark.range(5))
    intermediate_df = store(result_df)
    assert intermediate_df.count() == 5 and shared_files(spark) > files_before
    release(intermediate_df, result_df)
    assert shared_files(spark) == files_before and result_df.count() == 5


def test_nested_operators_retain_only_outermost_result(spark):
    @keeps_only_result
    def increment_ids(df, times):
        checkpointed_df = checkpoint(df if times == 1 else increment_ids(df, times - 1))
        return checkpointed_df.selectExpr("id + 1 AS id")

    files_before = shared_files(spark)
    result_df = increment_ids(spark.range(1), 3)
    assert result_df.collect() == [(3,)]
    release(result_df)
    assert shared_files(spark) == files_before
