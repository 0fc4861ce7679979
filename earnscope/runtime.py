"""Utilities for Spark sessions, caching, partition sizing and concurrent jobs."""

import contextvars
import math
import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_PARALLEL_JOBS = 8

_EXCHANGE_NODE = re.compile(r"^[ :+-]*\w*Exchange ", re.MULTILINE)
_cache_lock = threading.Lock()
_cache_ref_counts: Counter[int] = Counter()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master, memory and directories come from ``spark-submit``."""
    defaults = {
        "spark.app.name": "earnscope",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Chained imputation checkpoints after every step; let Spark clean up stale checkpoints.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Checkpoints use this serializer, and an imputation chain reads each one many times.
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
        "spark.kryoserializer.buffer.max": "1g",
        # A sweep generates more classes than the default 100 entries, and the next reuses them all.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The JVM does not JIT-compile longer methods, which scoring wide models would generate.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Spark regenerates the plan description after every stage, even if it is never read.
        "spark.sql.ui.explainMode": "simple",
        # Avoid sending the call site of every column expression to the JVM.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # With a single session, an isolated class loader only slows compilation of generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Batch jobs benefit more from GC throughput than from short pauses.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        # Each model is tuned in its own scheduler pool, so forests don't block short boosting jobs.
        "spark.scheduler.mode": "FAIR",
        # Streaming state retains every message ID, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    return SparkSession.builder.config(
        map={**defaults, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context so that multiple passes can reuse it.

    Lineage is preserved, so blocks lost with an executor are recomputed. Concurrent jobs caching
    the same plan share a reference-counted cache. Data the caller already persisted stays cached.
    """
    plan_hash = df.semanticHash()
    with _cache_lock:
        cached_by_caller = (
            not _cache_ref_counts[plan_hash] and df.storageLevel != StorageLevel.NONE
        )
        if not cached_by_caller:
            if not _cache_ref_counts[plan_hash]:
                df.persist(level)
            _cache_ref_counts[plan_hash] += 1
    try:
        yield df
    finally:
        if not cached_by_caller:
            with _cache_lock:
                _cache_ref_counts[plan_hash] -= 1
                if not _cache_ref_counts[plan_hash]:
                    del _cache_ref_counts[plan_hash]
                    df.unpersist()


def choose_partition_count(n_rows: int, min_rows: int = MIN_ROWS_PER_TASK) -> int:
    """Choose a partition count: few partitions for small tables, bounded sizes for large ones.

    ``min_rows`` is the smallest row count that justifies a task; raise it when rows are cheap.
    """
    return math.ceil(max(1, math.sqrt(n_rows / min_rows), n_rows / MAX_ROWS_PER_TASK))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions before expensive work.

    Large tables are returned unchanged. So are plans with a shuffle: Spark sizes those itself,
    and counting their partitions would trigger the shuffle.
    """
    if _EXCHANGE_NODE.search(df._jdf.queryExecution().executedPlan().toString()):
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_by_keys(
    df: DataFrame, n_rows: int, *keys: str, min_rows: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Hash-partition rows evenly by their unique ``keys`` and sort within partitions.

    The partitioning depends only on the data, not on input files or cluster size, so
    floating-point sums and MLlib's seeded samples are reproducible across runs.
    """
    return df.repartition(
        choose_partition_count(n_rows, min_rows), *keys
    ).sortWithinPartitions(*keys)


@contextmanager
def side_jobs(
    spark: SparkSession, at_once: int = MAX_PARALLEL_JOBS
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits calls to a pool of up to ``at_once`` threads.

    On exit, wait for running calls and cancel pending ones.
    """

    def submit(func: Callable, *args: object) -> Future:
        thread_target = inheritable_thread_target(spark)(func)
        return pool.submit(contextvars.copy_context().run, thread_target, *args)

    with ThreadPoolExecutor(at_once) as pool:
        try:
            yield submit
        finally:
            pool.shutdown(cancel_futures=True)


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_PARALLEL_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that its Spark jobs run concurrently."""
    with side_jobs(spark, at_once) as submit:
        futures = [submit(func, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
