"""Shared storage for checkpoints and job output tables, accessible to all executors."""

import atexit
import functools
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# Write options for the _SUCCESS marker that `list_committed_dirs` needs; some clusters disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_setup_lock = threading.RLock()
_shipped_contexts = weakref.WeakSet()
# Directories of the intermediate tables written by this process; `release` deletes only these.
_scratch_dirs: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_operator_tables: ContextVar[list[DataFrame]] = ContextVar("operator_tables")


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine may leave the setting out and gets a temporary folder. On a cluster
    that would lose data with every executor, so there it is an error.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    f"Set {SHARED_DIR_SETTING} to a folder all executors share."
                )
            folder = _create_temp_dir()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for the output of one job run."""
    return join_path(shared_dir(spark), "earnscope", f"{name}-{uuid.uuid4().hex[:12]}")


class ScratchDir:
    """A uniquely named scratch directory under ``parent`` that the caller can delete."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.name = f"{purpose}_{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._file_system, self._location = _locate(spark, self.path)

    def delete(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_dir(df.sparkSession)
    result_df = df.checkpoint()
    return _register_scratch_dir(
        result_df, result_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, truncating its lineage.

    Unlike a checkpoint, the table has size statistics and supports column pruning.
    """
    folder = new_run_dir(df.sparkSession, "scratch")
    df.write.parquet(folder, compression="zstd")
    return _register_scratch_dir(
        df.sparkSession.read.schema(df.schema).parquet(folder), folder
    )


def bucketed_table(
    df: DataFrame, column: str, num_buckets: int | None = None
) -> DataFrame:
    """Like :func:`scratch_table`, but joins and aggregations on ``column`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should hold few
    distinct values of ``column``. ``num_buckets`` defaults to the number of shuffle partitions.
    """
    spark = df.sparkSession
    requested_buckets = num_buckets or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_count = min(
        requested_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Bucketing metadata lives only in the catalog, but the entry is needed just to load the table.
    name = f"earnscope_{uuid.uuid4().hex}"
    folder = new_run_dir(spark, "scratch")
    fs, hadoop_path = _locate(spark, folder)
    path = fs.makeQualified(hadoop_path).toString()
    df.write.bucketBy(bucket_count, column).saveAsTable(
        name, "parquet", path=path, compression="zstd"
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return _register_scratch_dir(table, folder)


def release(*tables: DataFrame) -> None:
    """Delete the files backing checkpoints and scratch tables that are no longer needed.

    Other DataFrames are ignored.
    """
    for table in tables:
        if folder := _scratch_dirs.pop(table, None):
            fs, hadoop_path = _locate(table.sparkSession, folder)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """Release the tables materialized by the block and its background jobs, even on failure.

    Yields an empty list; tables appended to it are retained after the block exits.
    """
    created_tables, retained_tables = [], []
    token = _operator_tables.set(created_tables)
    try:
        yield retained_tables
    finally:
        _operator_tables.reset(token)
        release(*(table for table in created_tables if table not in retained_tables))
        _operator_tables.get([]).extend(retained_tables)


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap an operator to return a scratch table and release its intermediates, even on failure."""

    @functools.wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_tables() as retained_tables:
            retained_tables.append(scratch_table(operator(*args, **kwargs)))
        return retained_tables[0]

    return wrapper


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files before its periodic 30-minute GC."""
    spark._jvm.System.gc()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_committed_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of direct subdirectories that contain a ``_SUCCESS`` marker."""
    fs, root = _locate(spark, folder)
    if not fs.exists(root):
        return []
    subdirs = [
        status.getPath() for status in fs.listStatus(root) if status.isDirectory()
    ]
    return sorted(
        path.getName() for path in subdirs if fs.exists(path.suffix("/_SUCCESS"))
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they need no install."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = (
            _create_temp_dir()
            if _is_local_mode(spark)
            else new_run_dir(spark, "package")
        )
        fs, zip_path = _locate(
            spark, join_path(folder, f"earnscope-{uuid.uuid4().hex[:12]}.zip")
        )
        with closing(fs.create(zip_path)) as stream:
            stream.write(zip_buffer.getvalue())
        sc.addPyFile(fs.makeQualified(zip_path).toUri().toString())
        _shipped_contexts.add(sc)


def _register_scratch_dir(table: DataFrame, folder: str) -> DataFrame:
    _scratch_dirs[table] = folder
    _operator_tables.get([]).append(table)
    return table


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _create_temp_dir() -> str:
    """Create a temporary directory that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="earnscope-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
