"""Fair scheduling and group cancellation for long-running Spark jobs."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SCHEDULER_POOL_PROPERTY = "spark.scheduler.pool"
# Model fitting submits a series of short jobs, so cancellation is retried until it catches one.
_CANCEL_INTERVAL_SECONDS = 0.02


class CancelledError(RuntimeError):
    """Raised when a workload is deliberately cancelled."""


class JobControl:
    """Tags a workload's Spark jobs so they can be cancelled without affecting other jobs."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._tag = f"earnscope-{uuid.uuid4().hex}"
        self._changed = threading.Condition()
        self._n_running = 0
        self.is_cancelled = False

    @contextmanager
    def jobs(self, pool: str) -> Iterator[None]:
        """Run the block's Spark jobs, including those from its threads, in a scheduler pool.

        With ``spark.scheduler.mode=FAIR``, pools get equal shares of the executors, so heavy jobs
        in one pool do not starve light jobs in another.
        """
        with self._changed:
            if self.is_cancelled:
                raise CancelledError(f"Work in {pool} was cancelled before it began.")
            self._n_running += 1
        previous_pool = self._context.getLocalProperty(_SCHEDULER_POOL_PROPERTY)
        try:
            self._context.setLocalProperty(_SCHEDULER_POOL_PROPERTY, pool)
            self._context.addJobTag(self._tag)
            yield
        except Exception as error:
            if self.is_cancelled:
                raise CancelledError(f"Work in {pool} was cancelled.") from error
            raise
        finally:
            with self._changed:
                self._n_running -= 1
                self._changed.notify_all()
            self._context.removeJobTag(self._tag)
            self._context.setLocalProperty(_SCHEDULER_POOL_PROPERTY, previous_pool)

    def cancel(self) -> None:
        """Cancel all active :meth:`jobs` blocks and wait for them to exit.

        Must be called from outside those blocks.
        """
        with self._changed:
            self.is_cancelled = True
            while self._n_running:
                self._context.cancelJobsWithTag(self._tag)
                self._changed.wait(_CANCEL_INTERVAL_SECONDS)

    @contextmanager
    def time_limit(self, seconds: float | None) -> Iterator[None]:
        """Cancel the jobs if the block runs longer than ``seconds``; None disables the timeout."""
        timer = threading.Timer(seconds, self.cancel)
        timer.start()
        try:
            yield
        finally:
            timer.cancel()
            timer.join()
