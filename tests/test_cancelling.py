"""Tests for scheduler pool assignment and cancellation of concurrent Spark jobs."""

import time

import pytest
from pyspark.sql import functions as F

from earnscope.cancelling import CancelledError, JobControl
from earnscope.runtime import parallel_map, side_jobs


def wait_in_a_task(spark, seconds):
    sleep_expr = F.reflect(
        F.lit("java.lang.Thread"), F.lit("sleep"), F.lit(10).cast("bigint")
    )
    return len(spark.range(0, 100 * seconds, 1, 1).select(sleep_expr).collect())


def test_cancels_jobs_across_threads_without_affecting_unrelated_jobs(spark):
    control = JobControl(spark)
    start_time = time.monotonic()
    with side_jobs(spark) as submit:
        unrelated_job = submit(wait_in_a_task, spark, 3)
        with pytest.raises(CancelledError), control.time_limit(1), control.jobs("slow"):
            assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") == "slow"
            parallel_map(
                spark, lambda seconds: wait_in_a_task(spark, seconds), [120, 120]
            )
        assert unrelated_job.result() == 300
    assert time.monotonic() - start_time < 60 and not spark.sparkContext.getJobTags()
    with pytest.raises(CancelledError), control.jobs("late"):
        pytest.fail("Cancelled work went on.")
