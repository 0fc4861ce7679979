"""Shared fixtures for the Spark session and test data directories."""

import functools
import os
import re
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from earnscope.sources.output import Output
from tests.made_up_tables import write_edge_case_tables


def reject_unscalable_plans(action):
    """Wrap a DataFrame action to fail on cartesian or nested loop joins and row-wise Python UDFs."""

    @functools.wraps(action)
    def wrapper(df, *args, **kwargs):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return action(df, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a large UTC offset to expose dates computed in the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # Disable _SUCCESS markers, as some clusters do; jobs that need them must enable them.
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Check every physical plan the tests execute, including the library's intermediate plans.
    dataframe_cls = type(session.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "toArrow", "checkpoint"):
            patch.setattr(
                dataframe_cls,
                name,
                reject_unscalable_plans(getattr(dataframe_cls, name)),
            )
        patch.setattr(
            dataframe_cls,
            "write",
            property(reject_unscalable_plans(dataframe_cls.write.fget)),
        )
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample survey at its smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a few hundred synthetic interviews with edge-case values and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that results must be combined across partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
