"""Tests that reading a CSV file in parallel byte ranges matches a single-task read."""

import itertools
import random

import pytest

from earnscope.runtime import create_local_df
from earnscope.sources.csv_files import read_csv, read_csv_in_ranges

SCHEMA = "id bigint, inner string, last string"


@pytest.fixture(autouse=True)
def small_ranges(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(conf_key, "9001")
    yield
    spark.conf.unset(conf_key)


@pytest.mark.parametrize("n_files", [1, 3])
def test_range_read_matches_single_task_read(spark, output, n_files):
    alphabet = ["", *'1 ,"\\\n\r\0#é\ufeff\ufffe\uffff\U0001f527']
    texts = [*map("".join, itertools.product(alphabet, repeat=3)), None, "NA"]
    # Add a multiline value that spans several byte ranges and whose lines look like CSV records.
    texts.append('1,"x",y\n\n' * 3_000)
    random.Random(1).shuffle(texts)
    rows = [(i, text, texts[i - 1]) for i, text in enumerate(texts)]
    output.write_csv("table", create_local_df(spark, rows, SCHEMA).repartition(n_files))
    path = output.path("table")

    assert spark.read.text(path).rdd.getNumPartitions() > 10
    actual = sorted(read_csv_in_ranges(spark, path, SCHEMA).collect())
    assert len(actual) == len(rows) and actual == sorted(
        read_csv(spark, path, SCHEMA).collect()
    )


def test_handles_multiline_headers_and_skips_blank_lines(spark, tmp_path):
    files = {
        "a.csv": 'id,"in\nner",last\r\n1,"x\r\n\r\ny",z\r\n\r\n2,,"a""\n"',
        "only_header.csv": "id,inner,last\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    actual = sorted(read_csv_in_ranges(spark, str(tmp_path), SCHEMA).collect())
    assert actual == [(1, "x\r\n\r\ny", "z"), (2, None, 'a"\n')]
