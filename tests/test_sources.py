"""Tests for CSV round trips, raw input parsing, model persistence and the shared directory."""

import itertools
import math
from pathlib import Path

import pytest

from earnscope import workspace
from earnscope.models.linear import FittedModel, LinearModel
from earnscope.operators.clean import MissingColumnsError
from earnscope.runtime import create_local_df
from earnscope.sources.csv_files import read_csv
from earnscope.sources.tables import read_survey, read_table
from earnscope.study.codebook import ANSWER_COLUMNS
from tests.made_up_tables import EDGE_CASE_LABELS


def test_csv_round_trip_preserves_values(spark, output):
    alphabet = ["", *'a ,"\\\n\r\t\0#é\ufeff\U0001f527']
    strings = [
        *map("".join, itertools.product(alphabet, repeat=3)),
        *EDGE_CASE_LABELS,
        None,
    ]
    numbers = itertools.cycle(
        [0.1 + 0.2, -1e-320, 1.7976931348623157e308, math.inf, 1e5, None]
    )
    rows = [(i, text, next(numbers), text) for i, text in enumerate(strings)]
    schema = "id bigint, inner string, number double, last string"
    output.write_csv("table", create_local_df(spark, rows, schema))
    expected = [
        tuple(None if value in ("", "NA") else value for value in row) for row in rows
    ]
    assert sorted(read_csv(spark, output.path("table"), schema).collect()) == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("file_format", ["csv", "large-csv"])
def test_read_survey_resolves_columns_by_header_name(
    spark, tmp_path, ending, file_format
):
    # One synthetic record, with its columns reversed and an unnamed leading row number column.
    header = ",".join(f'"{name}"' for name in ["", *reversed(ANSWER_COLUMNS), "note"])
    record = '"7","Married",NA,"Male","x, ""y""",2,40,"",10,NA,1e+05,1974,"ignored"'
    (tmp_path / "survey.csv").write_text(
        f"{header}{ending}{record}{ending}", newline=""
    )
    actual = read_survey(spark, str(tmp_path), file_format).collect()
    assert actual == [
        (7, 1974, 1e5, None, 10, None, 40, 2, 'x, "y"', "Male", None, "Married")
    ]


def test_read_survey_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "survey.csv").write_text(
        ",".join(["row_id", *ANSWER_COLUMNS[:-1]]) + "\n"
    )
    with pytest.raises(
        MissingColumnsError, match="The survey lacks required columns: maritalcat"
    ):
        read_survey(spark, str(tmp_path), "csv")


def test_save_models_round_trips_and_preserves_unrelated_files(output):
    notes_path = Path(output.folder) / "unfinished" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    models = {
        "m": FittedModel("y", LinearModel(1 / 3, {"a": 1e-300, "intercept": -2.0}))
    }
    output.save_models("models", {"old": models["m"]})
    output.save_models("models", models)
    assert output.load_models("models") == models
    assert output.has("models") and not output.has("unfinished") and notes_path.exists()


def test_checkpoints_and_runs_use_configured_shared_dir(spark):
    configured_dir = spark.conf.get(workspace.SHARED_DIR_SETTING)
    checkpoints_before = set(Path(configured_dir).glob("*/rdd-*"))
    workspace.checkpoint(spark.range(3))
    assert len(set(Path(configured_dir).glob("*/rdd-*")) - checkpoints_before) == 1
    assert workspace.new_run_dir(spark, "job").startswith(configured_dir)


def test_unconfigured_shared_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_DIR_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="folder all executors share"):
        workspace.shared_dir(spark)


def test_large_partition_is_written_to_multiple_csv_files(spark, output, monkeypatch):
    monkeypatch.setattr(
        "earnscope.sources.csv_files.MAX_CELLS_PER_FILE", 80, raising=False
    )
    df = spark.range(0, 100, 1, 1).selectExpr("id", r"concat('a\n', id) AS text")
    output.write_csv("rows", df)
    files = list(Path(output.path("rows")).glob("*.csv"))
    assert len(files) == 3 and all(
        path.read_text().startswith("id,text\n") for path in files
    )
    assert (
        sorted(read_csv(spark, output.path("rows"), df.schema).collect())
        == df.collect()
    )
