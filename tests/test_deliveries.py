"""Tests that incoming CSV lines are imputed and scored using only the saved model."""

from pathlib import Path

import numpy as np
import pytest

from earnscope.cli import main
from earnscope.sources.output import Output
from earnscope.study.codebook import ANSWER_COLUMNS, IMPUTED_COLUMNS, PREDICTORS
from earnscope.workspace import shared_dir
from tests.made_up_tables import survey, write_tables
from tests.support import (
    to_sorted_pandas,
    predicted_income,
    rmse,
    table,
    load_model_rows,
)

# Synthetic interviews. Every third row has one null predictor.
RESPONDENTS = [
    {**person, PREDICTORS[i % 8]: None} if i % 3 == 0 else person
    for i, person in enumerate(survey(900, seed=12))
]


def as_line(person):
    values = (person[name] for name in ("row_id", *ANSWER_COLUMNS))
    return ",".join("NA" if value is None else f'"{value}"' for value in values)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Train on a survey with nulls only in `age`, score RESPONDENTS and return the directory."""
    data_dir = tmp_path_factory.mktemp("deliveries")
    train = survey(2_000, seed=11)
    for person in train[::9]:
        person["age"] = None
    write_tables(data_dir, survey_train=train, survey_test=RESPONDENTS)
    (data_dir / "lines.csv").write_text(
        "\n".join([*map(as_line, RESPONDENTS), "not,a,record"])
    )
    model_path = f"{data_dir}/model"
    lines_path = f"{data_dir}/lines.csv"
    checkpoints = set(Path(shared_dir(spark)).glob("*/rdd-*"))
    main(
        [
            "store-model",
            "--survey",
            f"{data_dir}/survey_train.parquet",
            "--output",
            model_path,
        ],
        spark,
    )
    main(
        [
            "score-lines",
            "--lines",
            lines_path,
            "--model",
            model_path,
            "--output",
            f"{data_dir}/out",
        ],
        spark,
    )
    assert set(Path(shared_dir(spark)).glob("*/rdd-*")) == checkpoints
    return data_dir


def test_imputes_missing_values_and_predicts_income(spark, folder):
    output = Output(spark, f"{folder}/out")
    columns = list(IMPUTED_COLUMNS)
    scored = to_sorted_pandas(output.read("scored"))
    raw = table(folder, "survey_test")
    assert (scored.n_filled == raw[columns].isna().sum(axis=1)).all()
    assert ((scored[columns] == raw[columns]) | raw[columns].isna()).all(axis=None)
    assert scored[columns].notna().all(axis=None)
    is_unscorable = raw[["occrecode", "wrkstat", "gender"]].isna().any(axis=1)
    assert (scored.prediction.isna() == is_unscorable).all()
    assert [row.reason for row in output.read("quarantine").collect()] == [
        "wrong number of fields"
    ]

    mean_imputed_age = (
        scored.age[raw.age.isna()].groupby(raw.maritalcat == "Widowed").mean()
    )
    assert mean_imputed_age[True] - mean_imputed_age[False] > 15
    complete_cases = raw.dropna()
    ols_baseline = predicted_income("ols_log", load_model_rows(folder), complete_cases)
    actual = np.log(complete_cases.realrinc)
    predicted = np.log(scored.prediction[complete_cases.index])
    assert rmse(predicted, actual) <= 1.03 * rmse(np.log(ols_baseline), actual)
