"""Test that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from pathlib import Path

import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException

from earnscope.plans.streams import stream_score_income
from earnscope.runtime import create_local_df
from earnscope.sources.tables import read_train_survey
from earnscope.streaming.feed import read_feed
from earnscope.streaming.jobs import (
    IncomeGapTracker,
    IncomeScorer,
    MissingRateMonitor,
    SurveyUpsert,
)
from earnscope.streaming.keyed_table import KeyedTable
from earnscope.study.codebook import PREDICTORS
from tests.made_up_tables import feed, write_table
from tests.support import assert_same_rows, predicted_income, run_sql, load_model_rows

JOBS = {
    "stream_upsert_survey": SurveyUpsert,
    "stream_missing_rates": lambda survey, output: MissingRateMonitor(output),
    "stream_income_gap": lambda survey, output: IncomeGapTracker(output),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes chunks of the `odd_dir` feed and returns the input stream.

    The feed is split into three chunks. Each is written as one file and read as one micro-batch.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_chunks(*chunk_ids):
        for chunk_id in chunk_ids:
            write_table(
                input_dir / f"{chunk_id}.parquet",
                "survey_feed",
                feed(400, seed=3)[chunk_id::3],
            )
        return read_feed(spark, str(input_dir), files_per_batch=1)

    return write_chunks


def assert_scores(scored_df, data_dir):
    messages = pd.read_parquet(f"{data_dir}/survey_feed.parquet").drop_duplicates(
        "message_id"
    )
    messages = messages.set_index("message_id").sort_index()
    complete_cases = messages.dropna(subset=list(PREDICTORS))
    expected = predicted_income(
        "ols_log", load_model_rows(data_dir), complete_cases
    ).reindex(messages.index)
    scores = scored_df.toPandas().set_index("message_id").sort_index()
    assert (scores.row_id == messages.row_id).all()
    assert_allclose(scores.prediction, expected, rtol=1e-7)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failure_after_write(
    spark, odd_dir, output, deliver, monkeypatch, name
):
    def create_job():
        return JOBS[name](read_train_survey(spark, odd_dir), output)

    def upsert_then_fail(table, rows, batch_id, original_upsert=KeyedTable.upsert):
        original_upsert(table, rows, batch_id)
        raise RuntimeError("made-up failure")

    assert not create_job().catch_up(deliver(0)).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        create_job().catch_up(deliver(1))
    assert_same_rows(
        create_job().catch_up(deliver(2)).collect(), run_sql(name, odd_dir)[1]
    )


def test_each_message_is_scored_exactly_once(spark, data_dir):
    assert_scores(stream_score_income(spark, data_dir), data_dir)


def test_scoring_resumes_with_saved_model(spark, odd_dir, sample_dir, output, deliver):
    IncomeScorer(read_train_survey(spark, odd_dir), output).catch_up(deliver(0))
    resumed_job = IncomeScorer(read_train_survey(spark, sample_dir), output)
    assert_scores(resumed_job.catch_up(deliver(1, 2)), odd_dir)


def test_snapshots_keep_highest_version_and_support_time_travel(spark, tmp_path):
    schema = "id int, version int, value string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], ["version"], batches_per_snapshot=2
    )
    table.start_from(
        create_local_df(spark, [(1, None, "base"), (2, None, "base")], schema)
    )
    changes = [(1, 5, "new"), (3, 1, "added"), (1, 4, "late"), (3, 1, "again")]
    for batch_id, row in enumerate(changes):
        table.upsert(create_local_df(spark, [row], schema), batch_id)
    assert len(list(Path(tmp_path, "snapshot").iterdir())) == 3
    assert sorted(table.read().collect()) == [
        (1, 5, "new"),
        (2, None, "base"),
        (3, 1, "again"),
    ]
    assert table.read(before=3, keys=spark.range(3, 9)).collect() == [(3, 1, "added")]
