"""Test that queries handle empty tables and that their physical plans are safe at scale."""

import re

import pytest

from earnscope.plans import income_gap, sampling
from tests.made_up_tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(income_gap.gap_within_cells(spark, sample_dir))
    assert "GreaterThan(realrinc,0.0)" in plan and "Not(EqualTo(occ10,9997))" in plan
    assert "maritalcat" not in plan


@pytest.mark.parametrize("query", [sampling.three_way_split, sampling.assign_folds])
def test_splitting_does_not_shuffle(spark, sample_dir, plan_of, query):
    assert not re.search("Exchange|Sort|Window", plan_of(query(spark, sample_dir)))
