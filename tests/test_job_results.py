"""Test every job with an exact result against its SQL or brute-force reference implementation."""

import pytest

from answerlake.jobs import discover_jobs
from tests.expected import (
    BRUTE_FORCE_JOBS,
    SQL_DEFINITIONS,
    expected_columns,
    expected_rows,
)
from tests.lakes import assert_rows

# These jobs have no single correct result; their own test modules check their invariants.
PROPERTY_TESTED_JOBS = {
    "approx_frequent_answers",
    "approx_numeric_quantiles",
    "approx_question_cardinality",
    "load_fund_asset_model",
    "peer_clusters",
    "predict_approval",
    "predict_turnaround",
    "unusual_questionnaires",
}


def test_every_job_has_test_coverage():
    assert sorted(
        [*SQL_DEFINITIONS, *BRUTE_FORCE_JOBS, *PROPERTY_TESTED_JOBS]
    ) == sorted(discover_jobs())


def test_expected_results_are_non_empty_for_edge_case_input(awkward_lake):
    assert [
        name
        for name in [*SQL_DEFINITIONS, *BRUTE_FORCE_JOBS]
        if not expected_rows(name, awkward_lake)
    ] == []


@pytest.mark.parametrize("name", sorted([*SQL_DEFINITIONS, *BRUTE_FORCE_JOBS]))
def test_job_result_matches_reference(spark, lake, name):
    result_df = discover_jobs()[name](spark, lake)
    expected = expected_rows(name, lake)
    if name in SQL_DEFINITIONS and expected:
        assert result_df.columns == list(expected[0])
    assert result_df.dtypes == expected_columns(name)
    assert_rows(result_df, expected)


@pytest.mark.parametrize("name", sorted(PROPERTY_TESTED_JOBS))
def test_job_result_has_expected_schema(spark, awkward_lake, name):
    assert discover_jobs()[name](spark, awkward_lake).dtypes == expected_columns(name)
