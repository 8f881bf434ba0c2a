"""Check that every job with a reference SQL query returns the same rows as DuckDB on dirty input tables."""

import importlib

import pytest

from recordmill.jobs import JOBS, PACKAGES
from tests.support import assert_same_rows, run_sql

EXPECTED_SQL = {
    name: query
    for package in PACKAGES
    for name in package.__all__
    if (
        query := getattr(
            importlib.import_module(f"{package.__name__}.expected_sql"),
            name.upper(),
            None,
        )
    )
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_sql_without_nested_loop_joins_or_row_wise_udfs(
    spark, rough_tables, events, name
):
    expected = run_sql(EXPECTED_SQL[name], rough_tables)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, rough_tables), expected)
    plans = events.plans()
    assert plans and not [
        operator for operator in FORBIDDEN_OPERATORS if operator in plans
    ]


def test_only_exempt_jobs_lack_expected_sql():
    assert set(JOBS) - set(EXPECTED_SQL) == {
        "bond_price_model",
        "borough_dissolve",
        "borough_outlines",
        "land_outlines_exact",
        "land_without_water",
        "ridership_weather_model",
        "table_catalog",
        "task_reward_median_approx",
        "task_sample_per_requester",
        "task_type_classifier",
    }
