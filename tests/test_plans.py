"""Physical-plan checks: core jobs stay in the JVM and push filters to the scan."""

import pytest

from barsmith import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

CORE = [
    "plan_start_dates", "extract_window", "standardize_feed", "new_rows", "validate_bars", "fetch_validation",
    "dq_violation_rows", "restated_bars", "coverage_holes", "daily_returns", "max_drawdown", "rolling_beta",
    "econ_point_in_time", "portfolio_daily_value",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_job_has_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_feed_window_reaches_the_scan(spark):
    text = plan_text(jobs.standardize_feed(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2020-01-01), LessThan(date,2027-01-01)" in text.split("PushedFilters: ")[1]


def test_anti_join_reads_only_key_columns(spark):
    text = plan_text(jobs.new_rows(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<date:date,ticker:string>" in text
