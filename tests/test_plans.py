"""Physical plan checks: pushdown, no Python in the hot path, no needless shuffles."""

from __future__ import annotations

import os

import pytest

from jobs import job_for

PLAN_JOBS = [
    "kpi_by_machine", "kpi_by_shift", "kpi_by_operator", "daily_trend", "global_stats", "alerts",
    "search", "machine_details", "filter_machine", "alert_counts_by_profile", "alerts_by_profile",
    "batch_search_requests", "batch_machine_details", "normalize_types",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_anywhere(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in PLAN_JOBS:
        plan = plan_of(job_for(name)(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_machine_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(job_for("machine_details")(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(machine), EqualTo(machine,A001)]" in plan


def test_date_range_reaches_the_scan(spark, data_root):
    plan = plan_of(job_for("filter_date_range")(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(date,2025-03-01)" in plan and "LessThanOrEqual(date,2025-03-31)" in plan


def test_alerts_do_not_shuffle(spark, data_root):
    plan = plan_of(job_for("alerts")(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = job_for("kpi_by_shift")(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "temperature" not in read_schema and "humidite" not in read_schema


def test_search_is_a_top_k(spark, data_root):
    df = job_for("search")(spark, os.path.join(data_root, "sf0.001"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString() or \
        "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_global_stats_is_one_scan(spark, data_root):
    df = job_for("global_stats")(spark, os.path.join(data_root, "sf0.001"))
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_batch_search_limits_groups_before_shuffling(spark, data_root):
    df = job_for("batch_search_requests")(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["alert_counts_by_profile"])
def test_profile_counts_take_one_pass(spark, data_root, name):
    df = job_for(name)(spark, os.path.join(data_root, "sf0.001"))
    assert "NestedLoopJoin" not in df._jdf.queryExecution().sparkPlan().toString()
