"""Every report with a SQL statement of its result equals it, on the stored tables."""

from __future__ import annotations

import os

import pytest

from compare import duckdb_result, rows_of, same_rows, spark_rows
from jobs import job_for
from shopfloor.plans.sql import report_sql, report_sql_names

ORDERED = {"daily_trend", "daily_trend_for_period", "daily_alert_counts", "stream_daily_trend",
           "incremental_daily_trend_merge"}
# Staged from the table outside the library; checked by the entry-point tests.
STAGED = {"read_production_csv"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", [n for n in report_sql_names() if n not in STAGED])
def test_job_matches_report_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = job_for(name)(spark, data_dir)
    ref = duckdb_result(data_dir, report_sql(name))
    assert list(got.columns) == list(ref.columns)
    ok, msg = same_rows(spark_rows(got), rows_of(ref), ordered=name in ORDERED)
    assert ok, msg
