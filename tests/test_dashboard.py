"""The dashboard refresh: every report equals its standalone version, and publication is all-or-nothing."""

from __future__ import annotations

import json
import os

import pytest

from compare import same_rows, spark_rows
from shopfloor import operators as op
from shopfloor.operators.dashboard import dashboard_aggregates, reports_from_aggregates
from shopfloor.plans.exports import DASHBOARD_REPORTS, refresh_dashboard
from shopfloor.sources import versions
from shopfloor.sources.tables import read_enriched_log

STANDALONE = {
    "kpi_machines": op.kpi_by_machine, "kpi_shifts": op.kpi_by_shift, "kpi_operators": op.kpi_by_operator,
    "kpi_trends": op.daily_trend, "kpi_global": op.global_stats, "machines": op.list_machines,
    "health": op.record_count,
}


@pytest.mark.parametrize("source", ["edge", "odd"])
def test_reports_from_one_pass_equal_standalone(spark, data_root, edge_log, source):
    log = op.enrich(edge_log) if source == "edge" else read_enriched_log(spark, os.path.join(data_root, "odd"))
    reports = reports_from_aggregates(dashboard_aggregates(log))
    for name, fn in STANDALONE.items():
        want = fn(log)
        assert reports[name].columns == want.columns, name
        ok, msg = same_rows(spark_rows(reports[name]), spark_rows(want), ordered=name == "kpi_trends")
        assert ok, f"{name}: {msg}"


def test_empty_log(spark, edge_log):
    reports = reports_from_aggregates(dashboard_aggregates(op.enrich(edge_log.limit(0))))
    assert [tuple(r) for r in reports["kpi_global"].collect()] == [(None, None, None, 0, 0, 0)]
    assert [tuple(r) for r in reports["health"].collect()] == [(0,)]
    assert reports["kpi_machines"].count() == 0


def test_refresh_writes_every_report(spark, edge_log, scratch):
    log = op.enrich(edge_log)
    path, counts = refresh_dashboard(log, os.path.join(scratch, "dash"))
    assert versions.latest(spark, os.path.join(scratch, "dash")) == path
    got = {r["report"]: r["rows"] for r in counts.collect()}
    assert got == {"kpi_machines": 4, "kpi_shifts": 4, "kpi_operators": 3, "kpi_trends": 4, "kpi_alerts": 5,
                   "kpi_global": 1, "machines": 4, "health": 1}
    lines = spark.read.text(f"{path}/kpi_global").collect()
    assert json.loads(lines[0][0])["cycles_totaux"] == 8
    assert set(DASHBOARD_REPORTS) == set(got)
