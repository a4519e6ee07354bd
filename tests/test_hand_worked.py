"""Reports whose results are worked out by hand, and stores that are rerun or fail midway."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import same_rows, spark_rows
from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.operators.normalize import clean_lines, clean_rejects
from shopfloor.operators.requests import batch_machine_details
from shopfloor.operators.sheets import sheets_as_log
from shopfloor.plans import exports
from shopfloor.plans.landing import ingest_lines, read_ingested, search_ingested
from shopfloor.sources import versions

MAR1, MAR2, MAR4 = (dt.date(2024, 3, d) for d in (1, 2, 4))
RAW = f"source_file string, line_no int, {', '.join(c + ' string' for c in S.LOG_COLUMNS)}, commentaire string"


def check(df, want):
    ok, msg = same_rows(spark_rows(df), want)
    assert ok, msg


def test_daily_trend_by_machine(edge_log):
    check(op.daily_trend_by_machine(op.enrich(edge_log)), [
        ("M01", MAR1, 2000, 30.0, 96.25), ("M01", MAR2, 800, 50.0, 99.0), ("M02", MAR2, 2400, 12.0, 92.375),
        ("M02", MAR4, 0, 3.0, -10.0), ("M03", MAR4, 500, 5.0, None), (None, None, 400, 40.0, None)])


def test_kpi_by_machine_shift(edge_log):
    check(op.kpi_by_machine_shift(op.enrich(edge_log)), [
        ("M01", "Matin", 1000, 10.0, 0.0, 1.0, 100.0, 1), ("M01", "Nuit", 1000, 50.0, 60.0, 5.0, 92.5, 1),
        ("M01", "Après-midi", 800, 50.0, 8.0, 6.25, 99.0, 1), ("M02", "Matin", 2400, 12.0, 61.0, 1.0, 92.375, 2),
        ("M02", "Nuit", 0, 3.0, 880.0, None, -10.0, 1), ("M03", "Nuit", 500, 5.0, None, 1.0, None, 1),
        (None, None, 400, 40.0, None, 10.0, None, 1)])


def test_downtime_by_machine_week(edge_log):
    # The 4th of March 2024 is a Monday.
    week = dt.date(2024, 2, 26)
    check(op.downtime_by_machine_week(edge_log), [
        ("M01", week, 3, 68, 68 / 3, 2 / 3), ("M02", week, 2, 122, 61.0, 1.0), ("M02", MAR4, 1, 880, 880.0, 1.0),
        ("M03", MAR4, 1, None, None, 0.0), (None, None, 1, None, None, 0.0)])


def test_period_and_machine_reports(edge_log):
    log = op.enrich(edge_log)
    period = {"date_from": "2024-03-02", "date_to": MAR2}
    check(op.kpi_by_machine_for_period(log, **period), [("M01", 800, 50.0, 8.0, 6.25, 99.0), ("M02", 2400, 12.0, 61.0, 1.0, 92.375)])
    check(op.kpi_by_operator_for_period(log, **period), [("op_a", 800, 50.0, 99.0, 1), ("op_b", 2400, 12.0, 92.375, 2)])
    check(op.daily_trend_for_period(log, **period), [(MAR2, 3200, 74 / 3, (99 + 2 * 92.375) / 3)])
    check(op.period_global_stats(log, **period), [(3200, 74, (99 + 2 * 92.375) / 3, 2, 2, 3)])
    check(op.kpi_by_shift_for_machine(log, "M02"), [("Matin", 2400, 12.0, 92.375), ("Nuit", 0, 3.0, -10.0)])
    found = op.alerts_for_machine_period(log, "M01", MAR1, MAR2).select(S.DATE, S.SHIFT)
    check(found, [(MAR2, "Après-midi")])


def test_sheets_and_logged_details(spark, edge_log):
    sheets = spark.createDataFrame(
        [(MAR1, "M01", "op_a", "p1", "Soir", 100, 2, 16), (MAR2, "M01", "op_b", "p2", "Soir", 300, 3, None)],
        "date date, machine string, nom_operateur string, produit string, equipe string, quantite_produite int, defauts int, temps_arret_min int")
    check(op.kpi_by_machine(op.enrich(sheets_as_log(sheets))), [("M01", 400, 2.5, 16.0, 1.5, 98.0)])
    requests = spark.createDataFrame(
        [(7, "/machines/{id}/details", "M03"), (8, "/machines/{id}/details", "M9"), (9, "/health/", None)],
        "request_id long, endpoint string, machine_id string")
    got = batch_machine_details(requests, op.enrich(edge_log)).collect()
    assert [(r["request_id"], r["machine"]) for r in got] == [(7, "M03")]
    assert 500 in tuple(got[0]) and 45.0 in tuple(got[0])


# Delivered lines made up for the tests: a redelivered one, spelling variants, and fields that cannot be used.
LINES = [
    ("f1", 2, "2025-3-7", " a001\t", "NUIT ", "Ana", "900", "9", "16", "oui", "21.5", "50", "late"),
    ("f1", 2, "2025-3-7", " a001\t", "NUIT ", "Ana", "900", "9", "16", "oui", "21.5", "50", "late"),
    ("f1", 3, "n/a", "é1", "après-MIDI", " Bo", "12.7", "1", "0", "1", "1e1", None, None),
    ("f2", 2, None, " ", "Soir", None, "1", None, None, None, None, None, "x"),
]


def test_clean_lines(spark):
    raw = spark.createDataFrame(LINES, RAW)
    got = clean_lines(raw)
    assert got.columns == [S.SOURCE_FILE, S.LINE_NO, *S.LOG_COLUMNS]
    check(got, [
        ("f1", 2, dt.date(2025, 3, 7), "A001", "Nuit", "Ana", 900, 9, 16, None, 21.5, 50.0),
        ("f1", 3, None, "é1", "Après-midi", " Bo", 12, 1, 0, True, 10.0, None),
        ("f2", 2, None, None, None, None, 1, None, None, None, None, None)])
    check(clean_rejects(raw), [("f1", 2, "maintenance_preventive", "oui"), ("f1", 3, "date", "n/a"), ("f2", 2, "shift", "Soir")])


def test_search_of_delivered_lines_keeps_extra_columns(spark):
    got = search_ingested(spark.createDataFrame(LINES, RAW), machine=" a001\t", limit=5).collect()
    assert [(r["rank"], r["commentaire"], r["Efficacite"]) for r in got] == [(1, "late", 98.0), (2, "late", 98.0)]


def test_loading_again_replaces_the_log(spark, scratch):
    raw = spark.createDataFrame(LINES, RAW)
    table, quarantine = os.path.join(scratch, "log"), os.path.join(scratch, "quarantine")
    first, _ = ingest_lines(raw, table, quarantine)
    second, _ = ingest_lines(raw, table, quarantine)
    assert first != second == versions.latest(spark, table)
    assert read_ingested(spark, second).count() == len(LINES)


def test_a_refresh_that_fails_midway_changes_nothing(spark, edge_log, scratch, monkeypatch):
    log = op.enrich(edge_log)
    before, _ = exports.refresh_dashboard(log, scratch)

    def write(df, path, write=exports.write_json_lines):
        if path.endswith("kpi_trends"):
            raise OSError("disk full")
        return write(df, path)

    monkeypatch.setattr(exports, "write_json_lines", write)
    with pytest.raises(OSError, match="disk full"):
        exports.refresh_dashboard(log, scratch)
    assert versions.latest(spark, scratch) == before
