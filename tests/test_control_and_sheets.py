"""Hand-worked rows for process control, delivery audits, plants and hand-kept sheets."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shopfloor import schema as S
from shopfloor.operators.control import defect_control_chart, defect_drivers
from shopfloor.operators.kpis import kpi_by_plant
from shopfloor.operators.normalize import audit_deliveries
from shopfloor.operators.sheets import merge_sheets, reconcile_sheets


def day(k: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=k)


def test_control_limits_come_from_the_previous_30_days(spark):
    rates = [(0, 50.0), (1, 1.0), (2, 3.0), (2, 5.0), (31, 8.0), (32, 100.0)]
    log = spark.createDataFrame([("M", day(k), r) for k, r in rates] + [("M", day(3), None), (None, day(3), 1.0)], f"{S.MACHINE} string, {S.DATE} date, {S.DEFECT_RATE} double")
    got = {r[S.DATE]: r for r in defect_control_chart(log).collect()}
    assert set(got) == {day(k) for k in (0, 1, 2, 31, 32)}
    # Day 31 sees days 1 and 2 (means 1 and 4); day 32 sees days 2 and 31 (4 and 8).
    assert got[day(31)].Taux_reference == 2.5 and got[day(31)].Limite_haute == pytest.approx(2.5 + 3 * 4.5**0.5)
    assert got[day(32)].Taux_reference == 6.0 and got[day(32)].hors_controle and not got[day(31)].hors_controle
    assert got[day(0)].Taux_reference is None and got[day(1)].Limite_basse is None and not got[day(1)].hors_controle


def test_defect_drivers_equal_least_squares(spark):
    random = np.random.default_rng(0)
    x = np.column_stack([random.integers(500, 1500, 60), random.integers(0, 90, 60), random.integers(0, 2, 60), random.normal(25, 4, 60), random.normal(50, 9, 60)])
    y = np.round(5 + x @ [0.01, 0.2, -3, 0.1, 0.05] + random.normal(0, 2, 60))
    rows = [(int(a), int(b), bool(c), float(d), float(e), int(f)) for (a, b, c, d, e), f in zip(x, y, strict=True)]
    kinds = f"{S.QUANTITY} int, {S.DOWNTIME} int, {S.MAINTENANCE} boolean, {S.TEMPERATURE} double, {S.HUMIDITY} double, {S.DEFECTS} int"
    log = spark.createDataFrame([*rows, (1, 1, True, -999.0, 1.0, 900), (None, 1, True, 1.0, 1.0, 900)], kinds)
    full = np.column_stack([np.ones(60), x])
    want, rest, *_ = np.linalg.lstsq(full, y, rcond=None)
    errors = np.sqrt(rest[0] / 54 * np.diag(np.linalg.inv(full.T @ full)))
    got = defect_drivers(log).collect()
    assert [r.coefficient for r in got] == pytest.approx(want) and [r.erreur_type for r in got] == pytest.approx(errors)
    assert {r.cycles for r in got} == {60}
    assert all(r.coefficient is None for r in defect_drivers(spark.createDataFrame(rows[:1] * 9, kinds)).collect())


def test_audit_counts_a_redelivered_line_once(spark):
    at = dt.datetime(2025, 1, 5, 8)
    line = ["2025-01-02", "M", "Nuit", "op", "abc", "1", "2", "True", "20.0", "50.0"]
    rows = [("f", 2, at, *line), ("f", 2, at, *line), ("f", 5, at + dt.timedelta(days=1), *(["2025-01-06"] + line[1:4] + ["9"] + line[5:]))]
    raw = spark.createDataFrame(rows, "source_file string, line_no int, received_at timestamp_ntz, " + ", ".join(f"{c} string" for c in S.LOG_COLUMNS))
    assert [tuple(r) for r in audit_deliveries(raw).collect()] == [("f", 2, 1, 2, 1, at, at + dt.timedelta(days=1), 3)]


def test_plants_compare_exactly(spark):
    rows = [("P00", 10, 2, 90.0), ("P00", None, 4, None), ("P00 ", 5, 1, 80.0), (None, 1, None, 70.0)]
    log = spark.createDataFrame(rows, f"plant string, {S.QUANTITY} int, {S.DEFECTS} int, {S.EFFICIENCY} double")
    assert {tuple(r) for r in kpi_by_plant(log).collect()} == {("P00", 10, 3.0, 90.0), ("P00 ", 5, 1.0, 80.0), (None, 1, None, 70.0)}


def test_sheets_fill_only_uncovered_machine_days(spark, edge_log):
    rows = [(dt.date(2024, 3, 1), "M01", "Zoé", "p1", "Soir", 7, 1, None), (dt.date(2024, 3, 9), "M01", "Zoé", "p2", "Soir", 8, 2, 3), (dt.date(2024, 3, 9), "M01", "Zoé", "p2", "Soir", 8, 2, 3)]
    sheets = spark.createDataFrame(rows, "date date, machine string, nom_operateur string, produit string, equipe string, quantite_produite int, defauts int, temps_arret_min int")
    merged = merge_sheets(edge_log, sheets).collect()
    added = [r for r in merged if r.origine == "feuille"]
    assert len(merged) == edge_log.count() + 2 and {(r.machine, r.shift, r.operateur, r.produit) for r in added} == {("M01", "Soir", "Zoé", "p2")}
    gaps = {(r.date, r.machine): tuple(r)[2:] for r in reconcile_sheets(edge_log, sheets).collect()}
    assert gaps[dt.date(2024, 3, 1), "M01"] == (2, 1, 2000, 7, 60, 1, 1993)
    assert gaps[dt.date(2024, 3, 9), "M01"] == (0, 2, None, 16, None, 4, None)
    assert gaps[None, None] == (1, 0, 400, None, 40, None, None)
