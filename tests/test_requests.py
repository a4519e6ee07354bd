"""Replaying logged requests: statuses and bodies agree with the reports answered one by one."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.operators import requests as rq
from shopfloor.operators.requests import batch_machine_exists, search_many
from shopfloor.plans.requests import replay
from shopfloor.sources.tables import read_enriched_log, read_table


def test_replay_bodies(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    log = read_enriched_log(spark, d)
    requests = read_table(spark, d, "api_requests")
    out = replay(requests, log, scratch)
    rows = {r["request_id"]: r for r in out.collect()}
    assert len(rows) == requests.count()

    by_route = {}
    for r in rows.values():
        by_route.setdefault(r["endpoint"], []).append(r)

    machines = by_route["/kpi/machines"][0]
    assert machines["body"] is None and machines["items"] == op.kpi_by_machine(log).count()
    assert spark.read.json(machines["body_path"]).count() == machines["items"]
    glob = json.loads(by_route["/kpi/global"][0]["body"])
    assert glob["cycles_totaux"] == log.count()
    assert json.loads(by_route["/health/"][0]["body"]) == {"data_records": log.count()}

    alerts = by_route["/kpi/alerts"][0]
    assert alerts["body"] is None and alerts["items"] == op.alerts(log).count()
    assert spark.read.text(alerts["body_path"]).count() == alerts["items"]

    exists = {r["request_id"]: r["found"] for r in batch_machine_exists(requests, log).collect()}
    for r in by_route["/machines/{id}/details"]:
        assert r["status"] == (200 if exists[r["request_id"]] else 404)

    req = {r["request_id"]: r for r in requests.where("endpoint = '/search/'").collect()}
    checked = 0
    for r in by_route["/search/"]:
        q = req[r["request_id"]]
        try:
            want = op.search(log, q[S.MACHINE], q[S.SHIFT], q["date_from"], q["date_to"]).count()
        except ValueError:
            assert r["status"] == 400
            continue
        assert r["status"] == 200 and r["items"] == want == len(json.loads(r["body"]))
        checked += 1
        if checked == 25:
            break


def test_replay_answers_unknown_routes_and_writes_nan_as_null(spark, edge_log, scratch):
    log = op.enrich(edge_log.withColumn("temperature", F.lit(float("nan"))))
    # Requests made up for the test.
    asked = [(1, "/nowhere/", None, None), (2, "/machines/{id}/details", "M01", None), (3, "/search/", None, "M01"), (4, None, None, None)]
    requests = spark.createDataFrame(
        [(*a, None, None, None) for a in asked],
        "request_id long, endpoint string, machine_id string, machine string, shift string, date_from string, date_to string")
    got = {r["request_id"]: r for r in replay(requests, log, scratch).collect()}
    assert {k: r["status"] for k, r in got.items()} == {1: 404, 2: 200, 3: 200, 4: 404}
    assert "NaN" not in got[2]["body"] + got[3]["body"] and '"temperature":null' in got[3]["body"]


def test_bulk_search_with_far_dates_and_days_over_the_limit(spark):
    # Invented cycles: a day with more rows than the limit, and dates that no calendar walk should visit.
    days = [None, "0900-01-01", *["2025-01-01"] * 5, "2025-01-02", "9999-12-31"]
    log = op.enrich(spark.createDataFrame(
        [(d, "M1" if k % 2 else None, "Nuit", str(k)) for k, d in enumerate(days)], "date string, machine string, shift string, operateur string"
    ).select(*(F.col(f.name).cast(f.dataType) if f.name in ("date", "machine", "shift", "operateur") else F.lit(None).cast(f.dataType).alias(f.name)
               for f in S.LOG_SCHEMA.fields)))
    asked = [("all", None, None, None, None), ("to", None, None, None, "2025-01-01"), ("from", None, None, "2025-01-02", None),
             ("machine", "M1", "Nuit", "0001-01-01", None), ("reversed", None, None, "2025-01-02", "2025-01-01"), ("unknown", "M9", None, None, None)]
    filters = spark.createDataFrame(asked, "fkey string, m string, s string, d0 string, d1 string") \
        .withColumns({"d0": F.col("d0").cast("date"), "d1": F.col("d1").cast("date")})
    got = {}
    for r in search_many(filters, log, limit=4).orderBy("fkey", "rank").collect():
        got.setdefault(r["fkey"], []).append(int(r["operateur"]))
    assert got == {"all": [0, 1, 2, 4], "to": [1, 2, 4, 6], "from": [7, 8], "machine": [1, 3, 5, 7]}


def test_bulk_search_sorts_small_parts_of_a_busy_day(spark, monkeypatch):
    # Invented cycles: one machine with 300 cycles on one day, dealt to tasks of about 20 rows.
    monkeypatch.setattr(rq, "ROWS_AT_ONCE", 10)
    monkeypatch.setattr(rq, "SHARE_ROWS", 20)
    fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.LOG_SCHEMA.fields if f.name not in ("date", "machine", "quantite_produite")]
    log = op.enrich(spark.range(300).select(
        F.lit("2025-01-01").cast("date").alias("date"), F.lit("M1").alias("machine"), F.col("id").cast("int").alias("quantite_produite"), *fields))
    filters = spark.createDataFrame([("a", "M1", None, None, None)], "fkey string, m string, s string, d0 date, d1 date")
    found = search_many(filters, log, limit=7)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # The rows are dealt out before each task sorts its own and keeps the first.
    assert "share" in plan and plan.index("WindowGroupLimit") < plan.index("share") and "Partial" in plan
    assert [r["quantite_produite"] for r in found.orderBy("rank").collect()] == list(range(7))


def test_bulk_search_stops_a_busy_day_at_the_shift_that_fills_the_answer(spark):
    # Invented cycles of one day: of M1 and without a machine, 20 in each of three shifts and 20 without a shift.
    fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.LOG_SCHEMA.fields if f.name not in ("date", "machine", "shift", "quantite_produite")]
    shifts = F.array(F.lit(None).cast("string"), F.lit(""), F.lit("Matin"), F.lit("Nuit"))
    log = op.enrich(spark.range(160).select(
        F.lit("2025-01-01").cast("date").alias("date"), F.when(F.col("id") % 2 == 0, "M1").alias("machine"),
        F.get(shifts, (F.col("id") / 2).cast("int") % 4).alias("shift"), F.col("id").cast("int").alias("quantite_produite"), *fields))
    asked = [("all", None, None), ("machine", "M1", None), ("shift", None, "Nuit"), ("both", "M1", "Nuit")]
    filters = spark.createDataFrame([(*a, None, None) for a in asked], "fkey string, m string, s string, d0 date, d1 date")
    got = {name: [] for name, *_ in asked}
    for r in search_many(filters, log, limit=25).orderBy("fkey", "rank").collect():
        got[r["fkey"]].append(tuple(r[c] for c in S.LOG_COLUMNS))
    for name, machine, shift in asked:
        assert got[name] == [tuple(r[c] for c in S.LOG_COLUMNS) for r in op.search(log, machine, shift, limit=25).orderBy("rank").collect()]
    # No row after these is sent to be sorted.
    days = rq._days_by_key(log.withColumn("day", F.unix_date("date")), [(False, False), (True, False), (False, True), (True, True)], 25)
    upto = {tuple(r[c] for c in rq.KEY): r["days"][0]["upto"] for r in days.collect()}
    assert upto[False, False, "", ""] == (None, "") and upto[True, False, "M1", ""] == ("M1", "")
    assert upto[False, True, "", "Nuit"] == ("M1", "Nuit") and upto[True, True, "M1", "Nuit"] is None
