"""Properties on random logs: report totals agree, and bulk search equals one-by-one search."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.operators.requests import batch_search_requests

MACHINES = [None, "A001", "a001", "A001 ", "B002"]
SHIFTS = [None, "Matin", "Nuit", "Nuit ", "Après-midi"]
DAYS = [None] + [dt.date(2025, 1, d) for d in (1, 2, 3, 5)]

row = st.tuples(
    st.sampled_from(DAYS), st.sampled_from(MACHINES), st.sampled_from(SHIFTS), st.sampled_from([None, "op1", "op2"]),
    st.one_of(st.none(), st.integers(0, 50)), st.one_of(st.none(), st.integers(-2, 60)),
    st.one_of(st.none(), st.integers(-10, 900)), st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.sampled_from([-999.0, 20.5, 35.0])), st.one_of(st.none(), st.sampled_from([40.0, 100.0])),
)
ARG_DATES = [None, "", "2025-01-02", "2025-01-03", "2025-01-05", "junk", "2025-1-2"]
request = st.tuples(st.sampled_from(MACHINES + [""]), st.sampled_from(SHIFTS + [""]),
                    st.sampled_from(ARG_DATES), st.sampled_from(ARG_DATES))

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=st.lists(row, min_size=0, max_size=40))
def test_group_totals_agree(spark, rows):
    log = op.enrich(spark.createDataFrame(rows, S.LOG_SCHEMA))
    g = op.global_stats(log).collect()[0]
    by_machine = op.kpi_by_machine(log).collect()
    by_operator = op.kpi_by_operator(log).collect()
    total = sum(r["Total_production"] or 0 for r in by_machine)
    assert (g["production_totale"] or 0) == total
    assert sum(r["Shifts_travailles"] for r in by_operator) == g["cycles_totaux"] == len(rows)
    assert op.list_machines(log).count() == g["nombre_machines"] == len(by_machine)
    details = {r[S.MACHINE]: tuple(r) for r in op.machine_details_all(log).collect()}
    for m in {r[1] for r in rows if r[1] is not None}:
        assert tuple(op.machine_details(log, m).collect()[0]) == details[m]


@SETTINGS
@given(rows=st.lists(row, min_size=0, max_size=60), reqs=st.lists(request, min_size=1, max_size=6),
       limit=st.sampled_from([1, 3, 100]))
def test_bulk_search_equals_one_by_one(spark, rows, reqs, limit):
    log = op.enrich(spark.createDataFrame(rows, S.LOG_SCHEMA))
    # Logged search requests, made up for the test.
    req_rows = [(i, "/search/", m, s, a, b) for i, (m, s, a, b) in enumerate(reqs)]
    requests = spark.createDataFrame(
        req_rows, "request_id long, endpoint string, machine string, shift string, date_from string, date_to string")
    answers, rejected = batch_search_requests(requests, log, limit=limit)
    got = {}
    for r in answers.collect():
        got.setdefault(r["request_id"], []).append(tuple(r)[1:])
    bad = {r["request_id"] for r in rejected.collect()}
    for i, (m, s, a, b) in enumerate(reqs):
        try:
            expected = [tuple(r) for r in op.search(log, m, s, a, b, limit).collect()]
        except ValueError:
            assert i in bad and i not in got
            continue
        assert i not in bad
        assert sorted(got.get(i, [])) == sorted(expected)
