"""Streaks, visits, levels, quantiles, names and past searches, against hand-worked rows and brute force."""

from __future__ import annotations

import datetime as dt
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.parsing import parse_int_text
from shopfloor.operators import asof
from shopfloor.operators.notes import downtime_note_words, words_of
from shopfloor.operators.people import letters_of, match_operators, shared_operators
from shopfloor.operators.streaks import alert_streaks, cut_levels, defect_rate_breaks, request_sessions
from shopfloor.operators.summaries import daily_downtime, downtime_quantiles

START = dt.datetime(2025, 1, 1)


def day(k: int) -> dt.date:
    return START.date() + dt.timedelta(days=k)


def test_a_quiet_or_missing_day_ends_a_streak(spark):
    rows = [("M", day(k), 90) for k in (0, 1, 3, 4)] + [("M", day(1), 90), ("M", day(4), -90), ("N", day(0), None), (None, day(0), 90), ("M", None, 90)]
    log = spark.createDataFrame([(m, d, None, t, None) for m, d, t in rows], f"{S.MACHINE} string, {S.DATE} date, {S.DEFECT_RATE} double, {S.DOWNTIME} int, {S.EFFICIENCY} double")
    assert sorted(map(tuple, alert_streaks(log).collect())) == [("M", day(0), day(1), 2, 3), ("M", day(3), day(3), 1, 1)]


def test_a_visit_ends_after_a_longer_pause(spark):
    half = dt.timedelta(minutes=30)
    times = [START, START + half, START + 2 * half + dt.timedelta(microseconds=1), START + half]
    rows = [(k, t, "/health/", "c") for k, t in enumerate(times)] + [(9, START, "/health/", "d")]
    got = request_sessions(spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, endpoint string, client_addr string")).collect()
    assert sorted((r.client_addr, r.requetes, r.routes, r.sessions_identiques) for r in got) == [
        ("c", 1, ["/health/"], 2), ("c", 3, ["/health/"] * 3, 1), ("d", 1, ["/health/"], 2),
    ]


def cost(values: np.ndarray, cuts: list[int]) -> float:
    price = np.mean(np.diff(values) ** 2) * np.log(len(values))
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in pairwise(cuts)) + price * (len(cuts) - 2)


def every_cut(size: int, shortest: int, start: int = 0):
    yield [start, size]
    for k in range(start + shortest, size - shortest + 1):
        yield from ([start, *rest] for rest in every_cut(size, shortest, k))


def test_levels_cost_least_of_all_cuts():
    random = np.random.default_rng(4)
    for _ in range(60):
        size = random.integers(1, 30)
        values = random.normal(size=size) * random.choice([0, 0.3, 1]) + np.repeat(random.integers(0, 3, 5), 6)[:size]
        got = cut_levels(values)
        if size < 14:
            assert got == [0, size]
            continue
        costs = [(cost(values, c), len(c)) for c in every_cut(size, 7)]
        least = min(c for c, _ in costs)
        assert cost(values, got) == pytest.approx(least, abs=1e-8) and len(got) == min(n for c, n in costs if c <= least + 1e-9)


def test_breaks_use_the_median_of_a_day(spark):
    rows = [("M", day(k), 1.0 + 4 * (k >= 20) + k % 2 / 10) for k in range(40)]
    rows += [("M", day(3), 900.0), ("M", day(3), 1.1), (None, day(0), 1.0), ("M", day(80), None), ("N", day(5), 2.0)]
    got = defect_rate_breaks(spark.createDataFrame(rows, f"{S.MACHINE} string, {S.DATE} date, {S.DEFECT_RATE} double")).collect()
    assert sorted((r.machine, r.debut, r.fin, r.jours) for r in got) == [("M", day(0), day(19), 20), ("M", day(20), day(39), 20), ("N", day(5), day(5), 1)]


def test_quantiles_of_any_period_come_from_daily_summaries(spark):
    log = spark.range(200_000).select(
        F.when(F.col("id") % 3 > 0, "M").alias(S.MACHINE), F.date_add(F.lit(day(0)), (F.col("id") % 59).cast("int")).alias(S.DATE),
        F.when(F.col("id") % 7 > 0, (F.rand(1) ** 3 * 5000).cast("int")).alias(S.DOWNTIME),
    ).cache()
    summaries, values = daily_downtime(log), log.toPandas()
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 40_000
    got = downtime_quantiles(summaries).collect() + downtime_quantiles(summaries.where(F.col(S.DATE) < day(10)), F.lit("ten days"), "period").collect()
    assert len(got) == 6
    for r in got:
        own = values[values[S.MACHINE].isna() if r.machine is None else values[S.MACHINE] == r.machine].dropna(subset=[S.DOWNTIME])
        own = own[own[S.DATE] < day(10)] if r[1] == "ten days" else own[own[S.DATE].map(lambda d: d.month) == r[1].month]
        assert r.cycles == len(own) and r.mediane <= r.p90 <= r.p99
        for q, v in ((0.5, r.mediane), (0.9, r.p90), (0.99, r.p99)):
            assert (own[S.DOWNTIME] < v).mean() <= q + 0.01 and (own[S.DOWNTIME] <= v).mean() >= q - 0.01


def changes(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_match_as_if_all_were_compared(spark):
    # Names made up for the test, with short ones, accents and spaces.
    random = np.random.default_rng(5)
    names = ["", "a", "é", "Zoé B. 1", "ZOE B.1", *("".join(random.choice(list("abé "), random.integers(1, 9))) for _ in range(400))]
    known, written = names[:200], [*names[200:], "a", "a", None]
    log = spark.createDataFrame([(n,) for n in [*known, None]], f"{S.OPERATOR} string")
    got = {r.nom_operateur: tuple(r)[1:] for r in match_operators(spark.createDataFrame([(n,) for n in written], "nom_operateur string"), log).collect()}
    assert set(got) == set(written) and got[None] == (1, None, 0, None)
    for name in set(written) - {None}:
        near = {k: changes(letters_of(name), letters_of(k)) for k in known}
        least = min(near.values())
        forms = {letters_of(k) for k, n in near.items() if n == least}
        only = min(k for k, n in near.items() if n == least) if len(forms) == 1 else None
        assert got[name] == ((written.count(name), least, len(forms), only) if least <= 2 else (written.count(name), None, 0, None)), name


def test_machines_without_common_operators_make_no_pair(spark):
    rows = [("A", "x"), ("A", "x"), ("A", "y"), ("B", "x"), ("C", "z"), ("B", None), (None, "y")]
    assert [tuple(r) for r in shared_operators(spark.createDataFrame(rows, f"{S.MACHINE} string, {S.OPERATOR} string")).collect()] == [("A", "B", 2, 1, 1, 0.5)]


def test_past_searches_see_only_what_had_arrived(spark, monkeypatch):
    # Small parts, so that searches and looks are split.
    monkeypatch.setattr(asof, "SEARCHES", 7)
    random, lines = np.random.default_rng(6), []
    for k in range(1500):
        date = None if k % 50 == 0 else day(int(random.integers(0, 6)))
        lines.append((START + dt.timedelta(minutes=int(random.integers(0, 9000))), date, random.choice(["M", "N", None]), "Nuit", None, int(random.integers(0, 40)), *[None] * 7))
    kinds = ", ".join([f"{S.RECEIVED_AT} timestamp_ntz", *(f"{f.name} {f.dataType.simpleString()}" for f in S.LOG_SCHEMA), f"{S.DEFECT_RATE} double", f"{S.EFFICIENCY} double"])
    table = spark.createDataFrame([tuple(None if v is None else str(v) if isinstance(v, np.str_) else v for v in r) for r in lines], kinds)
    asked = []
    for k in range(60):
        low, high = (str(day(int(random.integers(0, 6)))) if random.random() < 0.6 else random.choice(["", None]) for _ in range(2))
        asked.append((k, "/search/", str(random.choice(["M", "N", "", "x"])), "", low, high, START + dt.timedelta(minutes=int(random.integers(0, 9500)))))
    requests = spark.createDataFrame(asked, "request_id long, endpoint string, machine string, shift string, date_from string, date_to string, requested_at timestamp_ntz")
    got: dict[int, list] = {}
    for r in asof.search_as_of_request(requests, table.repartition(5), limit=10).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.rank, r.date, r.machine, r.quantite_produite))
    for k, _, machine, _, low, high, at in asked:
        rows = [(d, m, q) for t, d, m, _, _, q, *_ in lines if t <= at and (not machine or m == machine)
                and (not low or d and str(d) >= low) and (not high or d and str(d) <= high)]
        rows.sort(key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))
        assert got.get(k, []) == [(n, *r) for n, r in enumerate(rows[:10], 1)]


def test_words_of_notes_against_plain_counting(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/production_raw.parquet")
    rows = {(r.source_file, r.line_no): r for r in lines.select(S.SOURCE_FILE, S.LINE_NO, S.COMMENT, parse_int_text(S.DOWNTIME).alias("minutes")).collect()}
    noted = [(set(words_of(r.commentaire)), r.minutes) for r in rows.values() if r.commentaire is not None]
    got = {r.mot: tuple(r)[1:] for r in downtime_note_words(lines).collect()}
    assert set(got) == set().union(*(w for w, _ in noted))
    mean = lambda values: sum(values) / len(values) if values else None
    for word in sorted(got)[:: max(1, len(got) // 50)]:
        own, others = ([m for w, m in noted if (word in w) == has and m is not None] for has in (True, False))
        gap = mean(own) - mean(others) if own and others else None
        assert got[word] == (sum(word in w for w, _ in noted), pytest.approx(mean(own)), pytest.approx(gap))


def test_words_ignore_case_accents_and_symbols():
    assert words_of("Arrêt-MOTEUR n°3, arrêt\tcourroie2x") == ["arret", "courroie", "moteur", "n", "x"]


def test_past_searches_deal_their_lines_to_as_many_tasks_as_asked(spark):
    lines = spark.createDataFrame([], ", ".join([f"{S.RECEIVED_AT} timestamp_ntz", *(f"{f.name} {f.dataType.simpleString()}" for f in S.LOG_SCHEMA), f"{S.DEFECT_RATE} double", f"{S.EFFICIENCY} double"]))
    requests = spark.createDataFrame(
        [(1, "/search/", "M", "", "", "", START)],
        "request_id long, endpoint string, machine string, shift string, date_from string, date_to string, requested_at timestamp_ntz")
    plan = asof.search_as_of_request(requests, lines, parts=97)._jdf.queryExecution().executedPlan().toString()
    # The lines kept at first, and then searches and lines by machine and shift, with no other shuffle of them.
    assert plan.count(", 97), REPARTITION_BY_NUM") == 3 and plan.count("Exchange hashpartitioning") == 3


def test_past_searches_by_shift_share_the_lines_of_their_machine(spark):
    # Made-up lines: busy days, few arrival times, and empty or missing machines, shifts and dates.
    random, names, shifts = np.random.default_rng(8), ["M", "N", "", None], ["Nuit", "Matin", "", None]
    pick = lambda values: values[int(random.integers(0, len(values)))]
    lines = [(START + dt.timedelta(hours=int(random.integers(0, 20))), pick([None, day(0), day(1)]), pick(names), pick(shifts), None, int(random.integers(0, 40)), *[None] * 6)
             for _ in range(600)]
    lines += lines[:100]
    fields = ", ".join([f"{S.RECEIVED_AT} timestamp_ntz", *(f"{f.name} {f.dataType.simpleString()}" for f in S.LOG_SCHEMA), f"{S.DEFECT_RATE} double", f"{S.EFFICIENCY} double"])
    table = spark.createDataFrame([(*r, None) for r in lines], fields).repartition(3)
    asked = [(k, "/search/", pick([*names, "x"]), pick([*shifts, "x"]), pick([None, str(day(1))]), None, START + dt.timedelta(hours=int(random.integers(0, 21)))) for k in range(80)]
    requests = spark.createDataFrame(asked, "request_id long, endpoint string, machine string, shift string, date_from string, date_to string, requested_at timestamp_ntz")
    found, got = asof.search_as_of_request(requests, table, limit=5), {}
    for r in found.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.date, r.machine, r.shift, r.quantite_produite))
    for k, _, machine, shift, low, _, at in asked:
        rows = [(d, m, s, q) for t, d, m, s, _, q, *_ in lines if t <= at and (not machine or m == machine) and (not shift or s == shift) and (not low or d and str(d) >= low)]
        rows.sort(key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))
        assert got.get(k, []) == rows[:5]
    # Lines are first dealt by machine and day alone, not once more for each way to name a shift.
    assert re.search(r"hashpartitioning\(has_m#\d+, km#\d+, date#\d+, ", found._jdf.queryExecution().executedPlan().toString())
