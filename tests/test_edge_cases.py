"""Report semantics on hand-written rows: NULL keys, repeats, thresholds, zero units."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor import operators as op
from shopfloor import schema as S


def rounded(rows, places=6):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in rows]


def by_key(df):
    return sorted(rounded([tuple(r) for r in df.collect()]), key=lambda r: (r[0] is None, str(r[0])))


def test_enrichment_values(edge_log):
    rows = op.enrich(edge_log).select(S.DEFECT_RATE, S.EFFICIENCY).collect()
    assert rounded([tuple(r) for r in rows]) == [
        (1.0, 100.0), (5.0, 92.5), (6.25, 99.0), (1.0, 92.375), (1.0, 92.375),
        (None, -10.0), (1.0, None), (10.0, None),
    ]


def test_kpi_by_machine(edge_log):
    got = by_key(op.kpi_by_machine(op.enrich(edge_log)))
    assert got == sorted([
        ("M01", 2800, 36.666667, 22.666667, 4.083333, 97.166667),
        ("M02", 2400, 9.0, 334.0, 1.0, 58.25),
        ("M03", 500, 5.0, None, 1.0, None),
        (None, 400, 40.0, None, 10.0, None),
    ], key=lambda r: (r[0] is None, str(r[0])))


def test_kpi_by_shift_and_operator(edge_log):
    log = op.enrich(edge_log)
    assert by_key(op.kpi_by_shift(log)) == sorted([
        ("Matin", 3400, 11.333333, 94.916667), ("Après-midi", 800, 50.0, 99.0),
        ("Nuit", 1500, 19.333333, 41.25), (None, 400, 40.0, None),
    ], key=lambda r: (r[0] is None, str(r[0])))
    assert by_key(op.kpi_by_operator(log)) == sorted([
        ("op_a", 1800, 21.0, 63.0, 3), ("op_b", 3900, 19.75, 92.416667, 4), (None, 400, 40.0, None, 1),
    ], key=lambda r: (r[0] is None, str(r[0])))


def test_daily_trend_is_ordered_with_null_first(edge_log):
    got = rounded([tuple(r) for r in op.daily_trend(op.enrich(edge_log)).collect()])
    assert got == [
        (None, 400, 40.0, None),
        (dt.date(2024, 3, 1), 2000, 30.0, 96.25),
        (dt.date(2024, 3, 2), 3200, 24.666667, 94.583333),
        (dt.date(2024, 3, 4), 500, 4.0, -10.0),
    ]


def test_global_stats_counts_null_as_a_value(edge_log):
    got = rounded([tuple(r) for r in op.global_stats(op.enrich(edge_log)).collect()])
    assert got == [(6100, 182, 77.708333, 4, 3, 8)]


def test_global_stats_on_empty_log(edge_log):
    got = [tuple(r) for r in op.global_stats(op.enrich(edge_log.limit(0))).collect()]
    assert got == [(None, None, None, 0, 0, 0)]


def test_machine_details_and_unknown_machine(edge_log):
    log = op.enrich(edge_log)
    got = rounded([tuple(r) for r in op.machine_details(log, "M01").collect()])
    assert got == [("M01", 2800, 36.666667, 22.666667, 1000, 800, 22.0, 60.0)]
    assert op.machine_details(log, "M99").count() == 0
    assert op.machine_details(log, "m01").count() == 0
    found = {r[S.MACHINE]: r["found"] for r in op.machine_exists(log, ["M01", "m01", "M99"]).collect()}
    assert found == {"M01": True, "m01": False, "M99": False}


def test_alerts_thresholds_are_strict(edge_log):
    log = op.enrich(edge_log)
    # Rows 3, 4, 5, 6 and 8 alert; row 2 sits exactly on two thresholds; row 7 is False OR NULL.
    assert op.alerts(log).count() == 5
    only = op.alerts(log, max_defect_rate=100, max_downtime=1000)
    assert [r[S.DOWNTIME] for r in only.collect()] == [880]


def test_alert_counts(edge_log):
    log = op.enrich(edge_log)
    got = {r[S.MACHINE]: (r["cycles"], r["alert_cycles"]) for r in op.alert_counts_by_machine(log).collect()}
    assert got == {"M01": (3, 1), "M02": (3, 3), "M03": (1, 0), None: (1, 1)}
    days = [(r[S.DATE], r["cycles"], r["alert_cycles"]) for r in op.daily_alert_counts(log).collect()]
    assert days[0] == (None, 1, 1)


def test_alerts_by_profile(spark, edge_log):
    log = op.enrich(edge_log)
    # Threshold profiles made up for the test.
    profiles = spark.createDataFrame(
        [(1, "defaut", 5.0, 60, 80.0), (2, "none", 1000.0, 100000, -1e9), (3, "strict", 0.5, 0, 101.0)],
        "profile_id int, profile_name string, max_defect_rate double, max_downtime int, min_efficiency double")
    counts = {r["profile_id"]: (r["alert_cycles"], r["cycles"]) for r in op.alert_counts_by_profile(log, profiles).collect()}
    assert counts == {1: (5, 8), 2: (0, 8), 3: (8, 8)}
    pairs = op.alerts_by_profile(log, profiles).groupBy("profile_id").count().collect()
    assert {r["profile_id"]: r["count"] for r in pairs} == {1: 5, 3: 8}


def test_alert_counts_with_many_profiles(spark, edge_log):
    profiles = spark.createDataFrame(
        [(k, "defaut", 5.0, 60, 80.0) if k % 2 else (k, "none", 1000.0, 100000, -1e9) for k in range(100)],
        "profile_id int, profile_name string, max_defect_rate double, max_downtime int, min_efficiency double")
    got = {r["profile_id"]: (r["alert_cycles"], r["cycles"])
           for r in op.alert_counts_by_profile(op.enrich(edge_log), profiles).collect()}
    assert got == {k: (5 if k % 2 else 0, 8) for k in range(100)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dirty_values_under_both_ansi_modes(spark, edge_log, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        log = op.enrich(edge_log)
        assert rounded([tuple(r) for r in op.global_stats(log).collect()]) == [(6100, 182, 77.708333, 4, 3, 8)]
        assert op.alerts(log).count() == 5
        raw = spark.createDataFrame([("abc", "12.7", "3000000000", "x", "2025-02-30")],
                                    "a string, b string, c string, d string, e string")
        from shopfloor.functions.parsing import parse_date_text, parse_double_text, parse_int_text
        got = raw.select(parse_int_text("a"), parse_int_text("b"), parse_int_text("c"),
                         parse_double_text("d"), parse_date_text("e")).collect()[0]
        assert tuple(got) == (None, 12, None, None, None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_search_semantics(edge_log):
    log = op.enrich(edge_log)
    assert op.search(log, machine="").count() == 8
    assert op.search(log, date_from="2024-03-02", date_to="2024-03-02").count() == 3
    assert op.search(log, date_from="2024-03-04", date_to="2024-03-01").count() == 0
    ranks = [r["rank"] for r in op.search(log, limit=3).collect()]
    assert ranks == [1, 2, 3]
    first = op.search(log, limit=1).collect()[0]
    assert first[S.DATE] is None
    with pytest.raises(ValueError):
        op.search(log, date_from="junk")
    with pytest.raises(ValueError):
        op.filter_date_range(log, date_to="2024-3-1")


def test_repeats_keep_consecutive_ranks(edge_log):
    got = op.search(op.enrich(edge_log), machine="M02", shift="Matin").collect()
    assert [r["rank"] for r in got] == [1, 2]
    assert got[0][S.QUANTITY] == got[1][S.QUANTITY] == 1200


def test_filters_compare_exactly(spark):
    # Key spellings made up for the test.
    rows = [("A001",), ("a001",), ("A001 ",), (" A001",), (None,)]
    log = spark.createDataFrame(rows, "machine string")
    assert op.filter_machine(log, "A001").count() == 1
    shifts = spark.createDataFrame([("Après-midi",), ("Après-midi",), ("Apres-midi",), ("Après-Midi",)], "shift string")
    assert op.filter_shift(shifts, "Après-midi").count() == 1
    assert op.list_machines(log).count() == 5


def test_defect_rate_divides_first(spark):
    df = spark.createDataFrame([(7, 100), (3, 0), (None, 5), (120, 100), (-2, 50)], "defauts int, quantite_produite int")
    got = [r[0] for r in op.with_defect_rate(df).select(S.DEFECT_RATE).collect()]
    assert got == [7 / 100 * 100, None, None, 120.0, -4.0]


def test_efficiency_is_not_clamped(spark):
    df = spark.createDataFrame([(0,), (1000,), (-8,), (None,)], "temps_arret_min int")
    got = [r[0] for r in op.with_efficiency(df).select(S.EFFICIENCY).collect()]
    assert got == [100.0, -25.0, 101.0, None]


def test_record_count_counts_null_rows(spark):
    df = spark.createDataFrame([(None,), (None,)], "date date")
    assert op.record_count(df).collect()[0][0] == 2


def test_approx_global_stats_close_to_exact(spark):
    df = spark.range(5000).select(
        F.concat(F.lit("M"), (F.col("id") % 997).cast("string")).alias(S.MACHINE),
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.concat(F.lit("op"), (F.col("id") % 37).cast("string"))).alias(S.OPERATOR),
        F.lit(10).alias(S.QUANTITY), F.lit(1).alias(S.DEFECTS), F.lit(5).alias(S.DOWNTIME),
    )
    log = op.enrich(df)
    approx = op.approx_global_stats(log).collect()[0]
    exact = op.global_stats(log).collect()[0]
    for c in ("nombre_machines", "nombre_operateurs"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    assert exact["nombre_operateurs"] == 38
    for c in ("production_totale", "defauts_totaux", "cycles_totaux"):
        assert approx[c] == exact[c]


def test_search_ignores_partitioning(spark, data_root):
    import os

    from shopfloor.sources.tables import read_enriched_log

    log = read_enriched_log(spark, os.path.join(data_root, "odd"))
    one = [tuple(r) for r in op.search(log.coalesce(1), shift="Nuit", date_to="2025-06-30").collect()]
    many = [tuple(r) for r in op.search(log.repartition(7), shift="Nuit", date_to="2025-06-30").collect()]
    assert one == many and len(one) == 100


def test_approx_global_stats_on_stored_log(spark, data_root):
    import os

    from shopfloor.sources.tables import read_enriched_log

    log = read_enriched_log(spark, os.path.join(data_root, "odd"))
    approx = op.approx_global_stats(log).collect()[0]
    exact = op.global_stats(log).collect()[0]
    for c in ("nombre_machines", "nombre_operateurs"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    for c in ("production_totale", "defauts_totaux", "cycles_totaux"):
        assert approx[c] == exact[c]
    assert abs(approx["efficacite_globale"] - exact["efficacite_globale"]) < 1e-9
