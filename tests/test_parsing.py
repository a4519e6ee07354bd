"""Typing of delivered text fields and the quarantine report."""

from __future__ import annotations

import datetime as dt
import math

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.functions.parsing import unify_shift

RAW_COLUMNS = [S.SOURCE_FILE, S.LINE_NO] + S.LOG_COLUMNS + [S.COMMENT]


def raw_frame(spark, rows):
    """Delivered lines; every field is text. Values are made up for the tests."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in S.LOG_COLUMNS}
        base.update(r)
        full.append(tuple(["depot/t.csv", i + 2] + [base[c] for c in S.LOG_COLUMNS] + [None]))
    schema = ", ".join(f"{c} {'int' if c == S.LINE_NO else 'string'}" for c in RAW_COLUMNS)
    return spark.createDataFrame(full, schema)


def parse_column(spark, column, values):
    df = raw_frame(spark, [{column: v} for v in values])
    return [r[column] for r in op.normalize_types(df).collect()]


def test_integers(spark):
    values = ["12", "12.7", "-12.7", "1e3", " 800 ", "\t800\n", "-5", "+7", "3000000000", "2147483647",
              "-2147483648", "abc", "1 000", "-", "NULL", "٣٤", "", "   ", None, "1d", "0x10", "Infinity"]
    assert parse_column(spark, S.QUANTITY, values) == [
        12, 12, -12, 1000, 800, 800, -5, 7, None, 2147483647,
        -2147483648, None, None, None, None, None, None, None, None, None, None, None]


def test_doubles(spark):
    got = parse_column(spark, S.TEMPERATURE, ["23.4", "23,4", "NaN", "nan", "-999", "N/A", "1e2", "", ".5", "Infinity"])
    assert got[0] == 23.4 and got[1] is None and math.isnan(got[2]) and math.isnan(got[3])
    assert got[4:] == [-999.0, None, 100.0, None, 0.5, None]


def test_dates(spark):
    got = parse_column(spark, S.DATE, ["2025-03-07", "2025-3-7", "07/03/2025", "2025/03/07", "2025-03-07 00:00:00",
                                      "n/a", "", "2025-02-30", " 2025-03-07 ", "2025-13-01", None])
    d = dt.date(2025, 3, 7)
    assert got == [d, d, None, None, d, None, None, None, d, None, None]


def test_flags(spark):
    got = parse_column(spark, S.MAINTENANCE, ["True", "true", "FALSE", "1", "0", "t", "F", "yes", "No", "y", "oui", "", None])
    assert got == [True, True, False, True, False, True, False, True, False, True, None, None, None]


def test_text_columns_kept_exactly(spark):
    got = parse_column(spark, S.MACHINE, ["A001 ", " a001", "P07-K123", None])
    assert got == ["A001 ", " a001", "P07-K123", None]


def test_rejects(spark):
    df = raw_frame(spark, [
        {S.DATE: "n/a", S.QUANTITY: " 12 ", S.DEFECTS: "abc", S.TEMPERATURE: "NaN", S.HUMIDITY: "  "},
        {S.DATE: "2025-01-01", S.QUANTITY: "3000000000", S.MAINTENANCE: "oui", S.DOWNTIME: "", S.HUMIDITY: "23,4"},
    ])
    got = sorted((r[S.LINE_NO], r["column_name"], r["raw_value"]) for r in op.normalize_rejects(df).collect())
    assert got == [
        (2, S.DATE, "n/a"), (2, S.DEFECTS, "abc"),
        (3, S.HUMIDITY, "23,4"), (3, S.MAINTENANCE, "oui"), (3, S.QUANTITY, "3000000000"),
    ]


def test_rejects_keep_repeated_lines(spark):
    from pyspark.sql import functions as F

    df = raw_frame(spark, [{S.DEFECTS: "abc"}, {S.DEFECTS: "abc"}]).withColumn(S.LINE_NO, F.lit(2))
    assert op.normalize_rejects(df).count() == 2


def test_missing_columns_are_named(spark):
    import pytest

    df = spark.createDataFrame([("2025-01-01", "A001")], "date string, machine string")
    with pytest.raises(S.MissingColumnsError) as err:
        op.normalize_types(df)
    assert err.value.missing == [c for c in S.LOG_COLUMNS if c not in (S.DATE, S.MACHINE)]


def test_only_accents_case_and_outer_blanks_are_ignored_in_shifts(spark):
    # Spellings made up for the test; the last ones only look like a shift.
    good = {"NUIT": "Nuit", "\tnüit\n": "Nuit", "Aprés-Midi ": "Après-midi", "APRÈS-MIDI": "Après-midi", "mâtin": "Matin"}
    bad = ["Ｎuit", "Ⓝuit", "Nu­it", "Nu‍it", "Nuit\x00", "après midi", "soir", "matın", ""]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string").select("t", unify_shift("t").alias("s"))
    assert {r.t: r.s for r in rows.collect()} == {**good, **dict.fromkeys([*bad, None])}
