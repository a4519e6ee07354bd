"""Incremental daily trend: equals the full report, whenever lines arrive and wherever the job runs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.plans.incremental import merge_arrivals, quarter_ends, read_trend


@pytest.fixture(params=["UTC", "America/New_York"])
def python_zone(request, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_refreshes_add_up_to_the_full_trend(spark, data_root, scratch, python_zone):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "production_raw.parquet"))
    base = os.path.join(scratch, "trend")
    ends = quarter_ends(raw)
    assert len(ends) > 1
    # The first refresh stops within a quarter; the lines after it arrive later.
    first = raw.select(F.percentile_approx(F.unix_micros(F.col(S.RECEIVED_AT).cast("timestamp")), 0.1)).first()[0]
    seen = raw.where(F.unix_micros(F.col(S.RECEIVED_AT).cast("timestamp")) <= first)
    merge_arrivals(seen, base)
    for end in ends:
        merge_arrivals(raw, base, end)
    expected = op.daily_trend(op.enrich(op.normalize_types(raw)))
    ok, msg = same_rows(spark_rows(read_trend(spark, base)), spark_rows(expected), ordered=True)
    assert ok, msg
    assert merge_arrivals(raw, base) == merge_arrivals(seen, base)


def test_lines_stored_late_are_counted(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "production_raw.parquet"))
    base, at = os.path.join(scratch, "trend"), F.col(S.RECEIVED_AT)
    middle = raw.agg(F.expr(f"sort_array(collect_list({S.RECEIVED_AT}))[{raw.count() // 2}]")).first()[0]
    # A second receiver stores its lines of the last hours only after the first refresh; some lines have no arrival time.
    late = F.pmod(F.xxhash64(S.SOURCE_FILE, S.LINE_NO), F.lit(3)) == 0
    recent = at > F.lit(middle) - F.make_dt_interval(hours=F.lit(20))
    without = raw.limit(5).withColumn(S.RECEIVED_AT, F.lit(None).cast("timestamp_ntz"))
    first = raw.where((at <= F.lit(middle)) & ~(late & recent)).unionByName(without.limit(2))
    merge_arrivals(first, base)
    stored = raw.where(at <= F.lit(middle)).unionByName(without)
    assert stored.count() > first.count() + 3
    for lines in (stored, raw.unionByName(without)):
        merge_arrivals(lines, base)
        ok, msg = same_rows(spark_rows(read_trend(spark, base)), spark_rows(op.daily_trend(op.enrich(op.normalize_types(lines)))), ordered=True)
        assert ok, msg
