"""Streaming jobs: results equal the batch reports, and restarts neither lose nor repeat lines."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.functions.measures import alert_condition
from shopfloor.functions.parsing import unify_machine
from shopfloor.plans.landing import read_ingested
from shopfloor.sources.csv_files import CSV_OPTIONS
from shopfloor.streaming import jobs as J
from shopfloor.streaming.sources import open_line_stream, start_landing


def landing_batches(spark, data_root, n=3):
    """Delivered lines of the odd-rows table split by arrival into ``n`` ordered groups."""
    raw = spark.read.parquet(os.path.join(data_root, "odd", "production_raw.parquet"))
    bucket = F.ntile(n).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(S.RECEIVED_AT, S.SOURCE_FILE, S.LINE_NO))
    with_bucket = raw.withColumn("_b", bucket)
    return raw, [with_bucket.where(F.col("_b") == i + 1).drop("_b") for i in range(n)]


def deliver(batch, landing, i):
    batch.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))


def typed(raw):
    return op.enrich(op.normalize_types(raw))


@pytest.fixture()
def arrivals(spark, data_root, scratch):
    raw, batches = landing_batches(spark, data_root)
    landing = os.path.join(scratch, "landing")
    return raw, batches, landing


def test_ingest_restarts_without_loss_or_duplicates(spark, arrivals, scratch):
    raw, batches, landing = arrivals
    table, quarantine, ck = (os.path.join(scratch, x) for x in ("log", "quarantine", "ck"))
    for i, batch in enumerate(batches):
        deliver(batch, landing, i)
        # Each run is a restart of the same job from its checkpoints.
        lines = open_line_stream(spark, landing + "/*", max_files_per_trigger=1)
        for q in J.start_ingest(lines, table, quarantine, ck):
            q.awaitTermination()
    got = read_ingested(spark, table)
    ok, msg = same_rows(spark_rows(got), spark_rows(typed(raw).select(*got.columns)))
    assert ok, msg
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() == op.normalize_rejects(raw).count()


def test_replayed_run_adds_nothing(spark, arrivals, scratch):
    raw, batches, landing = arrivals
    deliver(batches[0], landing, 0)
    sink, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    for _ in range(2):
        J.start_alerts(open_line_stream(spark, landing + "/*"), sink, ck).awaitTermination()
    expected = typed(batches[0]).where(alert_condition()).select(*J.STREAM_ALERT_COLUMNS)
    ok, msg = same_rows(spark_rows(spark.read.parquet(sink)), spark_rows(expected))
    assert ok, msg


def test_running_aggregates_across_restarts(spark, arrivals, scratch):
    raw, batches, landing = arrivals
    outs = {k: os.path.join(scratch, k) for k in ("trend", "kpi", "global", "alerts")}
    for i, batch in enumerate(batches):
        deliver(batch, landing, i)
        lines = open_line_stream(spark, landing + "/*")
        J.start_daily_trend(lines, outs["trend"], outs["trend"] + "-ck").awaitTermination()
        J.start_kpi_by_machine(lines, outs["kpi"], outs["kpi"] + "-ck").awaitTermination()
        J.start_global_stats(lines, outs["global"], outs["global"] + "-ck").awaitTermination()
        J.start_alert_counts_by_machine(lines, outs["alerts"], outs["alerts"] + "-ck").awaitTermination()
    log = typed(raw).select(*S.ENRICHED_COLUMNS)
    for key, report in (("trend", op.daily_trend), ("kpi", op.kpi_by_machine), ("global", op.global_stats),
                        ("alerts", op.alert_counts_by_machine)):
        got = J.read_snapshot(spark, outs[key])
        ok, msg = same_rows(spark_rows(got), spark_rows(report(log)))
        assert ok, f"{key}: {msg}"


def test_stream_refuses_wrong_layout(spark, data_root, scratch):
    sheets = spark.read.parquet(os.path.join(data_root, "odd", "shift_sheets.parquet"))
    folder = os.path.join(scratch, "sheets")
    sheets.write.parquet(folder)
    with pytest.raises(S.MissingColumnsError):
        open_line_stream(spark, folder)


def test_csv_files_land_by_their_own_headers(spark, arrivals, scratch):
    raw, batches, landing = arrivals
    cols = [S.SOURCE_FILE, S.LINE_NO] + S.LOG_COLUMNS + [S.COMMENT]
    landed, table, quarantine, ck = (os.path.join(scratch, x) for x in ("landed", "log", "quarantine", "ck"))
    for i, (batch, order) in enumerate(zip(batches, (cols, cols[::-1], cols), strict=True)):
        batch.select(*order).coalesce(1).write.options(**CSV_OPTIONS).csv(os.path.join(landing, f"part-{i:03d}"))
        start_landing(spark, landing + "/*", landed, ck + "-landing").awaitTermination()
        for q in J.start_ingest(open_line_stream(spark, landed + "/*"), table, quarantine, ck):
            q.awaitTermination()
    got = read_ingested(spark, table)
    ok, msg = same_rows(spark_rows(got), spark_rows(typed(raw).select(*got.columns)))
    assert ok, msg


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_later_file_without_log_columns_is_refused(spark, arrivals, scratch, fmt):
    _, batches, landing = arrivals
    landed, ck = os.path.join(scratch, "landed"), os.path.join(scratch, "ck")
    for i, dropped in enumerate([[], [S.OPERATOR, S.DEFECTS]]):
        batches[i].drop(*dropped).coalesce(1).write.format(fmt).option("header", "true").save(os.path.join(landing, f"part-{i}"))
        query = start_landing(spark, landing + "/*", landed, ck, fmt=fmt)
        if dropped:
            with pytest.raises(StreamingQueryException, match=f"{S.OPERATOR}.*{S.DEFECTS}"):
                query.awaitTermination()
        else:
            query.awaitTermination()
    assert spark.read.parquet(landed + "/*").count() == batches[0].count()


def test_restart_after_a_crash_between_snapshot_and_commit(spark, arrivals, scratch):
    _, batches, landing = arrivals
    base, ck, crashed = (os.path.join(scratch, x) for x in ("trend", "ck", "crashed"))
    for i in range(2):
        deliver(batches[i], landing, i)
        J.start_daily_trend(open_line_stream(spark, landing + "/*"), base, ck).awaitTermination()
    # The checkpoint as a crash leaves it: the second snapshot is published, its commit is not written.
    shutil.copytree(ck, crashed, ignore=lambda folder, names: [n for n in names if folder.endswith("commits") and n.strip(".").startswith("1")])
    deliver(batches[2], landing, 2)
    J.start_daily_trend(open_line_stream(spark, landing + "/*"), base, crashed).awaitTermination()
    log = typed(batches[0].unionByName(batches[1]).unionByName(batches[2])).select(*S.ENRICHED_COLUMNS)
    ok, msg = same_rows(spark_rows(J.read_snapshot(spark, base)), spark_rows(op.daily_trend(log)))
    assert ok, msg


def test_silent_machines_alert_once_across_restarts(spark, arrivals, scratch):
    _, batches, landing = arrivals
    sink, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    for i in range(len(batches)):
        deliver(batches[i], landing, i)
        J.start_silent_machines(open_line_stream(spark, landing + "/*", max_files_per_trigger=1), sink, ck).awaitTermination()
        arrived = spark.read.parquet(landing + "/*").select(unify_machine(S.MACHINE).alias("m"), S.RECEIVED_AT).toPandas()
        latest, want = arrived[S.RECEIVED_AT].max(), []
        for machine, times in arrived.dropna().groupby("m")[S.RECEIVED_AT]:
            times = [*sorted(set(times)), latest]
            want += [(machine, a) for a, b in zip(times, times[1:]) if b - a > pd.Timedelta(hours=24)]
        got = [tuple(r) for r in spark.read.parquet(sink).collect()]
        assert sorted(got) == sorted(want) and len(want) > i


def test_silence_is_told_to_the_microsecond(spark, data_root, scratch):
    # Arrival times made up for the test: exactly a day later is in time, a microsecond more is not.
    day, moment = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    start = dt.datetime(2025, 3, 1, 8, 0, 0, 123456)
    times = {"A": [start, start + day], "B": [start, start + day + moment], " b ": [start], "C": [start + day], None: [start + 2 * day]}
    line = spark.read.parquet(os.path.join(data_root, "odd", "production_raw.parquet")).schema
    rows = [{f.name: None for f in line} | {"source_file": "f", "line_no": 2, "machine": m, "received_at": t} for m, ts in times.items() for t in ts]
    spark.createDataFrame([tuple(r.values()) for r in rows], line).write.parquet(os.path.join(scratch, "landing"))
    sink = os.path.join(scratch, "alerts")
    J.start_silent_machines(open_line_stream(spark, os.path.join(scratch, "landing")), sink, os.path.join(scratch, "ck")).awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(sink).collect()) == [("B", start)]
    # A line without a machine moves time past the end of those still open.
    spark.createDataFrame([tuple((rows[0] | {"machine": None, "received_at": start + 2 * day + moment}).values())], line).write.mode("append").parquet(os.path.join(scratch, "landing"))
    J.start_silent_machines(open_line_stream(spark, os.path.join(scratch, "landing")), sink, os.path.join(scratch, "ck")).awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(sink).collect()) == [("A", start + day), ("B", start), ("C", start + day)]
