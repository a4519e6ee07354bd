"""Sources and sinks: CSV by header name, JSON Lines, the partitioned store, bootstrap, generator."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.sources import csv_files, tables, versions
from shopfloor.sources.csv_files import CSV_OPTIONS, read_back_production_csv, read_production_csv, write_production_csv
from shopfloor.sources.json_export import read_json_lines, write_json_lines
from shopfloor.sources.log_store import load_or_generate, read_log_table, write_log_partitioned
from shopfloor.sources.synthetic import generate_production

# Awkward values for round trips, made up for the tests.
ODD_ROWS = [
    (dt.date(2025, 1, 2), "A001 ", "Après-midi", 'Zoé "Z", 00001', 1000, 10, 0, True, 20.5, 50.0),
    (dt.date(2025, 1, 3), " a001", "Nuit", "line\nbreak, comma", 0, 60, 1600, False, -999.0, 100.0),
    (None, None, None, None, None, None, None, None, None, None),
    (dt.date(2025, 1, 4), "", "Matin", "", -3, 0, -5, None, 0.1 + 0.2, 1e-7),
]


def odd_log(spark):
    return spark.createDataFrame(ODD_ROWS, S.LOG_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip(spark, scratch):
    log = odd_log(spark)
    path = write_production_csv(log, os.path.join(scratch, "csv"))
    back = read_back_production_csv(spark, path).select(*S.LOG_COLUMNS)
    # An empty text field is written quoted and reads back as empty text, NULL as an empty field.
    assert rows(back) == rows(log)


def test_csv_refuses_existing_folder(spark, scratch):
    path = os.path.join(scratch, "csv")
    write_production_csv(odd_log(spark), path)
    with pytest.raises(Exception):
        write_production_csv(odd_log(spark), path)


def test_csv_binds_by_header_name(spark, scratch):
    cols = S.LOG_COLUMNS + [S.COMMENT]
    data = [("2025-01-05", "A001", "Nuit", "Ana B. 00001", "900", "9", "12", "true", "21.5", "55.0", "note, with comma")]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    df.select(*cols).write.options(**CSV_OPTIONS).csv(a)
    df.select(*reversed(cols)).write.options(**CSV_OPTIONS).csv(b)
    got = read_production_csv(spark, [a, b])
    assert got.columns == [S.SOURCE_FILE, S.LINE_NO] + cols
    assert [tuple(r) for r in got.select(*cols).collect()] == [data[0], data[0]]


def test_csv_files_of_one_folder_bind_by_their_own_headers(spark, scratch):
    cols = S.LOG_COLUMNS
    header, line = ",".join(cols), ",".join(str(i) for i in range(10))
    files = {"a 1.csv": (header, line), "b.csv": (",".join(reversed(cols)), ",".join(str(i) for i in reversed(range(10)))), "c.csv": (header, line)}
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    open(os.path.join(scratch, "empty.csv"), "w").close()
    got = read_production_csv(spark, scratch)
    assert [tuple(r) for r in got.select(*cols).collect()] == [tuple(str(i) for i in range(10))] * 3
    with open(os.path.join(scratch, "short.csv"), "w") as fh:
        fh.write("date,machine\n2025-01-01,A001\n")
    with pytest.raises(S.MissingColumnsError, match="short.csv.*defauts"):
        read_production_csv(spark, scratch)


def test_plain_csv_file_is_split_over_tasks(spark, scratch):
    path = os.path.join(scratch, "large.csv")
    with open(path, "w") as fh:
        fh.write(",".join(S.LOG_COLUMNS) + "\n" + (",".join(["x" * 100] * 10) + "\n") * 10_000)
    whole, split = (read_production_csv(spark, path, multi_line=m) for m in (True, False))
    assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
    assert whole.count() == split.count() == 10_000


def test_json_lines_export(spark, scratch):
    report = op.kpi_by_machine(op.enrich(odd_log(spark)))
    path = write_json_lines(report, os.path.join(scratch, "json"))
    parsed = [json.loads(r["json"]) for r in read_json_lines(spark, path).collect()]
    assert all(list(p.keys()) == report.columns for p in parsed)
    by_machine = {p["machine"]: p for p in parsed}
    assert by_machine[None]["Taux_defaut_moyen"] is None
    assert by_machine["A001 "]["Total_production"] == 1000


def test_json_lines_are_stored_compressed(spark, scratch):
    path = write_json_lines(spark.range(20_000).withColumn("temps_arret_moyen", F.lit(1.5)), os.path.join(scratch, "packed"))
    text = sum(len(r["json"]) for r in read_json_lines(spark, path).collect())
    assert text > 5 * sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))


def test_spread_tables_get_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "SPREAD_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100 * cores).coalesce(1)
    parts = tables.spread(df).rdd.glom().map(len).collect()
    assert sum(parts) == 100 * cores and max(parts) <= 20


def test_json_dates_and_nan(spark, scratch):
    df = spark.createDataFrame([(dt.date(2025, 1, 2), float("nan"))], "date date, x double")
    path = write_json_lines(df, os.path.join(scratch, "j"))
    assert json.loads(read_json_lines(spark, path).collect()[0]["json"]) == {"date": "2025-01-02", "x": None}


def test_partitioned_store_round_trip_and_pruning(spark, scratch):
    log = odd_log(spark)
    base = os.path.join(scratch, "table")
    write_log_partitioned(log, base)
    back = read_log_table(spark, base)
    assert back.columns == S.ENRICHED_COLUMNS
    assert rows(back) == rows(op.enrich(log))
    plan = back.where(F.col(S.DATE) == F.lit(dt.date(2025, 1, 3)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    # A rerun publishes a new version; the reader switches to it.
    first = versions.latest(spark, base)
    write_log_partitioned(log.limit(1), base)
    assert versions.latest(spark, base) != first


def test_load_or_generate(spark, scratch):
    path = os.path.join(scratch, "log")
    gen = load_or_generate(spark, path, rows=200, seed=42, end_date="2024-01-31")
    assert gen.count() == 200 and gen.columns == S.ENRICHED_COLUMNS
    stored = spark.read.parquet(path)
    assert stored.count() == 200
    # An existing log is opened, never regenerated or overwritten.
    again = load_or_generate(spark, path, rows=5, seed=7, end_date="2020-01-01")
    assert rows(again) == rows(gen)


def test_load_or_generate_other_errors_fail(spark, scratch):
    path = os.path.join(scratch, "not-a-log")
    os.makedirs(path)
    with open(os.path.join(path, "x.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        load_or_generate(spark, path).collect()


def test_generator_is_independent_of_partitioning(spark):
    a = generate_production(spark, rows=500, seed=42, end_date="2024-01-31", partitions=1)
    b = generate_production(spark, rows=500, seed=42, end_date="2024-01-31", partitions=7)
    assert rows(a) == rows(b)
    stats = a.agg(F.min(S.DATE), F.max(S.DATE), F.min(S.QUANTITY), F.max(S.QUANTITY),
                  F.countDistinct(S.MACHINE), F.min(S.TEMPERATURE), F.max(S.HUMIDITY)).collect()[0]
    assert stats[0] >= dt.date(2024, 1, 1) and stats[1] <= dt.date(2024, 1, 31)
    assert 800 <= stats[2] and stats[3] <= 1200 and stats[4] == 6
    assert stats[5] >= 18.0 and stats[6] <= 80.0


def test_kpi_json_job_parses_back_to_the_report(spark, data_root):
    from compare import same_rows

    from shopfloor.plans.exports import export_kpi_json_job
    from shopfloor.sources.tables import read_enriched_log

    d = os.path.join(data_root, "odd")
    lines = [json.loads(r["json"]) for r in export_kpi_json_job(spark, d).collect()]
    report = op.kpi_by_machine(read_enriched_log(spark, d))
    assert all(list(obj) == report.columns for obj in lines)
    ok, msg = same_rows([tuple(obj.values()) for obj in lines], [tuple(r) for r in report.collect()])
    assert ok, msg


def test_load_or_generate_csv_store(spark, scratch):
    path = os.path.join(scratch, "log-csv")
    gen = load_or_generate(spark, path, fmt="csv", rows=50, seed=3, end_date="2024-02-29")
    again = load_or_generate(spark, path, fmt="csv", rows=7, seed=9)
    assert gen.count() == 50 and rows(again) == rows(gen)
    expected = op.enrich(generate_production(spark, rows=50, seed=3, end_date="2024-02-29"))
    assert rows(gen) == rows(expected)


def test_csv_without_lineage_gets_file_paths(spark, scratch):
    cols = S.LOG_COLUMNS
    df = spark.createDataFrame([tuple(str(i) for i in range(10))], ", ".join(f"{c} string" for c in cols))
    folder = os.path.join(scratch, "plain")
    df.write.options(**CSV_OPTIONS).csv(folder)
    got = read_production_csv(spark, folder).collect()
    assert got[0][S.SOURCE_FILE].endswith(".csv") and "plain" in got[0][S.SOURCE_FILE]
    assert got[0][S.LINE_NO] is None
    assert tuple(got[0][c] for c in cols) == tuple(str(i) for i in range(10))


def test_known_csv_files_are_not_opened_again(spark, scratch, monkeypatch):
    folder, known, opened = os.path.join(scratch, "csv"), os.path.join(scratch, "known"), []
    first_line = csv_files.fs.first_line
    monkeypatch.setattr(csv_files.fs, "first_line", lambda spark, path: opened.append(path) or first_line(spark, path))
    log = odd_log(spark).select(*(F.col(c).cast("string") for c in S.LOG_COLUMNS))
    for load, columns in enumerate((S.LOG_COLUMNS, S.LOG_COLUMNS[::-1], None), 1):
        if columns:
            log.select(*columns).coalesce(1).write.mode("append").options(**CSV_OPTIONS).csv(folder)
        got = read_production_csv(spark, folder, known=known)
        assert got.count() == min(load, 2) * len(ODD_ROWS) and len(opened) == min(load, 2)
    # A changed file is opened again.
    changed = opened[0].removeprefix("file:")
    with open(changed, "a", encoding="utf-8") as file:
        file.write(",".join(["x"] * len(S.LOG_COLUMNS)) + "\n")
    os.remove(os.path.join(os.path.dirname(changed), f".{os.path.basename(changed)}.crc"))
    assert read_production_csv(spark, folder, known=known).count() == 2 * len(ODD_ROWS) + 1 and len(opened) == 3
