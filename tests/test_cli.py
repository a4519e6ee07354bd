"""The command line lists jobs and runs one over a data folder."""

from __future__ import annotations

import os

from shopfloor.__main__ import main
from shopfloor.plans.catalog import jobs


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in ("kpi_by_machine", "stream_ingest_production", "batch_search_requests"))
    assert len(jobs()) == len(out.strip().splitlines())


def test_run_job_to_folder(spark, data_root, scratch):
    out = os.path.join(scratch, "kpi")
    assert main(["kpi_by_shift", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["shift", "Total_production", "Defauts_moyens", "Efficacite_moyenne"]
