"""Job outputs live under the session's shared checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from shopfloor.sources.workspace import new_run_dir, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    assert base == configured.rstrip("/")


def test_run_dirs_are_fresh(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and "/job-" in a
