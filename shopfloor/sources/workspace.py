"""Where jobs keep their outputs, checkpoints and scratch tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in
local mode is a private folder created (and set as the checkpoint folder);
on a cluster a missing setting is an error, because a machine-local folder
would not survive losing an executor.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs when absent."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return str(base).rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopfloor-"))
    return str(sc.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder, for one run of job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then start from those files, so a lost executor costs only
    the tasks it was running. The folder stays until its owner clears the
    shared folder, because results may still be read from it lazily.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
