"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shopfloor import schema as S


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shopfloor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests run locally: give the session a checkpoint folder only when none is configured.
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopfloor-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh local folder for files a test writes."""
    return str(tmp_path)


# Hand-written edge cases of the production log (all values made up for the tests).
EDGE_ROWS = [
    (dt.date(2024, 3, 1), "M01", "Matin", "op_a", 1000, 10, 0, True, 20.0, 50.0),
    (dt.date(2024, 3, 1), "M01", "Nuit", "op_b", 1000, 50, 60, False, 22.0, 60.0),
    (dt.date(2024, 3, 2), "M01", "Après-midi", "op_a", 800, 50, 8, True, 24.0, 70.0),
    (dt.date(2024, 3, 2), "M02", "Matin", "op_b", 1200, 12, 61, False, 30.0, 40.0),
    (dt.date(2024, 3, 2), "M02", "Matin", "op_b", 1200, 12, 61, False, 30.0, 40.0),
    (dt.date(2024, 3, 4), "M02", "Nuit", "op_a", 0, 3, 880, True, None, None),
    (dt.date(2024, 3, 4), "M03", "Nuit", "op_b", 500, 5, None, False, None, 45.0),
    (None, None, None, None, 400, 40, None, True, 19.0, 55.0),
]


@pytest.fixture()
def edge_log(spark):
    return spark.createDataFrame(EDGE_ROWS, S.LOG_SCHEMA)
