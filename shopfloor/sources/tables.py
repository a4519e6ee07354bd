"""Reading the stored tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import schema as S
from shopfloor.operators.enrich import enrich

PRODUCTION_LOG = "production_log"
PRODUCTION_RAW = "production_raw"
API_REQUESTS = "api_requests"
SHIFT_SHEETS = "shift_sheets"
ALERT_THRESHOLDS = "alert_thresholds"


# Inputs scanning as fewer partitions than this (and than the cores) are spread.
SPREAD_BELOW = 64
# Rows that a partition of a spread table should have at most.
SPREAD_ROWS = 500_000


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split input over every core before heavy per-row work.

    A table stored as a few big row groups scans as a few splits, which
    would leave most cores idle during parsing or writing; it is
    redistributed round-robin, to more partitions than cores if these would
    get over ``SPREAD_ROWS`` rows each. Anything already split into ``SPREAD_BELOW``
    partitions or more (every large table) is returned unchanged, so no
    shuffle is added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n = df.rdd.getNumPartitions()
    return df.repartition(parts_for(df, SPREAD_ROWS)) if n < min(cores, SPREAD_BELOW) else df


def parts_for(df: DataFrame, most_rows: int) -> int:
    """The number of partitions that hold about ``most_rows`` rows of ``df`` each at most, and no fewer than cores.

    For steps that sort or hold a whole partition, so that a task needs no
    more memory for a larger table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // most_rows))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed production log, checked for every log column."""
    return S.require_log_columns(read_table(spark, data_dir, PRODUCTION_LOG), PRODUCTION_LOG)


def read_enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production log with its derived measures: the input of every report."""
    return enrich(read_log(spark, data_dir))
