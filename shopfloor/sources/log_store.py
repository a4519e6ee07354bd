"""The stored production log: a date-partitioned Parquet table, and the service bootstrap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor import schema as S
from shopfloor.operators.enrich import enrich
from shopfloor.sources import fs, versions
from shopfloor.sources.synthetic import generate_production

ENRICHED_SCHEMA = T.StructType(
    S.LOG_SCHEMA.fields
    + [T.StructField(S.DEFECT_RATE, T.DoubleType()), T.StructField(S.EFFICIENCY, T.DoubleType())]
)


def cluster_by_key(df: DataFrame, key: str = S.DATE) -> DataFrame:
    """Group rows by ``key`` for writing, so each key lands in few files.

    A rebalance hint hash-partitions by key without a sampling pass;
    adaptive execution then splits partitions above its advisory size (a
    key holding a large share of the rows is written by several tasks) and
    merges small ones.
    """
    return df.hint("rebalance", key)


def write_partitioned(df: DataFrame, path: str, partition_by: str = S.DATE) -> str:
    """Write ``df`` as Parquet partitioned by ``partition_by`` into the new folder ``path``.

    NULL keys get their own partition. Rows are first clustered by key so
    the table gets few files per key, written in parallel.
    """
    cluster_by_key(df, partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_by: str = S.DATE) -> DataFrame:
    """Read a folder written by ``write_partitioned`` with the given schema and column order.

    The schema fixes the partition column's type, so text keys and dates
    are never re-inferred; filters on the partition column prune folders.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def write_log_partitioned(log: DataFrame, base: str) -> str:
    """Store the enriched log under ``base`` as a new published version; returns its path.

    A rerun writes a new version and switches to it atomically once it is
    complete; earlier versions stay untouched until their owner removes them.
    """
    enriched = enrich(log.select(*S.LOG_COLUMNS)) if S.EFFICIENCY not in log.columns else log
    path = versions.new_version(base)
    write_partitioned(enriched.select(*S.ENRICHED_COLUMNS), path)
    return versions.publish(log.sparkSession, path)


def read_log_table(spark: SparkSession, base: str) -> DataFrame:
    """The newest published version of a log table written by ``write_log_partitioned``."""
    path = versions.latest(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published log table under {base}")
    return read_partitioned(spark, path, ENRICHED_SCHEMA)


def load_or_generate(spark: SparkSession, path: str, fmt: str = "parquet", **generator_args) -> DataFrame:
    """Open the stored log at ``path`` and enrich it; generate one only if the path does not exist.

    The existence test runs before any read, so any other read error (bad
    permissions, a corrupt file, a wrong schema) fails the job instead of
    being mistaken for a missing log, and an existing log is never
    overwritten. A generated log is stored at ``path`` first and then read
    back, so every later run sees the same data.
    """
    if not fs.exists(spark, path):
        generated = generate_production(spark, **generator_args)
        if fmt == "csv":
            from shopfloor.sources.csv_files import write_production_csv
            write_production_csv(generated, path)
        else:
            generated.write.mode("errorifexists").format(fmt).save(path)
    if fmt == "csv":
        from shopfloor.sources.csv_files import read_back_production_csv
        log = read_back_production_csv(spark, path).select(*S.LOG_COLUMNS)
    else:
        log = spark.read.format(fmt).load(path)
    S.require_log_columns(log, path)
    return enrich(log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.LOG_SCHEMA.fields]))
