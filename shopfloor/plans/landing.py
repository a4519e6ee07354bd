"""Jobs over delivered production lines: typing, quarantine, schema checks and batch ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.operators.normalize import clean_lines, clean_rejects
from shopfloor.sources import versions
from shopfloor.sources.log_store import ENRICHED_SCHEMA, read_partitioned, write_partitioned
from shopfloor.sources.tables import PRODUCTION_LOG, PRODUCTION_RAW, SHIFT_SHEETS, read_table, spread
from shopfloor.sources.workspace import new_run_dir

INGESTED_SCHEMA = T.StructType(
    [T.StructField(S.SOURCE_FILE, T.StringType()), T.StructField(S.LINE_NO, T.IntegerType())]
    + ENRICHED_SCHEMA.fields
)
CLEAN_SCHEMA = T.StructType(INGESTED_SCHEMA.fields[:2] + S.LOG_SCHEMA.fields)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField(S.SOURCE_FILE, T.StringType()),
        T.StructField(S.LINE_NO, T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)


def normalize_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines with their ten log columns typed; bad values become NULL."""
    return op.normalize_types(spread(read_table(spark, data_dir, PRODUCTION_RAW)))


def write_rejects(rejects: DataFrame, path: str) -> str:
    """Write the quarantine report to the new folder ``path`` as Parquet."""
    rejects.write.mode("errorifexists").parquet(path)
    return path


def normalize_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine report of delivered fields that fail to parse, written to a quarantine table."""
    path = write_rejects(op.normalize_rejects(spread(read_table(spark, data_dir, PRODUCTION_RAW))),
                         new_run_dir(spark, "quarantine"))
    return spark.read.schema(REJECT_SCHEMA).parquet(path)


def missing_log_columns(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per (source, required log column it lacks). Reads schemas only."""
    rows = [(name, c) for name, df in sources.items() for c in S.missing_columns(df.columns)]
    return spark.createDataFrame(rows, "table_name string, missing_column string")


def validate_log_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which production-log columns each candidate source lacks."""
    names = [PRODUCTION_LOG, PRODUCTION_RAW, SHIFT_SHEETS]
    return missing_log_columns(spark, {n: read_table(spark, data_dir, n) for n in names})


def ingest_lines(lines: DataFrame, table_base: str, quarantine_base: str) -> tuple[str, str]:
    """Load delivered lines into the enriched, date-partitioned log table.

    The schema is checked first (a source missing log columns is refused,
    naming them). Unparseable fields go to the quarantine table; the typed,
    enriched lines, with ``source_file`` and ``line_no`` for lineage, are
    written partitioned by date. Both outputs are new published versions,
    so a rerun replaces the previous load instead of adding to it.
    Returns the two version paths.
    """
    spark = lines.sparkSession
    S.require_log_columns(lines, "delivered lines")
    q_path = versions.new_version(quarantine_base)
    write_rejects(op.normalize_rejects(lines), q_path)
    versions.publish(spark, q_path)
    typed = op.enrich(op.normalize_types(lines))
    t_path = versions.new_version(table_base)
    write_partitioned(typed.select(*INGESTED_SCHEMA.fieldNames()), t_path)
    versions.publish(spark, t_path)
    return t_path, q_path


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """A loaded log table version, with its columns in load order."""
    return read_partitioned(spark, path, INGESTED_SCHEMA)


def ingest_production_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the delivered lines of a data folder; returns the written table read back."""
    run = new_run_dir(spark, "ingest")
    t_path, _ = ingest_lines(spread(read_table(spark, data_dir, PRODUCTION_RAW)), f"{run}/log", f"{run}/quarantine")
    return read_ingested(spark, t_path)


def build_clean_log(lines: DataFrame, table_base: str, quarantine_base: str) -> tuple[str, str]:
    """Store ``clean_lines`` partitioned by date, and the fields they cannot use in quarantine.

    Both are new published versions, so a rerun replaces the log. Returns the two version paths.
    """
    spark = lines.sparkSession
    q_path, t_path = versions.new_version(quarantine_base), versions.new_version(table_base)
    versions.publish(spark, write_rejects(clean_rejects(lines), q_path))
    versions.publish(spark, write_partitioned(clean_lines(lines), t_path))
    return t_path, q_path


def build_clean_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log that reports can trust: delivered lines once, machine and shift spellings unified, read back as stored."""
    run = new_run_dir(spark, "clean-log")
    t_path, _ = build_clean_log(spread(read_table(spark, data_dir, PRODUCTION_RAW)), f"{run}/log", f"{run}/quarantine")
    return read_partitioned(spark, t_path, CLEAN_SCHEMA)


def search_ingested(lines: DataFrame, machine=None, shift=None, date_from=None, date_to=None,
                    limit: int = 100) -> DataFrame:
    """Search freshly delivered lines, returning every column including extra ones.

    The lines are typed and enriched; extra columns beyond the log schema
    (such as ``commentaire``) are carried and also break ties in the order.
    """
    extras = [c for c in lines.columns if c not in S.LOG_COLUMNS and c not in (S.SOURCE_FILE, S.LINE_NO, S.RECEIVED_AT)]
    typed = op.enrich(op.normalize_types(lines, keep=extras)).select(*S.ENRICHED_COLUMNS, *extras)
    return op.search(typed, machine, shift, date_from, date_to, limit, order_columns=S.LOG_COLUMNS + extras)


def search_ingested_with_extras_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 delivered lines of machine A001 from 2025-11-01 on, every column kept."""
    return search_ingested(read_table(spark, data_dir, PRODUCTION_RAW), machine="A001", shift=None,
                           date_from="2025-11-01", date_to="")
