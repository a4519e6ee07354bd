"""Jobs that store or export the production log and its reports.

Outputs go under the session's shared folder (``spark.checkpoint.dir``), each
run in a fresh folder; every job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import operators as op
from shopfloor.operators.dashboard import dashboard_aggregates, reports_from_aggregates
from shopfloor.sources import versions
from shopfloor.sources.csv_files import read_back_production_csv, write_production_csv
from shopfloor.sources.json_export import read_json_lines, write_json_lines
from shopfloor.sources.log_store import load_or_generate, read_log_table, write_log_partitioned
from shopfloor.sources.tables import PRODUCTION_LOG, read_enriched_log, read_log, spread, table_path
from shopfloor.sources.workspace import new_run_dir

# Dashboard report folders, in publication order.
DASHBOARD_REPORTS = ["kpi_machines", "kpi_shifts", "kpi_operators", "kpi_trends", "kpi_alerts", "kpi_global",
                     "machines", "health"]


def write_production_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as headered CSV to a new folder and return it read back and typed."""
    path = write_production_csv(spread(read_log(spark, data_dir)), new_run_dir(spark, "production-csv"))
    return read_back_production_csv(spark, path)


def export_kpi_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the machine KPIs as JSON Lines to a new folder; return the lines written."""
    path = write_json_lines(op.kpi_by_machine(read_enriched_log(spark, data_dir)), new_run_dir(spark, "kpi-json"))
    return read_json_lines(spark, path)


def write_log_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched log partitioned by day as a new table version; return it read back."""
    base = new_run_dir(spark, "log-table")
    write_log_partitioned(read_log(spark, data_dir), base)
    return read_log_table(spark, base)


def load_or_generate_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's start-up load of the stored log (generated only if the path is missing)."""
    return load_or_generate(spark, table_path(data_dir, PRODUCTION_LOG))


def refresh_dashboard(log: DataFrame, base: str) -> tuple[str, DataFrame]:
    """Write every dashboard report as JSON Lines into one new version under ``base``.

    The log is read twice in all: once for a grouping-sets aggregate that
    holds every grouped report (stored in the version as ``_aggregates``,
    which also cuts the lineage) and once for the alert list. Both passes
    use the same ``log`` DataFrame, whose input files were listed once when
    it was created, so all reports describe one snapshot. The version is
    published only after every report is written: readers keep the previous
    reports until the whole refresh succeeds. Returns the version path and
    one row per report with the number of rows written.
    """
    spark = log.sparkSession
    path = versions.new_version(base)
    dashboard_aggregates(log).write.mode("errorifexists").parquet(f"{path}/_aggregates")
    reports = reports_from_aggregates(spark.read.parquet(f"{path}/_aggregates"))
    reports["kpi_alerts"] = op.alerts(log)
    for name in DASHBOARD_REPORTS:
        write_json_lines(reports[name], f"{path}/{name}")
    versions.publish(spark, path, "\n".join(DASHBOARD_REPORTS))
    counts = None
    for name in DASHBOARD_REPORTS:
        c = read_json_lines(spark, f"{path}/{name}").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return path, counts


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dashboard report from one snapshot of the log; one row per report written."""
    _, counts = refresh_dashboard(read_enriched_log(spark, data_dir), new_run_dir(spark, "dashboard"))
    return counts
