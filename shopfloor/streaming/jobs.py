"""Streaming jobs over delivered production lines.

Each ``start_*`` function starts the streaming queries of one job from a
stream of delivered lines and returns them; each ``*_job`` function runs the
job over the ``production_raw`` table of a data folder until every line
present has been consumed (``availableNow``), then returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.functions.measures import alert_condition, count_distinct_with_null
from shopfloor.functions.parsing import unify_machine
from shopfloor.operators.alerts import ALERT_COLUMNS
from shopfloor.operators.kpis import trend_measures
from shopfloor.sources import versions
from shopfloor.sources.tables import PRODUCTION_RAW, table_path
from shopfloor.sources.workspace import new_run_dir
from shopfloor.streaming.sinks import append_files, snapshot_each_epoch
from shopfloor.streaming.sources import enriched_lines, open_line_stream, typed_lines

STREAM_ALERT_COLUMNS = [S.SOURCE_FILE, S.LINE_NO] + ALERT_COLUMNS


def start_ingest(lines: DataFrame, table: str, quarantine: str, checkpoints: str,
                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Append arriving lines to the date-partitioned log table, and their bad fields to quarantine.

    Two exactly-once file sinks, each with its own checkpoint: the typed,
    enriched lines (lineage kept) partitioned by date, and the rejected
    fields. Late lines are written like any other.
    """
    S.require_log_columns(lines, "arriving lines")
    # Cluster each micro-batch by day (plus a small salt for a hot day) so a
    # batch writes a bounded number of files per day.
    typed = typed_lines(lines)
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(S.SOURCE_FILE, S.LINE_NO), F.lit(4))
    clustered = typed.repartition(n, F.col(S.DATE), salt)
    log_q = append_files(clustered, table, f"{checkpoints}/log", partition_by=S.DATE, trigger=trigger)
    rej_q = append_files(op.normalize_rejects(lines), quarantine, f"{checkpoints}/quarantine", trigger=trigger)
    return [log_q, rej_q]


def start_alerts(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                 **thresholds) -> StreamingQuery:
    """Append each alerting line to ``sink`` once, as lines arrive.

    A stateless filter: lateness never suppresses an alert, and the file
    sink's commit log keeps every alert exactly once across restarts.
    """
    alerting = typed_lines(lines).where(alert_condition(**thresholds))
    return append_files(alerting.select(*STREAM_ALERT_COLUMNS), sink, checkpoint, trigger=trigger)


def start_daily_trend(lines: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the daily trend table under ``base`` as lines arrive.

    The state is one row per calendar day. There is no watermark: a line
    arriving any time after its day still updates that day, so none is
    dropped.
    """
    agg = enriched_lines(lines).groupBy(S.DATE).agg(*trend_measures())
    return snapshot_each_epoch(agg, base, checkpoint, trigger=trigger)


def start_kpi_by_machine(lines: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the machine KPI table under ``base`` as lines arrive (one state row per machine)."""
    return snapshot_each_epoch(op.kpi_by_machine(enriched_lines(lines)), base, checkpoint, trigger=trigger)


def _alert_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("alert_share", F.col("alert_cycles").cast("double") / F.col("cycles").cast("double"))


def start_alert_counts_by_machine(lines: DataFrame, base: str, checkpoint: str,
                                  trigger: dict | None = None, **thresholds) -> StreamingQuery:
    """Maintain per-machine cycle and alert counts under ``base`` as lines arrive (one state row per machine)."""
    counts = enriched_lines(lines).groupBy(S.MACHINE).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.coalesce(alert_condition(**thresholds), F.lit(False))).cast("bigint").alias("alert_cycles"),
    )
    return snapshot_each_epoch(counts, base, checkpoint, finish=_alert_share, trigger=trigger)


def _global_from_pairs(pairs: DataFrame) -> DataFrame:
    """Plant-wide totals from the per (machine, operator) running partials."""
    return pairs.agg(
        F.sum("qty").cast("bigint").alias("production_totale"),
        F.sum("defects").cast("bigint").alias("defauts_totaux"),
        (F.sum("eff_sum") / F.sum("eff_n")).alias("efficacite_globale"),
        count_distinct_with_null(S.MACHINE).alias("nombre_machines"),
        count_distinct_with_null(S.OPERATOR).alias("nombre_operateurs"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("cycles_totaux"),
    )


def start_global_stats(lines: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain plant-wide totals under ``base`` as lines arrive.

    Streams cannot count distinct values directly, so the running state is
    kept per (machine, operator) pair, with mergeable sums and counts; each
    epoch folds that small table into the one-row totals, exact distinct
    counts included.
    """
    pairs = enriched_lines(lines).groupBy(S.MACHINE, S.OPERATOR).agg(
        F.sum(S.QUANTITY).alias("qty"),
        F.sum(S.DEFECTS).alias("defects"),
        F.sum(S.EFFICIENCY).alias("eff_sum"),
        F.count(S.EFFICIENCY).alias("eff_n"),
        F.count(F.lit(1)).alias("rows"),
    )
    return snapshot_each_epoch(pairs, base, checkpoint, finish=_global_from_pairs, trigger=trigger)


def start_silent_machines(lines: DataFrame, sink: str, checkpoint: str, hours: int = 24, trigger: dict | None = None) -> StreamingQuery:
    """Append to ``sink`` each machine that sends no line for ``hours``, with the time of its last line.

    A machine's lines form one session as long as each comes within ``hours``
    of the one before. Time is that of the arriving lines alone; as soon as it
    is past the end of a session, the session is over and alerts once. The
    state is one open session per machine. Lines without a machine move time on.
    """
    # Spark's stream time counts whole milliseconds, arrival times microseconds; so one millisecond stands for each.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = lines.select(
        unify_machine(S.MACHINE).alias(S.MACHINE), F.timestamp_millis(F.timestamp_diff("MICROSECOND", epoch, S.RECEIVED_AT)).alias("at")
    ).withWatermark("at", "1 millisecond")
    # Naming the time keeps this filter behind the clock, which then sees the lines that it drops.
    named = timed.where(F.col("at").isNotNull() & F.when(F.col("at").isNotNull(), F.col(S.MACHINE).isNotNull()))
    # A line exactly at the end of the time allowed still joins a session; so the clock runs one step late, to be past that end.
    sessions = named.groupBy(S.MACHINE, F.session_window("at", f"{hours * 3_600_000_000} milliseconds")).agg(F.max("at").alias("at"))
    last = F.timestamp_add("MICROSECOND", F.unix_millis("at"), epoch)
    return append_files(sessions.select(S.MACHINE, last.alias("last_received")), sink, checkpoint, trigger=trigger)


def read_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The newest published snapshot of a running aggregate."""
    path = versions.latest(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published snapshot under {base}")
    return spark.read.parquet(path)


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_line_stream(spark, table_path(data_dir, PRODUCTION_RAW))


def stream_ingest_production_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines into the log table; return the table read back."""
    run = new_run_dir(spark, "stream-ingest")
    _run(start_ingest(_raw_lines(spark, data_dir), f"{run}/log", f"{run}/quarantine", f"{run}/checkpoints"))
    from shopfloor.plans.landing import read_ingested
    return read_ingested(spark, f"{run}/log")


def stream_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts from the delivered lines; return every alert emitted."""
    run = new_run_dir(spark, "stream-alerts")
    _run([start_alerts(_raw_lines(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/alerts").select(*STREAM_ALERT_COLUMNS)


def stream_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily trend from the delivered lines; return its final state."""
    run = new_run_dir(spark, "stream-trend")
    _run([start_daily_trend(_raw_lines(spark, data_dir), f"{run}/trend", f"{run}/checkpoint")])
    return read_snapshot(spark, f"{run}/trend").orderBy(F.col(S.DATE).asc_nulls_first())


def stream_kpi_by_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain machine KPIs from the delivered lines; return their final state."""
    run = new_run_dir(spark, "stream-kpi")
    _run([start_kpi_by_machine(_raw_lines(spark, data_dir), f"{run}/kpi", f"{run}/checkpoint")])
    return read_snapshot(spark, f"{run}/kpi")


def stream_alert_counts_by_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-machine alert counts from the delivered lines; return their final state."""
    run = new_run_dir(spark, "stream-alert-counts")
    _run([start_alert_counts_by_machine(_raw_lines(spark, data_dir), f"{run}/counts", f"{run}/checkpoint")])
    return read_snapshot(spark, f"{run}/counts")


def stream_silent_machines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines for machines that fall silent; return every alert."""
    run = new_run_dir(spark, "stream-silent-machines")
    _run([start_silent_machines(_raw_lines(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint")])
    return spark.read.schema("machine string, last_received timestamp_ntz").parquet(f"{run}/alerts")


def stream_global_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain plant-wide totals from the delivered lines; return their final state."""
    run = new_run_dir(spark, "stream-global")
    _run([start_global_stats(_raw_lines(spark, data_dir), f"{run}/global", f"{run}/checkpoint")])
    return read_snapshot(spark, f"{run}/global")
