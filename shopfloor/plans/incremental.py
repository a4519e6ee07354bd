"""Batch refresh of a stored daily trend from newly arrived lines.

The trend table keeps, next to its report columns, the mergeable partials
behind each mean (sums and counts), so a new batch of lines is folded in
without rereading earlier lines. Each refresh writes a new published version
that records the arrival time up to which it holds every line; a refresh
takes only later lines, so running it again changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.sources import fs, versions
from shopfloor.sources.tables import PRODUCTION_RAW, read_table
from shopfloor.sources.workspace import new_run_dir

TREND_COLUMNS = [S.DATE, "Production_journaliere", "Defauts_moyens", "Efficacite_journaliere"]
PARTIALS = ["qty_sum", "def_sum", "def_n", "eff_sum", "eff_n"]
# The share of each partial that later refreshes build on.
SETTLED = [f"settled_{c}" for c in PARTIALS]


def _row_partials(enriched: DataFrame) -> DataFrame:
    """Each cycle as a partial: its own sums and counts, ready to be added to a day's."""
    return enriched.select(
        S.DATE, "settled",
        F.col(S.QUANTITY).cast("bigint").alias("qty_sum"),
        F.col(S.DEFECTS).cast("bigint").alias("def_sum"),
        F.col(S.DEFECTS).isNotNull().cast("bigint").alias("def_n"),
        F.col(S.EFFICIENCY).alias("eff_sum"),
        F.col(S.EFFICIENCY).isNotNull().cast("bigint").alias("eff_n"),
    )


def _with_report_columns(partials: DataFrame) -> DataFrame:
    return partials.select(
        S.DATE,
        F.col("qty_sum").alias("Production_journaliere"),
        F.when(F.col("def_n") > 0, F.col("def_sum").cast("double") / F.col("def_n")).alias("Defauts_moyens"),
        F.when(F.col("eff_n") > 0, F.col("eff_sum") / F.col("eff_n")).alias("Efficacite_journaliere"),
        *PARTIALS, *SETTLED,
    )


def arrival_mark(spark: SparkSession, version: str | None) -> dict:
    """Up to which arrival time a trend table version is ``settled``, and how many lines it counts besides (``recent``)."""
    return json.loads(fs.read_marker(spark, f"{version}/{versions.MARKER}")) if version else {"settled": None, "recent": 0}


def merge_arrivals(lines: DataFrame, base: str, until: str | None = None, straggling_hours: int = 24) -> str | None:
    """Fold the ``lines`` that arrived since the last refresh into the trend under ``base``.

    ``until`` (a timestamp as text) leaves lines that arrived after it to a
    later refresh; by default all are taken. Times are compared by Spark, as
    the column's own type. Some lines are stored later than others that arrived
    after them, for instance by a second receiver. So those of the last
    ``straggling_hours``, and those without an arrival time, are read again at
    the next refresh; older sums are settled and only added to. Returns the
    current version's path, unchanged without new lines.
    """
    spark = lines.sparkSession
    current, at = versions.latest(spark, base), F.col(S.RECEIVED_AT)
    mark, kind = arrival_mark(spark, current), lines.schema[S.RECEIVED_AT].dataType
    after = lambda bound: at.isNull() | (at > F.lit(bound).cast(kind)) if bound else F.lit(True)
    lines = lines.where(after(mark["settled"]))
    if until is not None:
        lines = lines.where(at.isNull() | (at <= F.lit(until).cast(kind)))
    settled = F.max(at) - F.make_dt_interval(hours=F.lit(straggling_hours))
    last, settled, count = lines.agg(F.max(at).cast("string"), F.greatest(settled, F.lit(mark["settled"]).cast(kind)).cast("string"), F.count("*")).first()
    if count <= mark["recent"]:
        return current
    settled = settled or mark["settled"]
    if last is not None:
        # Lines that arrive while this refresh runs are left to the next one.
        lines = lines.where(at.isNull() | (at <= F.lit(last).cast(kind)))
    recent = lines.where(after(settled)).count()
    typed = op.enrich(op.normalize_types(lines.withColumn("settled", ~after(settled)), keep=["settled"]))
    rows = _row_partials(typed)
    if current is not None:
        earlier = (F.col(s).alias(c) for s, c in zip(SETTLED, PARTIALS, strict=True))
        rows = spark.read.parquet(current).select(S.DATE, F.lit(True).alias("settled"), *earlier).unionByName(rows)
    # One aggregate folds the stored partials and the new rows together.
    kinds = {c: "double" if c == "eff_sum" else "bigint" for c in PARTIALS}
    new = rows.groupBy(S.DATE).agg(
        *(F.sum(c).cast(kinds[c]).alias(c) for c in PARTIALS),
        *(F.sum(F.when(F.col("settled"), F.col(c))).cast(kinds[c]).alias(s) for s, c in zip(SETTLED, PARTIALS, strict=True)),
    )
    path = versions.new_version(base)
    _with_report_columns(new).write.mode("errorifexists").parquet(path)
    return versions.publish(spark, path, json.dumps({"settled": settled, "recent": recent}))


def read_trend(spark: SparkSession, base: str) -> DataFrame:
    """The current trend table's report columns, in date order."""
    path = versions.latest(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published trend under {base}")
    return spark.read.parquet(path).select(*TREND_COLUMNS).orderBy(F.col(S.DATE).asc_nulls_first())


def quarter_ends(lines: DataFrame) -> list[str]:
    """The last microsecond of each calendar quarter in which lines arrived, in time order."""
    end = F.date_trunc("quarter", S.RECEIVED_AT) + F.expr("INTERVAL '3' MONTH") - F.expr("INTERVAL '0.000001' SECOND")
    return [r[0] for r in lines.select(end.cast("string").alias("end")).distinct().orderBy("end").collect() if r[0]]


def incremental_daily_trend_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a trend table quarter by quarter of arrival; return it after the last one."""
    lines = read_table(spark, data_dir, PRODUCTION_RAW)
    base = f"{new_run_dir(spark, 'trend-merge')}/trend"
    for end in quarter_ends(lines):
        merge_arrivals(lines, base, end)
    return read_trend(spark, base)
