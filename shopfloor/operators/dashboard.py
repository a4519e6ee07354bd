"""All grouped dashboard reports from a single pass over the log.

The machine, shift, operator and daily KPIs, the plant totals, the machine
list and the cycle count are all sums, means and counts over one of four keys
or over everything. One aggregate with grouping sets computes them together,
so the log is scanned once instead of once per report. The result has one row
per machine, shift, operator and day plus one overall row, small enough to
store and serve every report from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S

KEYS = [S.MACHINE, S.SHIFT, S.OPERATOR, S.DATE]
# grouping_id() of each grouping set: one bit per key, set when the key is rolled up.
GID = {S.MACHINE: 0b0111, S.SHIFT: 0b1011, S.OPERATOR: 0b1101, S.DATE: 0b1110, "all": 0b1111}


def dashboard_aggregates(log: DataFrame) -> DataFrame:
    """Sums, means and counts per machine, per shift, per operator, per day, and overall."""
    return log.groupingSets([[S.MACHINE], [S.SHIFT], [S.OPERATOR], [S.DATE], []], *KEYS).agg(
        F.grouping_id().alias("gid"),
        F.sum(S.QUANTITY).cast("bigint").alias("production"),
        F.sum(S.DEFECTS).cast("bigint").alias("defects"),
        F.avg(S.DEFECTS).alias("defects_mean"),
        F.avg(S.DOWNTIME).alias("downtime_mean"),
        F.avg(S.DEFECT_RATE).alias("rate_mean"),
        F.avg(S.EFFICIENCY).alias("efficiency_mean"),
        F.count(F.lit(1)).alias("rows"),
    )


def _set(agg: DataFrame, key: str) -> DataFrame:
    return agg.where(F.col("gid") == F.lit(GID[key]))


def reports_from_aggregates(agg: DataFrame) -> dict[str, DataFrame]:
    """Every grouped dashboard report, derived from ``dashboard_aggregates`` output."""
    overall = agg.agg(
        F.max(F.when(F.col("gid") == GID["all"], F.col("production"))).alias("production_totale"),
        F.max(F.when(F.col("gid") == GID["all"], F.col("defects"))).alias("defauts_totaux"),
        F.max(F.when(F.col("gid") == GID["all"], F.col("efficiency_mean"))).alias("efficacite_globale"),
        F.count_if(F.col("gid") == GID[S.MACHINE]).cast("bigint").alias("nombre_machines"),
        F.count_if(F.col("gid") == GID[S.OPERATOR]).cast("bigint").alias("nombre_operateurs"),
        F.coalesce(F.max(F.when(F.col("gid") == GID["all"], F.col("rows"))), F.lit(0)).cast("bigint").alias("cycles_totaux"),
    )
    return {
        "kpi_machines": _set(agg, S.MACHINE).select(
            S.MACHINE, F.col("production").alias("Total_production"), F.col("defects_mean").alias("Defauts_moyens"),
            F.col("downtime_mean").alias("Temps_arret_moyen"), F.col("rate_mean").alias("Taux_defaut_moyen"),
            F.col("efficiency_mean").alias("Efficacite_moyenne")),
        "kpi_shifts": _set(agg, S.SHIFT).select(
            S.SHIFT, F.col("production").alias("Total_production"), F.col("defects_mean").alias("Defauts_moyens"),
            F.col("efficiency_mean").alias("Efficacite_moyenne")),
        "kpi_operators": _set(agg, S.OPERATOR).select(
            S.OPERATOR, F.col("production").alias("Total_production"), F.col("defects_mean").alias("Defauts_moyens"),
            F.col("efficiency_mean").alias("Efficacite_moyenne"), F.col("rows").alias("Shifts_travailles")),
        "kpi_trends": _set(agg, S.DATE).select(
            S.DATE, F.col("production").alias("Production_journaliere"), F.col("defects_mean").alias("Defauts_moyens"),
            F.col("efficiency_mean").alias("Efficacite_journaliere")).orderBy(F.col(S.DATE).asc_nulls_first()),
        "kpi_global": overall,
        "machines": _set(agg, S.MACHINE).select(S.MACHINE),
        "health": overall.select(F.col("cycles_totaux").alias("data_records")),
    }
