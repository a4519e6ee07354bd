"""KPI reports over the enriched log.

Every report is one ``groupBy().agg()`` (or a global ``agg``): Spark computes a
partial aggregate in each task before the shuffle, so a machine holding a third
of all rows still sends only one partial row per task. Grouping keys compare
exactly and NULL keys form their own group, as in SQL GROUP BY. Means and sums
skip NULLs; nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.measures import approx_count_distinct_with_null, count_distinct_with_null
from shopfloor.operators.filters import filter_date_range, filter_machine


def _production_total(alias: str = "Total_production"):
    return F.sum(S.QUANTITY).cast("bigint").alias(alias)


def kpi_by_machine(log: DataFrame) -> DataFrame:
    """Per machine: total production, mean defects, downtime, per-row defect rate and efficiency.

    ``Taux_defaut_moyen`` is the unweighted mean of per-cycle rates, not
    total defects over total units.
    """
    return log.groupBy(S.MACHINE).agg(
        _production_total(),
        F.avg(S.DEFECTS).alias("Defauts_moyens"),
        F.avg(S.DOWNTIME).alias("Temps_arret_moyen"),
        F.avg(S.DEFECT_RATE).alias("Taux_defaut_moyen"),
        F.avg(S.EFFICIENCY).alias("Efficacite_moyenne"),
    )


def kpi_by_shift(log: DataFrame) -> DataFrame:
    """Per shift: total production, mean defects and mean efficiency."""
    return log.groupBy(S.SHIFT).agg(
        _production_total(),
        F.avg(S.DEFECTS).alias("Defauts_moyens"),
        F.avg(S.EFFICIENCY).alias("Efficacite_moyenne"),
    )


def kpi_by_plant(log: DataFrame) -> DataFrame:
    """Per plant of a group-wide log: total production, mean defects and mean efficiency."""
    return log.groupBy("plant").agg(
        _production_total(),
        F.avg(S.DEFECTS).alias("Defauts_moyens"),
        F.avg(S.EFFICIENCY).alias("Efficacite_moyenne"),
    )


def kpi_by_operator(log: DataFrame) -> DataFrame:
    """Per operator: production, mean defects, mean efficiency and cycles worked (rows)."""
    return log.groupBy(S.OPERATOR).agg(
        _production_total(),
        F.avg(S.DEFECTS).alias("Defauts_moyens"),
        F.avg(S.EFFICIENCY).alias("Efficacite_moyenne"),
        F.count(F.lit(1)).alias("Shifts_travailles"),
    )


def trend_measures():
    """Daily production, mean defects and mean efficiency, as aggregate expressions."""
    return [
        F.sum(S.QUANTITY).cast("bigint").alias("Production_journaliere"),
        F.avg(S.DEFECTS).alias("Defauts_moyens"),
        F.avg(S.EFFICIENCY).alias("Efficacite_journaliere"),
    ]


def daily_trend(log: DataFrame) -> DataFrame:
    """Per production day, ascending with the NULL day first: production, mean defects, mean efficiency.

    Days without cycles are absent. The sort runs after aggregation, on one
    row per day.
    """
    return log.groupBy(S.DATE).agg(*trend_measures()).orderBy(F.col(S.DATE).asc_nulls_first())


def daily_trend_by_machine(log: DataFrame) -> DataFrame:
    """Per (machine, day) pair present: production, mean defects, mean efficiency."""
    return log.groupBy(S.MACHINE, S.DATE).agg(*trend_measures())


def global_stats(log: DataFrame) -> DataFrame:
    """One row of plant-wide totals, also for an empty log.

    Distinct machine and operator counts are exact and count NULL as a
    value. Everything comes from one scan and one aggregate.
    """
    return log.agg(
        F.sum(S.QUANTITY).cast("bigint").alias("production_totale"),
        F.sum(S.DEFECTS).cast("bigint").alias("defauts_totaux"),
        F.avg(S.EFFICIENCY).alias("efficacite_globale"),
        count_distinct_with_null(S.MACHINE).alias("nombre_machines"),
        count_distinct_with_null(S.OPERATOR).alias("nombre_operateurs"),
        F.count(F.lit(1)).alias("cycles_totaux"),
    )


def approx_global_stats(log: DataFrame, lg_registers: int = 14) -> DataFrame:
    """As ``global_stats``, with HyperLogLog distinct counts from 2 ** ``lg_registers`` registers (14: error about 0.8%).

    Exact distinct counts shuffle every distinct value; a sketch keeps a
    fixed-size register array per task. The sketches read the two name
    columns only, and the totals the measures only, so that the totals stay
    in generated code.
    """
    sketches = log.agg(
        F.struct(
            approx_count_distinct_with_null(S.MACHINE, lg_registers).alias("machines"),
            approx_count_distinct_with_null(S.OPERATOR, lg_registers).alias("operators"),
        )
    )
    totals = log.agg(
        F.sum(S.QUANTITY).cast("bigint").alias("production_totale"),
        F.sum(S.DEFECTS).cast("bigint").alias("defauts_totaux"),
        F.avg(S.EFFICIENCY).alias("efficacite_globale"),
        F.count(F.lit(1)).alias("cycles_totaux"),
    )
    return totals.withColumn("distinct", sketches.scalar()).select(
        "production_totale", "defauts_totaux", "efficacite_globale",
        F.col("distinct.machines").alias("nombre_machines"), F.col("distinct.operators").alias("nombre_operateurs"), "cycles_totaux",
    )


def _machine_summary():
    return [
        F.sum(S.QUANTITY).cast("bigint").alias("production_totale"),
        F.avg(S.DEFECTS).alias("defauts_moyens"),
        F.avg(S.DOWNTIME).alias("temps_arret_moyen"),
        F.max(S.QUANTITY).alias("production_max"),
        F.min(S.QUANTITY).alias("production_min"),
        F.avg(S.TEMPERATURE).alias("temperature_moyenne"),
        F.avg(S.HUMIDITY).alias("humidite_moyenne"),
    ]


def machine_details(log: DataFrame, machine: str) -> DataFrame:
    """Drill-down summary of one machine; empty when the machine has no rows.

    The equality filter reaches the scan; grouping by the filtered key gives
    zero groups (not a row of NULLs) for an unknown machine, in one job.
    Sensor faults such as -999.0 are averaged as they are.
    """
    return machine_details_all(filter_machine(log, machine))


def machine_details_all(log: DataFrame) -> DataFrame:
    """The drill-down summary of every machine, NULL machine included."""
    return log.groupBy(S.MACHINE).agg(*_machine_summary())


def list_machines(log: DataFrame) -> DataFrame:
    """The distinct machine ids, NULL included when present."""
    return log.select(S.MACHINE).distinct()


def record_count(log: DataFrame) -> DataFrame:
    """One row: the number of cycles, repeats and all-NULL rows included."""
    return log.agg(F.count(F.lit(1)).alias("data_records"))


def machine_exists(log: DataFrame, machines: list[str]) -> DataFrame:
    """For each requested machine id, whether some row has exactly that machine.

    The ids form a small literal table (its size is the argument list).
    The log is filtered with ``isin`` (pushed into the scan) and reduced to
    its distinct matching ids before the lookup, so one scan answers every id.
    """
    spark = log.sparkSession
    ids_array = F.array(*[F.lit(m).cast("string") for m in machines]) if machines else F.array().cast("array<string>")
    wanted = spark.range(1).select(F.explode(ids_array).alias(S.MACHINE))
    ids = [m for m in machines if m is not None]
    present = (
        log.where(F.col(S.MACHINE).isin(ids)).select(S.MACHINE).distinct().withColumn("found", F.lit(True))
    )
    return (
        wanted.join(present, on=S.MACHINE, how="left")
        .select(S.MACHINE, F.coalesce(F.col("found"), F.lit(False)).alias("found"))
    )


def kpi_by_machine_for_period(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Machine KPIs over an inclusive date range (NULL dates excluded)."""
    return kpi_by_machine(filter_date_range(log, date_from, date_to))


def kpi_by_operator_for_period(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Operator KPIs over an inclusive date range (NULL dates excluded)."""
    return kpi_by_operator(filter_date_range(log, date_from, date_to))


def kpi_by_shift_for_machine(log: DataFrame, machine: str) -> DataFrame:
    """Shift KPIs of one machine, to compare its shifts."""
    return kpi_by_shift(filter_machine(log, machine))


def daily_trend_for_period(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """The daily trend over an inclusive date range, in date order."""
    return daily_trend(filter_date_range(log, date_from, date_to))


def period_global_stats(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Plant-wide totals over an inclusive date range (NULL dates excluded)."""
    return global_stats(filter_date_range(log, date_from, date_to))


def kpi_by_machine_shift(log: DataFrame) -> DataFrame:
    """Per (machine, shift) pair present: production, mean defects, downtime, defect rate, efficiency, cycles.

    Compares a machine's shifts across the whole plant in one report.
    """
    return log.groupBy(S.MACHINE, S.SHIFT).agg(
        _production_total(),
        F.avg(S.DEFECTS).alias("Defauts_moyens"),
        F.avg(S.DOWNTIME).alias("Temps_arret_moyen"),
        F.avg(S.DEFECT_RATE).alias("Taux_defaut_moyen"),
        F.avg(S.EFFICIENCY).alias("Efficacite_moyenne"),
        F.count(F.lit(1)).alias("cycles"),
    )


def downtime_by_machine_week(log: DataFrame) -> DataFrame:
    """Per machine and week (weeks start on Monday): cycles, total and mean downtime, share of cycles with downtime.

    For maintenance planning. Cycles without a date form their own NULL
    week; cycles with unknown downtime count as cycles but not in the
    downtime figures.
    """
    week = F.date_trunc("week", F.col(S.DATE)).cast("date").alias("week")
    return log.groupBy(S.MACHINE, week).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum(S.DOWNTIME).cast("bigint").alias("downtime_total"),
        F.avg(S.DOWNTIME).alias("downtime_mean"),
        (F.count_if(F.col(S.DOWNTIME) > 0) / F.count(F.lit(1))).alias("share_with_downtime"),
    )
