"""Alert reports: cycles that breach the defect-rate, downtime or efficiency threshold.

A cycle alerts when its defect rate is strictly above the maximum, or its
downtime strictly above the maximum, or its efficiency strictly below the
minimum. An arm over a NULL value is not true; one true arm is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.measures import (
    DEFAULT_MAX_DEFECT_RATE,
    DEFAULT_MAX_DOWNTIME,
    DEFAULT_MIN_EFFICIENCY,
    alert_condition,
    alert_flag,
)
from shopfloor.operators.filters import filter_date_range, filter_machine

ALERT_COLUMNS = [S.DATE, S.MACHINE, S.SHIFT, S.OPERATOR, S.DEFECT_RATE, S.DOWNTIME, S.EFFICIENCY]
PROFILE_COLUMNS = ["profile_id", "profile_name", "max_defect_rate", "max_downtime", "min_efficiency"]

# A threshold table is broadcast only when it has at most this many rows.
MAX_BROADCAST_PROFILES = 100_000


def alerts(
    log: DataFrame,
    max_defect_rate: float = DEFAULT_MAX_DEFECT_RATE,
    max_downtime: int = DEFAULT_MAX_DOWNTIME,
    min_efficiency: float = DEFAULT_MIN_EFFICIENCY,
) -> DataFrame:
    """Every alerting cycle, repeats kept, unordered and uncapped: one filter, no shuffle."""
    return log.where(alert_condition(max_defect_rate, max_downtime, min_efficiency)).select(*ALERT_COLUMNS)


def alerts_for_machine_period(log: DataFrame, machine: str, date_from=None, date_to=None, **thresholds) -> DataFrame:
    """Alerting cycles of one machine within an inclusive date range."""
    return alerts(filter_date_range(filter_machine(log, machine), date_from, date_to), **thresholds)


def alert_counts_by_machine(log: DataFrame, **thresholds) -> DataFrame:
    """Per machine: cycles, alerting cycles and their share."""
    counted = log.groupBy(S.MACHINE).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(alert_flag(**thresholds)).cast("bigint").alias("alert_cycles"),
    )
    return counted.withColumn("alert_share", F.col("alert_cycles").cast("double") / F.col("cycles").cast("double"))


def daily_alert_counts(log: DataFrame, **thresholds) -> DataFrame:
    """Per production day (NULL first, ascending): cycles and alerting cycles."""
    return (
        log.groupBy(S.DATE)
        .agg(
            F.count(F.lit(1)).alias("cycles"),
            F.count_if(alert_flag(**thresholds)).cast("bigint").alias("alert_cycles"),
        )
        .orderBy(F.col(S.DATE).asc_nulls_first())
    )


def _profiles_broadcastable(profiles: DataFrame) -> DataFrame:
    """The profile table, hinted for broadcast only after its size is checked."""
    n = profiles.count()
    return F.broadcast(profiles) if n <= MAX_BROADCAST_PROFILES else profiles


def alerts_by_profile(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per (profile, alerting cycle) under each stored threshold profile.

    The output is inherently cycles times matching profiles. The profile
    table is small and checked before it is broadcast, so each task tests its
    rows against every profile without shuffling the log.
    """
    p = _profiles_broadcastable(profiles.select(*PROFILE_COLUMNS))
    cond = alert_condition(p["max_defect_rate"], p["max_downtime"], p["min_efficiency"],
                           rate=log[S.DEFECT_RATE], downtime=log[S.DOWNTIME], score=log[S.EFFICIENCY])
    return log.join(p, on=cond, how="inner").select(p["profile_id"], *[log[c] for c in ALERT_COLUMNS])


def alert_counts_by_profile(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per profile: alerting cycles and all cycles, also for profiles where nothing alerts.

    The log is first counted by its three measures; only those counts, far
    fewer than the cycles, are tested against the profiles. As long as these
    are few, as settings are, they reach every task as one value.
    """
    profiles = profiles.select(*PROFILE_COLUMNS)
    breached = alert_condition(
        F.col("max_defect_rate"), F.col("max_downtime"), F.col("min_efficiency"),
        rate=F.col(S.DEFECT_RATE), downtime=F.col(S.DOWNTIME), score=F.col(S.EFFICIENCY))
    measures = log.groupBy(S.DEFECT_RATE, S.DOWNTIME, S.EFFICIENCY).agg(F.count("*").alias("n"))
    if profiles.count() <= MAX_BROADCAST_PROFILES:
        settings = profiles.agg(F.collect_list(F.struct(*PROFILE_COLUMNS))).scalar()
        tested = measures.withColumn("settings", settings).select(S.DEFECT_RATE, S.DOWNTIME, S.EFFICIENCY, "n", F.inline("settings")).where(breached)
    else:
        tested = measures.join(profiles, breached)
    counts = tested.groupBy("profile_id").agg(F.sum("n").alias("alert_cycles"))
    return profiles.join(counts, "profile_id", "left").select(
        F.col("profile_id").cast("int").alias("profile_id"),
        "profile_name",
        F.coalesce("alert_cycles", F.lit(0)).cast("bigint").alias("alert_cycles"),
        log.agg(F.count("*")).scalar().alias("cycles"),
    )
