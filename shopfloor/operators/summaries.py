"""Small stored summaries of each machine day, from which the downtime of any period is told."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S

# Values that a sketch keeps per level: ranks are off by less than a hundredth, and one takes some ten kilobytes at most.
SKETCH_SIZE = 1024
QUANTILES = {"mediane": 0.5, "p90": 0.9, "p99": 0.99}


def daily_downtime(log: DataFrame) -> DataFrame:
    """One summary per machine and day: ``machine``, ``date``, ``cycles`` and ``sketch``.

    Counts the cycles whose downtime is known; a NULL machine or date is a
    group of its own. A sketch has a bounded size, however many cycles it sums up.
    """
    return log.where(F.col(S.DOWNTIME).isNotNull()).groupBy(S.MACHINE, S.DATE).agg(
        F.count("*").alias("cycles"), F.kll_sketch_agg_bigint(F.col(S.DOWNTIME).cast("bigint"), SKETCH_SIZE).alias("sketch")
    )


def downtime_quantiles(summaries: DataFrame, period: Column | None = None, name: str = "mois") -> DataFrame:
    """Typical and extreme downtime per machine and ``period``, from daily summaries alone.

    ``period`` tells which period a ``date`` belongs to (calendar months if it
    is not given). For a date range, filter the summaries and pass a constant.
    """
    period = F.trunc(S.DATE, "month") if period is None else period
    merged = summaries.groupBy(S.MACHINE, period.alias(name)).agg(F.sum("cycles").alias("cycles"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    found = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(c) for c, q in QUANTILES.items())
    return merged.select(S.MACHINE, name, "cycles", *found)
