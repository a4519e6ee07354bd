"""Derived per-cycle columns: the defect rate and the efficiency score."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopfloor import schema as S
from shopfloor.functions.measures import MINUTES_PER_POINT, defect_rate, efficiency


def with_defect_rate(log: DataFrame) -> DataFrame:
    """Add ``Taux_defaut``: defects per 100 units, NULL for zero or missing quantity."""
    return log.withColumn(S.DEFECT_RATE, defect_rate())


def with_efficiency(log: DataFrame, minutes_per_point: float = MINUTES_PER_POINT) -> DataFrame:
    """Add ``Efficacite``: 100 minus one point per eight minutes of downtime, unclamped."""
    return log.withColumn(S.EFFICIENCY, efficiency(minutes_per_point=minutes_per_point))


def enrich(log: DataFrame, minutes_per_point: float = MINUTES_PER_POINT) -> DataFrame:
    """The enriched log: every input row and column, plus both derived measures.

    A single projection; Catalyst prunes the derived columns from any report
    that does not use them.
    """
    return log.withColumns(
        {
            S.DEFECT_RATE: defect_rate(),
            S.EFFICIENCY: efficiency(minutes_per_point=minutes_per_point),
        }
    )
