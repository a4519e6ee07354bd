"""Per-cycle measures and the alert rule, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor import schema as S

# Service defaults for alerts: defect rate in percent, downtime in minutes,
# efficiency score.
DEFAULT_MAX_DEFECT_RATE = 5.0
DEFAULT_MAX_DOWNTIME = 60
DEFAULT_MIN_EFFICIENCY = 80.0

# Efficiency loses one point per this many minutes of downtime.
MINUTES_PER_POINT = 8.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def defect_rate(defects: str | Column = S.DEFECTS, quantity: str | Column = S.QUANTITY) -> Column:
    """Defects per 100 units: divide first, then multiply by 100.

    NULL when either operand is NULL or the quantity is 0 (``try_divide``
    never raises, whatever the ANSI setting).
    """
    return F.try_divide(_col(defects).cast("double"), _col(quantity).cast("double")) * F.lit(100.0)


def efficiency(downtime: str | Column = S.DOWNTIME, minutes_per_point: float = MINUTES_PER_POINT) -> Column:
    """100 minus one point per ``minutes_per_point`` minutes of downtime, never clamped.

    Zero downtime gives exactly 100, so no special case is needed; NULL
    downtime gives NULL.
    """
    return F.lit(100.0) - _col(downtime).cast("double") / F.lit(float(minutes_per_point))


def alert_condition(
    max_defect_rate: float | Column = DEFAULT_MAX_DEFECT_RATE,
    max_downtime: int | Column = DEFAULT_MAX_DOWNTIME,
    min_efficiency: float | Column = DEFAULT_MIN_EFFICIENCY,
    rate: str | Column = S.DEFECT_RATE,
    downtime: str | Column = S.DOWNTIME,
    score: str | Column = S.EFFICIENCY,
) -> Column:
    """True when any threshold is strictly breached.

    SQL three-valued logic gives the wanted NULL handling: an arm over a NULL
    value is unknown, one true arm makes the whole test true, and a filter
    drops unknown rows. Thresholds may be literals or columns (profiles).
    """
    def lit_or_col(v):
        return v if isinstance(v, Column) else F.lit(v)

    return (
        (_col(rate) > lit_or_col(max_defect_rate))
        | (_col(downtime) > lit_or_col(max_downtime))
        | (_col(score) < lit_or_col(min_efficiency))
    )


def alert_flag(*args, **kwargs) -> Column:
    """The alert condition as a non-NULL boolean (unknown counts as no alert)."""
    return F.coalesce(alert_condition(*args, **kwargs), F.lit(False))


def _null_present(c: Column) -> Column:
    """1 when some row has NULL in ``c``, else 0 (also on empty input)."""
    return F.coalesce(F.max(c.isNull().cast("int")), F.lit(0)).cast("bigint")


def count_distinct_with_null(c: str | Column) -> Column:
    """Number of distinct values of ``c``, counting NULL as one more value when present."""
    c = _col(c)
    return F.count_distinct(c) + _null_present(c)


def approx_count_distinct_with_null(c: str | Column, lg_registers: int = 14) -> Column:
    """HyperLogLog estimate of the distinct values of ``c``, plus one when NULL is present."""
    c = _col(c)
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_registers)) + _null_present(c)
