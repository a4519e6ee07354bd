"""Row filters over the enriched log, and the repeatable search.

Filters compare bare columns with typed literals so Spark pushes them into the
Parquet scan (row-group skipping and, on a date-partitioned table, partition
pruning).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.parsing import to_date_bound

SEARCH_LIMIT = 100


def filter_machine(log: DataFrame, machine: str) -> DataFrame:
    """Rows whose machine equals ``machine`` exactly (case, spaces and accents matter)."""
    return log.where(F.col(S.MACHINE) == F.lit(machine))


def filter_shift(log: DataFrame, shift: str) -> DataFrame:
    """Rows whose shift equals ``shift`` exactly, including its Unicode form."""
    return log.where(F.col(S.SHIFT) == F.lit(shift))


def date_range_condition(date_from=None, date_to=None) -> Column | None:
    """Inclusive date bounds as one predicate, or None when both are open.

    Bounds are validated before any job runs: ``None`` or ``""`` is open, a
    ``datetime.date`` or ISO ``YYYY-MM-DD`` text is a bound, anything else
    raises ValueError.
    """
    lo = to_date_bound(date_from)
    hi = to_date_bound(date_to)
    cond = None
    if lo is not None:
        cond = F.col(S.DATE) >= F.lit(lo)
    if hi is not None:
        upper = F.col(S.DATE) <= F.lit(hi)
        cond = upper if cond is None else cond & upper
    return cond


def filter_date_range(log: DataFrame, date_from: str | _dt.date | None = None,
                      date_to: str | _dt.date | None = None) -> DataFrame:
    """Rows dated within both inclusive bounds; an open bound does not filter.

    NULL dates never match a bound; a reversed range is simply empty.
    """
    cond = date_range_condition(date_from, date_to)
    return log if cond is None else log.where(cond)


def search_order(columns: list[str] | None = None) -> list[Column]:
    """The total order that makes search repeatable: each column ascending, NULLs first.

    Spark orders strings by UTF-8 bytes, which is code point order, puts false
    before true and NaN after every number.
    """
    return [F.col(c).asc_nulls_first() for c in (columns or S.LOG_COLUMNS)]


def search(
    log: DataFrame,
    machine: str | None = None,
    shift: str | None = None,
    date_from: str | _dt.date | None = None,
    date_to: str | _dt.date | None = None,
    limit: int = SEARCH_LIMIT,
    order_columns: list[str] | None = None,
) -> DataFrame:
    """Search by machine, shift and date range; the first ``limit`` rows in a total order.

    ``None`` or ``""`` arguments do not filter. Matching rows are ordered by
    ``order_columns`` (the ten log columns by default) and numbered by
    ``rank`` from 1. The sort plus limit plans as a top-k
    (``TakeOrderedAndProject``): each task keeps its best ``limit`` rows, so
    no full sort or large shuffle happens. The limit is the feature (a page
    of results), so it must be a positive integer.
    """
    if not isinstance(limit, int) or limit <= 0:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    out = log
    if machine:
        out = filter_machine(out, machine)
    if shift:
        out = filter_shift(out, shift)
    out = filter_date_range(out, date_from, date_to)
    order = search_order(order_columns)
    out = out.orderBy(*order).limit(limit)
    # Numbering at most `limit` rows needs no partitioning.
    ranked = out.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in out.columns])
