"""A seeded, distributed generator of synthetic production logs.

Every value is drawn from the MD5 hash of ``<seed>:<row id>:<column>``, so
the output depends only on the seed and the row count, never on how Spark
partitions the work, and any size can be generated in parallel.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schema as S

# Sample domains of the dashboard service's demo data.
MACHINES = ["A001", "A002", "A003", "B001", "B002", "C001"]
SHIFTS = ["Matin", "Après-midi", "Nuit"]
OPERATORS = ["Jean", "Marie", "Pierre", "Sophie", "Luc", "Anna"]
QUANTITY_RANGE = (800, 1200)
DEFECT_RANGE = (0, 50)
DOWNTIME_RANGE = (0, 120)
TEMPERATURE_RANGE = (18.0, 35.0)
HUMIDITY_RANGE = (40.0, 80.0)
DAYS_BACK = 30


def draw(seed: int, column: str) -> Column:
    """A 32-bit unsigned draw for the current row and ``column``."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(column))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def _between(seed: int, column: str, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.pmod(draw(seed, column), F.lit(hi - lo + 1))).cast("int")


def _pick(seed: int, column: str, values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(draw(seed, column), F.lit(len(values))) + 1).cast("int"))


def _tenths(seed: int, column: str, lo: float, hi: float) -> Column:
    steps = int(round((hi - lo) * 10))
    return (F.lit(int(round(lo * 10))) + F.pmod(draw(seed, column), F.lit(steps + 1))).cast("double") / F.lit(10.0)


def generate_production(spark: SparkSession, rows: int = 1000, seed: int = 42,
                        end_date: _dt.date | str | None = None, partitions: int | None = None) -> DataFrame:
    """A synthetic production log of ``rows`` cycles over the ``DAYS_BACK + 1`` days ending on ``end_date``.

    ``end_date=None`` means today. Values are uniform over the demo domains.
    """
    end = _dt.date.today() if end_date is None else (
        end_date if isinstance(end_date, _dt.date) else _dt.date.fromisoformat(end_date))
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return ids.select(
        F.date_sub(F.lit(end), _between(seed, S.DATE, 0, DAYS_BACK)).alias(S.DATE),
        _pick(seed, S.MACHINE, MACHINES).alias(S.MACHINE),
        _pick(seed, S.SHIFT, SHIFTS).alias(S.SHIFT),
        _pick(seed, S.OPERATOR, OPERATORS).alias(S.OPERATOR),
        _between(seed, S.QUANTITY, *QUANTITY_RANGE).alias(S.QUANTITY),
        _between(seed, S.DEFECTS, *DEFECT_RANGE).alias(S.DEFECTS),
        _between(seed, S.DOWNTIME, *DOWNTIME_RANGE).alias(S.DOWNTIME),
        (F.pmod(draw(seed, S.MAINTENANCE), F.lit(2)) == 1).alias(S.MAINTENANCE),
        _tenths(seed, S.TEMPERATURE, *TEMPERATURE_RANGE).alias(S.TEMPERATURE),
        _tenths(seed, S.HUMIDITY, *HUMIDITY_RANGE).alias(S.HUMIDITY),
    )
