"""Hand-kept daily shift sheets in the older layout, mapped onto the production log.

The sheets name the shift ``equipe`` and the operator ``nom_operateur``, add a
product reference and lack the maintenance flag and workshop conditions. The
mapping is explicit: the two columns are renamed, values are kept as written
(the sheets' ``Soir`` stays ``Soir``), and the missing columns are NULL, so
every log report can run over the sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S

SHEET_COLUMNS = {S.SHIFT: "equipe", S.OPERATOR: "nom_operateur"}


def sheets_as_log(sheets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The sheets with the ten log columns, in log order and types, and the columns named in ``keep``."""
    cols = []
    for field in S.LOG_SCHEMA.fields:
        source = SHEET_COLUMNS.get(field.name, field.name)
        c = F.col(source) if source in sheets.columns else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return sheets.select(*cols, *(keep or []))


def merge_sheets(log: DataFrame, sheets: DataFrame) -> DataFrame:
    """The log with the sheet rows of machine days that it has no record of.

    ``origine`` tells log rows from sheet rows; ``produit`` comes from the sheets.
    """
    covered = log.select(S.DATE, S.MACHINE).distinct()
    missing = sheets.join(covered, [S.DATE, S.MACHINE], "left_anti")
    added = sheets_as_log(missing.withColumn("_produit", F.col("produit")), keep=["_produit"])
    return log.select(F.lit("log").alias("origine"), *S.LOG_COLUMNS, F.lit(None).cast("string").alias("produit")).unionByName(
        added.select(F.lit("feuille").alias("origine"), *S.LOG_COLUMNS, F.col("_produit").alias("produit"))
    )


def reconcile_sheets(log: DataFrame, sheets: DataFrame) -> DataFrame:
    """Rows, production and defects of each machine day in the log and in the sheets, and the gap between them."""
    keys, sides = [S.DATE, S.MACHINE], {"log": log, "feuilles": sheets}
    measures = {"lignes": F.lit(1), "production": F.col(S.QUANTITY), "defauts": F.col(S.DEFECTS)}
    both = None
    for side, rows in sides.items():
        columns = [
            (value if side == own else F.lit(None)).cast("bigint").alias(f"{name}_{own}") for own in sides for name, value in measures.items()
        ]
        part = rows.select(*keys, *columns)
        both = part if both is None else both.unionByName(part)
    summed = both.groupBy(*keys).agg(*(F.sum(f"{name}_{side}").alias(f"{name}_{side}") for side in sides for name in measures))
    return summed.select(
        *keys,
        *(F.coalesce(f"lignes_{side}", F.lit(0)).cast("bigint").alias(f"lignes_{side}") for side in sides),
        *(F.col(f"production_{side}").alias(f"production_{side}_totale") for side in sides),
        *(F.col(f"defauts_{side}").alias(f"defauts_{side}_totaux") for side in sides),
        (F.col("production_log") - F.col("production_feuilles")).alias("ecart_production"),
    )
