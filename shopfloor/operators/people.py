"""Who works where: machines that share operators, and the operators that hand-written names mean."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.sources.workspace import stored

# Names that differ in more letters are not taken for each other.
MOST_CHANGES = 2


def shared_operators(log: DataFrame) -> DataFrame:
    """Each pair of machines that have operators in common, and how many.

    The log is first reduced to the operators of each machine, so pairs grow
    with these and not with the log. Rows without a machine or operator are left out.
    """
    staff = stored(log.select(S.MACHINE, S.OPERATOR).dropna().distinct(), "machine-operators")
    sizes = staff.groupBy(S.MACHINE).agg(F.count("*").alias("size"))
    one, other = (staff.select(F.col(S.MACHINE).alias(f"machine_{x}"), S.OPERATOR) for x in "ab")
    pairs = one.join(other, S.OPERATOR).where("machine_a < machine_b").groupBy("machine_a", "machine_b").agg(F.count("*").alias("operateurs_communs"))
    for x in "ab":
        pairs = pairs.join(sizes.toDF(f"machine_{x}", f"operateurs_{x}"), f"machine_{x}")
    either = F.col("operateurs_a") + F.col("operateurs_b") - F.col("operateurs_communs")
    return pairs.select("machine_a", "machine_b", "operateurs_a", "operateurs_b", "operateurs_communs", (F.col("operateurs_communs") / either).alias("part_commune"))


def letters_of(name: str) -> str:
    """A name without case, accents and white space."""
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M" and not c.isspace()).lower()


def _letters(name: str) -> Column:
    @F.pandas_udf("string")
    def letters(names: pd.Series) -> pd.Series:
        return names.map(letters_of, na_action="ignore")

    return letters(name)


def match_operators(sheets: DataFrame, log: DataFrame) -> DataFrame:
    """For each hand-written operator name, the operator of the log it means.

    Names are compared by their letters. One row per ``nom_operateur``:
    ``lignes``, its rows; ``distance``, the fewest letters to change, insert or
    drop to reach an operator, NULL if more than 2; ``candidats``, how many
    differently written operators are that near; ``operateur``, if there is
    just one. A NULL name matches nobody.

    Two changes cannot touch all three parts of a name. So only names that
    share a part, moved by two letters at most, are compared, and none is missed.
    """
    written = stored(sheets.groupBy("nom_operateur").agg(F.count("*").alias("lignes")).withColumn("letters", _letters("nom_operateur")), "written-names")
    known = stored(
        log.select(S.OPERATOR).where(F.col(S.OPERATOR).isNotNull()).distinct().withColumn("known", _letters(S.OPERATOR))
        .groupBy("known").agg(F.min(S.OPERATOR).alias(S.OPERATOR)), "known-operators",
    )
    parts = MOST_CHANGES + 1
    size, part = F.length("known"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own = known.select("*", size.alias("size"), part.alias("part")).withColumn("piece", _part("known", F.lit(0), parts))
    moves = lambda low, high, name: F.explode(F.sequence(F.lit(low), F.lit(high))).alias(name)
    asked = (
        written.select("letters").where(F.col("letters").isNotNull()).distinct()
        .select("letters", moves(-MOST_CHANGES, MOST_CHANGES, "longer")).select("letters", (F.length("letters") + F.col("longer")).alias("size")).where("size >= 0")
        .select("*", moves(0, parts - 1, "part")).select("*", moves(-MOST_CHANGES, MOST_CHANGES, "moved"))
        .withColumn("piece", _part("letters", F.col("moved"), parts))
    )
    near = (
        asked.join(own, ["size", "part", "piece"]).select("letters", "known", S.OPERATOR).distinct()
        .withColumn("distance", F.levenshtein("letters", "known", MOST_CHANGES)).where("distance >= 0")
    )
    best = near.groupBy("letters", "distance").agg(F.count("*").alias("n"), F.min(S.OPERATOR).alias(S.OPERATOR))
    best = best.groupBy("letters").agg(F.min_by(F.struct("distance", "n", S.OPERATOR), "distance").alias("best"))
    return written.join(best, "letters", "left").select(
        "nom_operateur", "lignes", F.col("best.distance").cast("int").alias("distance"), F.coalesce("best.n", F.lit(0)).cast("bigint").alias("candidats"),
        F.when(F.col("best.n") == 1, F.col(f"best.{S.OPERATOR}")).alias(S.OPERATOR),
    )


def _part(name: str, moved: Column, parts: int) -> Column:
    """The letters at the place of ``part`` in a name of ``size`` letters, ``moved`` by some; NULL if that is before the start."""
    cut = lambda k: F.floor(F.col("size") * k / parts).cast("int")
    start = cut(F.col("part")) + moved
    return F.when(start >= 0, F.substring(F.col(name), start + 1, cut(F.col("part") + 1) - cut(F.col("part"))))
