"""What the plants' free-text notes say about downtime."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.parsing import parse_int_text
from shopfloor.sources.workspace import stored


def words_of(note: str) -> list[str]:
    """The different words of a note: runs of letters, without case and accents."""
    plain = "".join(c for c in unicodedata.normalize("NFD", note) if unicodedata.category(c)[0] != "M").lower()
    return sorted(set("".join(c if c.isalpha() else " " for c in plain).split()))


def downtime_note_words(lines: DataFrame) -> DataFrame:
    """Each word of the notes with the mean downtime of the lines that have it.

    One row per word: ``mot``; ``lignes``, the lines whose note has it;
    ``temps_arret_moyen``, their mean downtime; ``ecart``, that mean minus the
    one of all other lines with a note. A line delivered again counts once.
    Unreadable downtimes are skipped; a mean of none is NULL, and so is ``ecart`` then.
    """
    @F.pandas_udf("array<string>")
    def words(notes: pd.Series) -> pd.Series:
        return notes.map(words_of)

    noted = lines.where(F.col(S.COMMENT).isNotNull()).dropDuplicates([S.SOURCE_FILE, S.LINE_NO])
    noted = stored(noted.select(words(S.COMMENT).alias("words"), parse_int_text(S.DOWNTIME).cast("bigint").alias("minutes")), "noted-lines")
    sums = F.coalesce(F.sum("minutes"), F.lit(0)), F.count("minutes")
    total, known = noted.agg(*sums).first()
    found = noted.select(F.explode("words").alias("mot"), "minutes").groupBy("mot").agg(F.count("*").alias("lignes"), sums[0].alias("total"), sums[1].alias("known"))
    mean = F.try_divide(F.col("total"), F.col("known"))
    return found.select("mot", "lignes", mean.alias("temps_arret_moyen"), (mean - F.try_divide(F.lit(total) - F.col("total"), F.lit(known) - F.col("known"))).alias("ecart"))
