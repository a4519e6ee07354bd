"""JSON Lines export of report results, computed and written by the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines of one written file. A compressed file is read by a single task.
LINES_PER_FILE = 1_000_000


def json_safe(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles by NULL, which JSON can express."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
            c = F.when(~bad, c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``json``.

    Keys are the column names in order, NULLs are written as ``null`` (never
    omitted), dates as ISO days, and NaN becomes ``null``.
    """
    safe = json_safe(df)
    return safe.select(
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in safe.columns]),
                  {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("json")
    )


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write ``df`` as gzipped JSON Lines files into the new folder ``path``.

    Every line repeats the column names, so plain text would take many times
    the room of the table that the report is made from.
    """
    to_json_lines(df).write.mode("errorifexists").option("maxRecordsPerFile", LINES_PER_FILE).text(path, compression="gzip")
    return path


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON Lines folder, unparsed, in column ``json``."""
    return spark.read.text(path).withColumnRenamed("value", "json")
