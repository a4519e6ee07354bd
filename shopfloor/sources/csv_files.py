"""Headered CSV files of production lines: reading by header name, and writing.

Delivered files are read as text with no inference pass: every field stays the
exact text found and typing is left to ``normalize_types``. Fields are bound
to columns by header name, never by position.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.operators.normalize import normalize_types
from shopfloor.sources import fs

# CSV dialect used for reading and writing: RFC 4180 quoting (a quote inside a
# quoted field is doubled), line breaks allowed inside quoted fields, and no
# trimming, so padded values survive.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# On read, only an unquoted empty field is NULL; a quoted empty field ("") is
# empty text. Spark maps the reader's null marker to NULL, so it is set to a
# character that cannot occur in delivered text.
READ_NULL_MARKER = "\u0000"

# Rows of one written file, about 40 MB. A file whose fields may hold line breaks is read by a single task.
ROWS_PER_FILE = 500_000

# Files whose headers are read at the same time.
HEADER_READERS = 64


def file_headers(spark: SparkSession, files: dict[str, str], known: str | None = None) -> dict[str, str]:
    """The first line of each of ``files``, given with their stamps; that of an empty file is empty.

    ``known`` names a folder that keeps the headers of files seen before. Only
    new and changed files are opened then, and added to it.
    """
    headers, columns = {}, ["path", "stamp", "header"]
    if known and fs.exists(spark, known):
        seen = spark.read.schema("path string, stamp string, header string").parquet(known).toPandas()
        headers = {path: header for path, stamp, header in seen[columns].itertuples(index=False) if files.get(path) == stamp}
    new = [f for f in files if f not in headers]
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        opened = dict(zip(new, readers.map(lambda f: fs.first_line(spark, f) or "", new), strict=True))
    if known and opened:
        rows = pd.DataFrame([(f, files[f], header) for f, header in opened.items()], columns=columns)
        spark.createDataFrame(rows, "path string, stamp string, header string").write.mode("append").parquet(known)
    return headers | opened


def read_layouts(spark: SparkSession, paths: list[str], multi_line: bool = True, known: str | None = None) -> list[DataFrame]:
    """One table per header that occurs among the CSV files under ``paths``, every column text.

    Only the first line of each file is looked at beforehand, to group the
    files; files with the same header are read together. Empty files are left
    out. Spark takes brackets and braces in a file's name for a pattern, so such names are not found.
    """
    files = {f: stamp for p in paths for f, stamp in fs.data_files(spark, p).items()}
    layouts: dict[str, list[str]] = {}
    for file, header in file_headers(spark, files, known).items():
        if header:
            layouts.setdefault(header, []).append(file)
    if not layouts:
        raise FileNotFoundError(f"no CSV file with a header under {', '.join(paths)}")
    options = {**CSV_OPTIONS, "inferSchema": "false", "nullValue": READ_NULL_MARKER, "multiLine": str(multi_line).lower()}
    return [spark.read.options(**options).option("enforceSchema", "false").csv(group) for group in layouts.values()]


def with_lineage(lines: DataFrame) -> DataFrame:
    """Lines with ``source_file`` and ``line_no``, for files that do not carry them.

    ``source_file`` becomes the path of the file each line came from; a
    line number cannot be recovered from a split file, so it stays NULL.
    """
    if S.SOURCE_FILE not in lines.columns:
        lines = lines.withColumn(S.SOURCE_FILE, F.col("_metadata.file_path"))
    if S.LINE_NO not in lines.columns:
        lines = lines.withColumn(S.LINE_NO, F.lit(None).cast("int"))
    return lines


def read_production_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = True, known: str | None = None) -> DataFrame:
    """Delivered production lines from CSV files, folders or globs, bound by each file's own header.

    Files may order their columns differently, also within one folder.
    Columns beyond the log schema are carried through unchanged (a column
    missing from a file reads as NULL there); a file that lacks a log column
    is refused by name. ``line_no`` is returned as an int; files without
    lineage columns get them from ``with_lineage``. With ``multi_line`` a quoted
    field may hold line breaks; files known to have none are read faster
    without it, because Spark can then split a large file over several tasks.
    A folder of very many files is best read with ``known``, the path of a
    folder in which the library keeps their headers: a later load then opens
    only the files that are new since.
    """
    parts = []
    for df in read_layouts(spark, [paths] if isinstance(paths, str) else paths, multi_line, known):
        if S.missing_columns(df.columns):
            S.require_log_columns(df, df.inputFiles()[0])
        parts.append(with_lineage(df))
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    lead = [c for c in (S.SOURCE_FILE, S.LINE_NO) if c in lines.columns]
    rest = [c for c in lines.columns if c not in lead and c not in S.LOG_COLUMNS]
    cols = [F.col(S.SOURCE_FILE)] if S.SOURCE_FILE in lead else []
    if S.LINE_NO in lead:
        cols.append(F.col(S.LINE_NO).try_cast("int").alias(S.LINE_NO))
    return lines.select(*cols, *S.LOG_COLUMNS, *rest)


def write_production_csv(log: DataFrame, path: str) -> str:
    """Write the ten log columns as headered UTF-8 CSV files into the new folder ``path``.

    Fails if ``path`` exists: the library never deletes or replaces a
    folder it was handed, so a rewrite goes to a new folder (or use the
    versioned ``write_log_partitioned`` store). NULL is written as an empty
    field; values with commas, quotes or line breaks are quoted. Dates are
    ISO days and booleans ``true``/``false``, so ``read_production_csv`` plus
    ``normalize_types`` gives back the same rows. Large logs go to more files,
    not to larger ones, so reading them back stays spread over many tasks.
    """
    S.require_log_columns(log, "log")
    (
        log.select(*S.LOG_COLUMNS)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
    return path


def read_back_production_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder written by ``write_production_csv``, typed again as a log (the ten columns)."""
    return normalize_types(read_production_csv(spark, path)).select(*S.LOG_COLUMNS)
