"""Typing of delivered production lines, and the quarantine report of bad fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.parsing import (
    is_blank,
    parse_bool_text,
    parse_date_text,
    parse_double_text,
    parse_int_text,
    unify_machine,
    unify_shift,
)

# Parser of each typed log column; machine, shift and operator stay text.
PARSERS = {
    S.DATE: parse_date_text,
    S.QUANTITY: parse_int_text,
    S.DEFECTS: parse_int_text,
    S.DOWNTIME: parse_int_text,
    S.MAINTENANCE: parse_bool_text,
    S.TEMPERATURE: parse_double_text,
    S.HUMIDITY: parse_double_text,
}
TEXT_COLUMNS = [S.MACHINE, S.SHIFT, S.OPERATOR]


def parsed_columns(raw: DataFrame) -> dict[str, Column]:
    """The ten log columns of ``raw`` parsed to their log types, keyed by name."""
    out = {}
    for c in S.LOG_COLUMNS:
        out[c] = PARSERS[c](F.col(c)) if c in PARSERS else F.col(c).cast("string")
    return out


def normalize_types(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Give the ten text log columns their log types; unparseable values become NULL.

    Columns are bound by name. Lineage columns (``source_file``, ``line_no``)
    lead when present, and ``keep`` names extra columns to carry unchanged.
    The schema is checked first, so a source missing log columns fails
    before any job with the names of every missing column.
    """
    S.require_log_columns(raw, "delivered lines")
    parsed = parsed_columns(raw)
    lead = [F.col(S.SOURCE_FILE), F.col(S.LINE_NO).cast("int").alias(S.LINE_NO)] \
        if S.SOURCE_FILE in raw.columns and S.LINE_NO in raw.columns else []
    return raw.select(*lead, *[parsed[c].alias(c) for c in S.LOG_COLUMNS], *[F.col(c) for c in (keep or [])])


def normalize_rejects(raw: DataFrame) -> DataFrame:
    """One row per non-blank raw field that parses to NULL: the quarantine report.

    ``raw_value`` is the text exactly as delivered. Each line is expanded in
    its own task into at most seven candidate fields (no shuffle).
    """
    S.require_log_columns(raw, "delivered lines")
    fields = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("raw_value"),
            (~is_blank(F.col(c)) & parser(F.col(c)).isNull()).alias("rejected"),
        )
        for c, parser in PARSERS.items()
    ])
    return (
        raw.select(F.col(S.SOURCE_FILE), F.col(S.LINE_NO).cast("int").alias(S.LINE_NO), F.inline(fields))
        .where(F.col("rejected"))
        .drop("rejected")
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """The delivered lines as a log to trust: typed, each line once, with one spelling per machine and shift.

    Rows equal in ``source_file`` and ``line_no`` are copies of one line.
    """
    return normalize_types(raw.dropDuplicates([S.SOURCE_FILE, S.LINE_NO])).withColumns(
        {S.MACHINE: unify_machine(S.MACHINE), S.SHIFT: unify_shift(S.SHIFT)}
    )


def clean_rejects(raw: DataFrame) -> DataFrame:
    """The fields that ``clean_lines`` cannot use: those of ``normalize_rejects`` and unknown shifts, once per line."""
    unknown = raw.where(~is_blank(S.SHIFT) & unify_shift(S.SHIFT).isNull()).select(
        S.SOURCE_FILE, F.col(S.LINE_NO).cast("int").alias(S.LINE_NO), F.lit(S.SHIFT).alias("column_name"), F.col(S.SHIFT).alias("raw_value")
    )
    return normalize_rejects(raw).unionByName(unknown).dropDuplicates([S.SOURCE_FILE, S.LINE_NO, "column_name"])


def audit_deliveries(raw: DataFrame) -> DataFrame:
    """Per delivered file: its lines, redelivered and missing ones, rejected fields, arrival times and longest delay.

    A line delivered again counts once everywhere but in ``repeated_rows``.
    """
    S.require_log_columns(raw, "delivered lines")
    rejected = sum((~is_blank(F.col(c)) & parser(F.col(c)).isNull()).cast("int") for c, parser in PARSERS.items())
    delay = F.datediff(F.to_date(S.RECEIVED_AT), PARSERS[S.DATE](F.col(S.DATE)))
    lines = raw.groupBy(S.SOURCE_FILE, F.col(S.LINE_NO).cast("int").alias(S.LINE_NO)).agg(
        F.count("*").alias("rows"), F.max(rejected).alias("rejected"), F.min(S.RECEIVED_AT).alias("first"),
        F.max(S.RECEIVED_AT).alias("last"), F.max(delay).alias("delay"),
    )
    return lines.groupBy(S.SOURCE_FILE).agg(
        F.count(S.LINE_NO).alias("lines"),
        (F.sum("rows") - F.count("*")).alias("repeated_rows"),
        F.greatest(F.lit(0), F.max(S.LINE_NO) - 1 - F.count_if(F.col(S.LINE_NO) >= 2)).cast("bigint").alias("missing_lines"),
        F.sum("rejected").cast("bigint").alias("rejected_fields"),
        F.min("first").alias("first_received"), F.max("last").alias("last_received"), F.max("delay").cast("int").alias("max_delay_days"),
    )
