"""Column names and types of the production log and of the landing tables.

The production log has one row per production cycle (one machine, one shift,
one day). It has no key: repeated rows are real repeated cycles and are never
removed. Column names are the plant's French names in lower-case ASCII.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DATE = "date"
MACHINE = "machine"
SHIFT = "shift"
OPERATOR = "operateur"
QUANTITY = "quantite_produite"
DEFECTS = "defauts"
DOWNTIME = "temps_arret_min"
MAINTENANCE = "maintenance_preventive"
TEMPERATURE = "temperature"
HUMIDITY = "humidite"

# Derived per-cycle measures added by enrichment.
DEFECT_RATE = "Taux_defaut"
EFFICIENCY = "Efficacite"

# Lineage and extra columns of delivered (landing) lines.
SOURCE_FILE = "source_file"
LINE_NO = "line_no"
RECEIVED_AT = "received_at"
COMMENT = "commentaire"

LOG_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(MACHINE, T.StringType()),
        T.StructField(SHIFT, T.StringType()),
        T.StructField(OPERATOR, T.StringType()),
        T.StructField(QUANTITY, T.IntegerType()),
        T.StructField(DEFECTS, T.IntegerType()),
        T.StructField(DOWNTIME, T.IntegerType()),
        T.StructField(MAINTENANCE, T.BooleanType()),
        T.StructField(TEMPERATURE, T.DoubleType()),
        T.StructField(HUMIDITY, T.DoubleType()),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
ENRICHED_COLUMNS = LOG_COLUMNS + [DEFECT_RATE, EFFICIENCY]

# Delivered lines carry every log column as raw text, plus lineage.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(LINE_NO, T.IntegerType()),
        T.StructField(RECEIVED_AT, T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
    + [T.StructField(COMMENT, T.StringType())]
)


class MissingColumnsError(ValueError):
    """Raised when a source lacks columns of the production log schema."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = list(missing)
        super().__init__(f"{source} lacks log columns: {', '.join(self.missing)}")


def missing_columns(columns: list[str], required: list[str] | None = None) -> list[str]:
    """Required log columns absent from ``columns``, matched by exact name, in schema order."""
    present = set(columns)
    return [c for c in (required or LOG_COLUMNS) if c not in present]


def require_log_columns(df: DataFrame, source: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise MissingColumnsError naming every absent log column.

    Extra columns are allowed. This only reads the schema, so it costs no Spark job.
    """
    missing = missing_columns(df.columns)
    if missing:
        raise MissingColumnsError(source, missing)
    return df
