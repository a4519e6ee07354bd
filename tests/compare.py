"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["production_log", "production_raw", "api_requests", "shift_sheets", "plant_log", "alert_thresholds"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.generic):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        # DuckDB hands dates over as midnights.
        v = pd.Timestamp(v)
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return v.tolist()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    """Bag equality of two row lists, doubles to a tolerance; ``ordered`` also checks order."""
    if len(spark_rows) != len(ref_rows):
        return False, f"row count {len(spark_rows)} != {len(ref_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_sort_key)
    b = ref_rows if ordered else sorted(ref_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in (tuple(x) for x in df.collect())]
