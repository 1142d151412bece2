"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["product_parameters", "financial_plan", "measures_train", "measures_test", "hospitals",
          "stock_movements", "production_orders", "lineitem", "part"]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    """One comparable form per value: None for any missing marker, float for any number."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        return v.isoformat(sep=" ") if (v.hour or v.minute or v.second or v.microsecond) else str(v.date())
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") and (v.hour or v.minute or v.second or v.microsecond) \
            else str(v)[:10]
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> None:
    """Same columns, same row count and the same rows (floats within ``rel``), in any order."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, base_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lrows, rrows = _rows(left), _rows(right)
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        ok = all(close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark  {a}\n duckdb {b}"
