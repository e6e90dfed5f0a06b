"""Comparison of a Spark result with the DuckDB SQL result, order-free and float-tolerant."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("vehicle_posts", "price_scores", "listing_closings", "region_sites")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def mismatches(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key_cols=None, limit: int = 5) -> list[str]:
    """Differences between two results with the same columns (empty list when they match)."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"SQL result lacks columns {missing}"]
    if len(spark_pdf) != len(duck_pdf):
        return [f"row count {len(spark_pdf)} != {len(duck_pdf)}"]
    order = [cols.index(k) for k in (key_cols or cols)]
    a = sorted(_rows(spark_pdf, cols), key=lambda r: _key([r[i] for i in order]))
    b = sorted(_rows(duck_pdf, cols), key=lambda r: _key([r[i] for i in order]))
    out = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            out.append(f"{ra} != {rb}")
            if len(out) >= limit:
                break
    return out
