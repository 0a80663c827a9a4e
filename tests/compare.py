"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x) if x is not None else "") for x in row)


def frames_match(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-9) -> str | None:
    """None when both row multisets agree (floats within tolerance), else a message."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row differs: {ra} vs {rb}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"row differs: {ra} vs {rb}"
            elif x != y and str(x) != str(y):
                return f"row differs: {ra} vs {rb}"
    return None


def spark_vs_sql(df, sql: str, data_dir: str, con=None) -> str | None:
    con = con or duck_connection(data_dir)
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck = rel.fetchall()
    if [c.lower() for c in duck_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {cols} vs duckdb {duck_cols}"
    return frames_match(spark_rows, duck)


__all__ = ["duck_connection", "frames_match", "spark_vs_sql", "pd"]
