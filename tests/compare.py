"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("sessions", "leads", "vk_ads", "ya_ads", "spend_plan", "lead_closings")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def normalize(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_result(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalize(s_rows, ordered), normalize(d_rows, ordered)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
