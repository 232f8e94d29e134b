"""Comparison helpers: multiset equality of rows with float tolerance, DuckDB views over a table folder."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(table_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{table_dir}/{f}')")
    return con


def assert_same(got_df, sql: str, table_dir: str) -> None:
    cur = duck(table_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert got_df.columns == want_cols
    got = got_df.collect()
    g, w = bag(got), bag(want)
    assert g == w, f"extra {list((g - w).items())[:3]} missing {list((w - g).items())[:3]}"
