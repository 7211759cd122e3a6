"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "shop_customers", "shop_products", "customer_cdc", "product_cdc", "order_requests",
    "order_log", "total_docs", "customer_inserts", "order_arrivals",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    rows = df.select(*columns).collect()
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duck_rows(con, sql: str, columns) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = Counter()
    for r in cur.fetchall():
        rec = dict(zip(names, r))
        out[tuple(_norm(rec[c]) for c in columns)] += 1
    return out


def diff(spark_df, con, sql: str, columns=None):
    """(only in Spark, only in DuckDB) as Counters of normalised rows."""
    columns = columns or spark_df.columns
    a = spark_rows(spark_df, columns)
    b = duck_rows(con, sql, columns)
    return a - b, b - a
