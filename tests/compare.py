"""Result comparison for tests: a Spark DataFrame against SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "users", "account_types", "accounts", "transactions", "transfer_logs", "sessions", "session_events",
    "ledger_requests", "calls", "app_logs", "spans", "metric_samples",
)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(x) for x in r) for r in rows]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = sql_rows(con, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    if not ordered:
        rows_s, rows_d = sorted(rows_s, key=_key), sorted(rows_d, key=_key)
    assert len(rows_s) == len(rows_d), f"row counts differ: spark {len(rows_s)} vs sql {len(rows_d)}"
    for a, b in zip(rows_s, rows_d):
        assert a == b, f"first difference: spark {a} vs sql {b}"
    return len(rows_s)
