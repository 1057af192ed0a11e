"""Comparing Spark results with DuckDB statements and with plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "companies", "services", "availability", "bookings", "booking_items", "reminder_settings",
    "message_balances", "credit_events", "call_webhooks", "payment_sessions", "booking_requests",
    "status_changes",
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, tables_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(left: Counter, right: Counter, label: str = "") -> None:
    if left == right:
        return
    only_left = list((left - right).items())[:5]
    only_right = list((right - left).items())[:5]
    raise AssertionError(
        f"{label}: {sum(left.values())} vs {sum(right.values())} rows; "
        f"only in Spark {only_left}; only in DuckDB {only_right}"
    )
