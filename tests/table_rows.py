"""Compares rows as bags of normalized values, and runs DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_events", "accounts", "purchase_config", "score_events", "class_labels",
          "rate_history", "log_lines", "changelog_lines", "sms_messages", "allowlist_versions",
          "topic_messages"]
EPOCH = dt.datetime(1970, 1, 1)


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (value - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.toordinal())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)
