"""Comparison helpers: rows of a Spark DataFrame against rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["db_collections", "db_sessions", "db_view_rows", "db_awr_stats", "vm_changes", "disk_changes",
          "vm_names", "disk_backing", "vm_events", "jvm_samples", "jvm_watch_list", "db_late_exports"]


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, str) and value.startswith("{") and value.endswith("}"):
        try:
            return ("json", normalize(json.loads(value)))
        except ValueError:
            return value
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(root: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return Counter(tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(got: Counter, want: Counter, limit: int = 5) -> None:
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:limit]}; extra e.g. {list(extra)[:limit]}")
