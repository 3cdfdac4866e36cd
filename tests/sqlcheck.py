"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RELATIONS = (
    "catalog_databases",
    "catalog_tables",
    "table_details",
    "fs_listing",
    "fs_listing_later",
    "log_actions",
    "file_blocks",
    "stored_table_stats",
    "stored_databases",
    "stored_tables",
    "lineitem",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RELATIONS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    rel = duck(folder).sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert df and sql give the same columns and rows; return the row count."""
    got = rows_of_spark(df)
    cols, want = rows_of_sql(sql, folder)
    assert list(df.columns) == list(cols), (df.columns, cols)
    if ordered:
        assert got == want
    else:
        g, w = Counter(got), Counter(want)
        if g != w:
            extra = list((g - w).elements())[:5]
            missing = list((w - g).elements())[:5]
            raise AssertionError(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
    return len(got)
