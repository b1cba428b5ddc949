"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("areas", "budget", "budget_backfill", "budget_years", "expenses_raw", "extract_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def assert_same(spark_df, sql: str, root: str, ordered: bool = False) -> int:
    """The Spark rows equal the DuckDB rows as multisets (or lists if ``ordered``)."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(root)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(norm(v) for v in r) for r in got] == [tuple(norm(v) for v in r) for r in want]
    else:
        g, w = rows_of(got), rows_of(want)
        missing, extra = w - g, g - w
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    return len(got)
