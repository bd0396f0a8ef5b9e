"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ("news_articles", "news_sources", "search_requests", "search_responses", "news_messages")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(v) for v in r) for r in res.fetchall()]


def assert_same_bag(df, con, sql, ordered=False):
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if ordered:
        assert got == expected
        return
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
