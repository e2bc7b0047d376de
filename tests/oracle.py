"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["watchlist", "filing_pages", "api_responses", "revenue_store", "favourite_events", "mirror_hosts"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v), v.normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v), decimal.Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z",)
    return ("s", str(v))


def _sort_key(row):
    def k(x):
        if x[0] == "f":
            return ("n", round(x[1], 6))
        if x[0] == "n":
            return ("n", round(x[1], 6))
        if x[0] == "l":
            return ("l", tuple(k(y) for y in x[1]))
        return x
    return tuple(k(x) for x in row)


def _same(a, b, rel: float) -> bool:
    if a[0] in ("f", "n") and b[0] in ("f", "n"):
        x, y = a[1], b[1]
        if a[0] == "n" and b[0] == "n":
            return a[2] == b[2]
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_same(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    finally:
        con.close()


def assert_matches(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = rows_of_sql(tables_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(x, y, rel) for x, y in zip(g, e)), f"row differs:\n  spark {g}\n  sql   {e}"
