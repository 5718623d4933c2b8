"""Compare a Spark result with rows computed by DuckDB from reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ("bar_messages", "quote_feeds", "quote_responses", "price_history",
                  "model_registry", "symbol_locations", "forecast_docs")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "asDict"):
        return ("d", tuple(_norm(x) for x in v.asDict().values()))
    if isinstance(v, dict):
        return ("d", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((x[0], repr(round(x[1], 6))) if x[0] == "f" else (x[0], repr(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l" or a[0] == "d" and b[0] == "d":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def diff_rows(spark_rows, sql_rows, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Order-free comparison of two row lists; returns the differences found."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) >= limit:
                break
    return problems
