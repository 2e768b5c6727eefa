"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "media_metadata",
    "media_stats",
    "media_engagement",
    "play_events",
    "api_replies",
    "event_pages",
    "poll_requests",
    "events",
)


def duck(raw_root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(raw_root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 3)
        out.append((x is None, type(x).__name__, x if x is not None else 0))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_sort_key)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal multisets of rows, floats compared with a tight tolerance."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    only_spark = sorted(a - b, key=_sort_key)[:limit]
    only_sql = sorted(b - a, key=_sort_key)[:limit]
    return f"spark={len(spark_rows)} sql={len(sql_rows)} only_spark={only_spark} only_sql={only_sql}"
