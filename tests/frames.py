"""Helpers for comparing Spark results with DuckDB results in tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("fuel_ratings", "rating_submissions", "report_queries")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_tuple"):  # Decimal
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def normalized_rows(rows, digits: int = 10) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 10, ordered: bool = False) -> None:
    """The Spark frame equals the DuckDB result: same columns, same multiset of rows."""
    cols, expected = duckdb_rows(sql, folder)
    actual = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in actual]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        a, e = normalized_rows(actual, digits), normalized_rows(expected, digits)
    assert len(a) == len(e), (len(a), len(e))
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, diffs[:5]
