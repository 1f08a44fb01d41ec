"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    if [c.lower() for c in got] != [c.lower() for c in columns]:
        raise AssertionError(f"column mismatch: sql {got} vs spark {columns}")
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count {len(a)} (spark) vs {len(b)} (sql)")
    for x, y in zip(a, b):
        if not close(x, y):
            out.append(f"spark {x}\n  sql {y}")
            if len(out) > 5:
                break
    return out
