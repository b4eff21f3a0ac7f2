"""Helpers that compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def bag_diff(a: list[tuple], b: list[tuple]) -> tuple[Counter, Counter]:
    """Rows of ``a`` not in ``b`` and of ``b`` not in ``a``, floats compared with a
    small tolerance."""
    ca, cb = Counter(a), Counter(b)
    extra, missing = ca - cb, cb - ca
    left = list(extra.elements())
    right = list(missing.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                right.pop(i)
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same_bag(df, con, sql: str, check_columns: bool = True) -> None:
    cols, expected = duck_rows(con, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    extra, missing = bag_diff(got, expected)
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"extra {list(extra.items())[:5]} missing {list(missing.items())[:5]}")
