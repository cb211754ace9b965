"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("trip_records", "filtered_trips", "trip_csv_lines", "pending_trips", "trip_deliveries")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """The Spark result and the SQL result hold the same rows (as multisets).

    Doubles agree to a relative (and absolute) tolerance ``rel``; NaN equals
    NaN. Rows are paired after sorting on values rounded to 6 digits.
    """
    cols, expected = duckdb_rows(sql, folder)
    actual = [tuple(_norm(v, 17) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v, 17) for v in r) for r in expected]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=lambda r: _key(_norm(r, 6)))
        expected = sorted(expected, key=lambda r: _key(_norm(r, 6)))
    bad = [(a, e) for a, e in zip(actual, expected) if not _close(a, e, rel)]
    if bad:
        raise AssertionError(f"{len(bad)} of {len(actual)} rows differ, e.g. {bad[:3]}")
