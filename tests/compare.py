"""Compare a Spark result with a DuckDB oracle result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ["requests", "event_log", "raw_messages", "dlq_messages", "invalid_event_log", "hourly_video_metrics"]


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", _sortable(x)) for x in row)


def _sortable(x):
    if x is None:
        return ""
    if isinstance(x, tuple):
        return str(x)
    return x if isinstance(x, (int, float, str, dt.datetime, dt.date, bool)) else str(x)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    return a == b


def assert_same_rows(spark_rows, ref_rows, columns):
    """Multiset equality with float tolerance; reports the first difference."""
    assert len(spark_rows) == len(ref_rows), f"row count {len(spark_rows)} != oracle {len(ref_rows)}"
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    for i, (x, y) in enumerate(zip(s, d)):
        for c, a, b in zip(columns, x, y):
            assert same_value(a, b), f"row {i} column {c}: {a!r} != oracle {b!r}\n{x}\n{y}"
