"""Comparison of Spark results with DuckDB results or expected rows, in any order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

TABLES = ("tenants", "web_events", "web_users", "ad_stats")
STAMPS = {"_loaded_at", "_unified_loaded_at"}


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _pair_off(missing: Counter, extra: Counter) -> None:
    """Cancel rows that differ only by float rounding."""
    for m in list(missing.elements()):
        for e in list(extra.elements()):
            if _close(m, e):
                missing[m] -= 1
                extra[e] -= 1
                missing += Counter()
                extra += Counter()
                break
    missing += Counter()
    extra += Counter()


def diff(spark_df, con, sql, ignore=()):
    """Return (columns, missing_in_spark, extra_in_spark); both empty when equal."""
    columns = [c for c in spark_df.columns if c not in STAMPS and c not in ignore]
    a = Counter(rows_of_spark(spark_df, columns))
    b = Counter(rows_of_duckdb(con, sql, columns))
    missing, extra = b - a, a - b
    if missing and extra and sum(missing.values()) < 5000:
        _pair_off(missing, extra)
    return columns, +missing, +extra


def check(df, keys, columns, expected):
    """``df`` has exactly the rows of ``expected``, keyed by ``keys``; numbers agree to nine digits."""
    key = lambda r: tuple(r[k].isoformat() if isinstance(r[k], dt.date) else r[k] for k in keys.split())
    rows = df.collect()
    got = {key(r): tuple(r[c] for c in columns.split()) for r in rows}
    assert len(rows) == len(got) and got.keys() == {k if isinstance(k, tuple) else (k,) for k in expected}
    for k, want in expected.items():
        have = got[k if isinstance(k, tuple) else (k,)]
        assert len(have) == len(want)
        for c, a, b in zip(columns.split(), have, want):
            assert (a == pytest.approx(b, rel=1e-9)) if isinstance(b, float) else a == b, (k, c, a, b)
