"""Reference SQL over the landing tables, and comparison of its rows with Spark's."""

from __future__ import annotations

import math

import duckdb

LANDING_TABLES = (
    "bar_feed", "profile_responses", "watchlist", "stored_prices", "macro_observations", "benchmark_dim",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, float) else (False, "f", x) for x in row)


def rows_close(a, b, rel=1e-9, abs_=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, duck_rows, columns=None, rel=1e-9, abs_=1e-9):
    """Compares a Spark result with DuckDB rows as multisets, floats within tolerance."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert rows_close(g, w, rel, abs_), f"first difference: spark {g} vs reference {w}"
