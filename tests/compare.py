"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("term_loan_feed", "facility_feed", "customer_feed", "country_lookup", "state_lookup")


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(landing_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(df: DataFrame, landing_dir: str, sql: str, max_report: int = 5) -> int:
    """Assert the Spark result equals the SQL result as a multiset; return the row count."""
    cols, expected = duckdb_rows(landing_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized(df.collect())
    want = normalized(expected)
    if len(got) == len(want) and all(
            all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(got, want)):
        return len(got)
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:max_report]
    missing = [r for r in want if r not in got_set][:max_report]
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected\n only in Spark: {extra}\n only in SQL: {missing}")
