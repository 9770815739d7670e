"""Joins against reference lookups.

Lookups are small, fixed reference tables (countries, states). They are
reduced to one row per key before the join, so a repeated lookup row can
never fan out the main table. No broadcast hint is given: Spark's planner
broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-checks the size at run
time, falling back to a shuffle join if a lookup ever grows past it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lookup(lookup: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key of ``lookup`` with ``columns`` (the smallest value wins on a conflict)."""
    keys = list(keys)
    return lookup.groupBy(*keys).agg(*[F.min(c).alias(c) for c in columns])


def lookup_join(df: DataFrame, lookup: DataFrame, on: dict[str, str],
                columns: dict[str, str]) -> DataFrame:
    """Left-join ``df`` to ``lookup`` on ``{df_column: lookup_column}``.

    ``columns`` maps lookup columns to the names they get in the result. A
    row with no match (or a null key) keeps null values.
    """
    lk = distinct_lookup(lookup, list(on.values()), list(columns))
    lk = lk.select(
        *[F.col(lc).alias(f"__lk_{i}") for i, lc in enumerate(on.values())],
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    cond = None
    for i, dc in enumerate(on):
        term = df[dc] == lk[f"__lk_{i}"]
        cond = term if cond is None else cond & term
    joined = df.join(lk, cond, "left")
    return joined.drop(*[f"__lk_{i}" for i in range(len(on))])
