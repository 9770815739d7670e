"""Newest (or oldest) row per key.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns. Unlike a window, the aggregate is combined on the map side:
each task reduces its rows to one per key before the shuffle, so a key that
holds a third of all rows costs one row per task on the wire, not a third of
the table in one task. Struct comparison puts null below any value, so the
newest-first order sorts nulls last, the default for descending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_fields(order_by: Sequence[Column | str]) -> list[Column]:
    return [
        (F.col(c) if isinstance(c, str) else c).alias(f"__o{i}") for i, c in enumerate(order_by)
    ]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order_by`` (all descending).

    ``columns`` are carried from the winning row (default: all non-key columns).
    Ties on the whole order are broken by the carried values, so the result is
    deterministic. A carried column that also orders is shuffled once.
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys]
    ordering = {c: f"__o{i}" for i, c in enumerate(order_by) if isinstance(c, str)}
    packed = F.struct(*_order_fields(order_by), *[F.col(c) for c in carried if c not in ordering])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__w"))
        .select(*keys, *[F.col(f"__w.{ordering.get(c, c)}").alias(c) for c in carried])
    )


def frequent_values(df: DataFrame, column: str, share: float = 0.001) -> list:
    """Values of ``column`` that fill at least ``share`` of the rows that have one: at most ``1 / share``.

    The rows are counted by a hash of the value first, without a shuffle of the rows.
    Values are only looked at where a hash is that frequent, mostly nowhere.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    hashed = F.pmod(F.hash(column), F.lit(round(10 / share)))
    counts = values.groupBy(hashed.alias("hashed")).agg(F.count(F.lit(1)).alias("n")).collect()
    least = share * sum(r["n"] for r in counts)
    frequent = [r["hashed"] for r in counts if r["n"] >= least]
    if not frequent:
        return []
    found = values.where(hashed.isin(frequent)).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return [r[column] for r in found.collect()]


def earliest_per_key(df: DataFrame, keys: Sequence[str], first_by: Column | str,
                     then_latest_by: Sequence[Column | str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: among rows with the smallest ``first_by`` date, the
    row greatest by ``then_latest_by``.

    ``first_by`` must be a date; it is negated (as days since the epoch) so a
    single ``max`` finds the earliest date and the newest row within it.
    """
    first = F.col(first_by) if isinstance(first_by, str) else first_by
    negated = -F.unix_date(first)
    return latest_per_key(df, keys, [negated, *then_latest_by], columns)
