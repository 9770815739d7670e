"""Keyed state changes: high-water marks, replace, insert-only and upsert.

Each operator returns the *next state* of a table as a DataFrame; storing it
is the caller's job (see :mod:`loanmart.sources.store`), so the same plan
serves a first load (``target=None``), a daily increment and a replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, column: str = "batch_date") -> Column:
    """The newest ``column`` value of ``target`` as a scalar subquery column.

    Null for an absent or empty target, which means a first load.
    """
    if target is None:
        return F.lit(None).cast("date")
    return target.agg(F.max(column)).scalar()


def high_water_filter(batch: DataFrame, target: DataFrame | None, batch_column: str,
                      mark_column: str = "batch_date") -> DataFrame:
    """Rows of ``batch`` strictly newer than the target's high-water mark.

    A null mark keeps every row, so an existing but empty target still loads.
    Replaying a batch already loaded keeps nothing.
    """
    mark = high_water_mark(target, mark_column)
    return batch.where(F.coalesce(F.col(batch_column) > mark, F.lit(True)))


def reject_bad_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop source rows with a null key or a key occurring more than once.

    Such rows have no single target row to update, so a merge refuses them
    rather than updating a row twice or inserting a keyless row.
    """
    keys = list(keys)
    not_null = source.dropna(subset=keys)
    counted = not_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    unique_keys = counted.where(F.col("__n") == 1).drop("__n")
    return not_null.join(unique_keys, keys, "left_semi")


def replace_by_key(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay."""
    if target is None:
        return batch
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_new_keys(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add batch rows whose key the target lacks; existing rows never change."""
    if target is None:
        return batch
    keys = list(keys)
    new_rows = batch.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 update_columns: Sequence[str], unique_source: bool = False) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``keys``.

    Matched rows take every ``update_columns`` value from the source, nulls
    included (a presence flag decides, never ``coalesce``); unmatched source
    rows are inserted with their keys; target-only rows stay. Source rows with
    a null or repeated key are rejected first; ``unique_source`` says that the
    source was grouped by its keys, so only null keys are looked for.
    """
    keys = list(keys)
    source = source.dropna(subset=keys) if unique_source else reject_bad_keys(source, keys)
    if target is None:
        return source
    update_columns = list(update_columns)
    src = source.select(*keys, *update_columns).withColumn("__in_src", F.lit(True))
    tgt = target.alias("t")
    joined = tgt.join(src.alias("s"), keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_columns:
            out.append(F.when(F.col("s.__in_src"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)
