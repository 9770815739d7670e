"""Two versions of a table compared value by value, or row by row where their digests differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key ranges whose digests are compared. At ten billion rows a range holds about 150,000.
KEY_RANGES = 65_536
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _text(df: DataFrame, column: str, side: str) -> Column:
    value = F.col(f"{side}.`{column}`")
    return F.date_format(value, TIME_FORMAT) if df.schema[column].dataType.typeName().startswith("timestamp") else value.cast("string")


def differing_values(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``key_value, column_name, left_value, right_value`` of every value that differs, as text.

    Null equals null and nothing else; text compares exactly. A key that one side
    lacks gives one row, with the key as its value. Several key columns are joined
    by commas. Keys must be unique on each side; both sides have the same columns.
    """
    names = ",".join(keys)
    l, r = left.withColumn("_in", F.lit(True)).alias("l"), right.withColumn("_in", F.lit(True)).alias("r")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    key = lambda df, side: F.concat_ws(",", *[F.coalesce(_text(df, k, side), F.lit("")) for k in keys])
    own, other = F.when(F.col("l._in"), key(left, "l")), F.when(F.col("r._in"), key(right, "r"))
    entry = lambda name, a, b: F.struct(F.lit(name).alias("column_name"), a.alias("left_value"), b.alias("right_value"))
    values = [F.when(~F.col(f"l.`{c}`").eqNullSafe(F.col(f"r.`{c}`")), entry(c, _text(left, c, "l"), _text(right, c, "r")))
              for c in left.columns if c not in keys]
    found = F.when(own.isNull() | other.isNull(), F.array(entry(names, own, other))).otherwise(F.array_compact(F.array(*values)))
    return l.join(r, same_key, "full_outer").select(F.coalesce(own, other).alias("key_value"), F.inline(found))


def unmatched_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], ranges: int = KEY_RANGES) -> DataFrame:
    """Rows that one side holds more often than the other, with ``left_copies`` and ``right_copies``.

    Both sides have the same columns; null equals null. Rows are dealt to ``ranges``
    by the hash of their keys, and each range gets a digest that no order of rows
    changes: row hashes added up on the left and taken off on the right. Only
    ranges that don't come to zero are shuffled and compared, so equal tables cost
    one scan and at most ``ranges`` digests from each task. A range with
    differences goes unnoticed with a chance of about 1 in 2**64.
    """
    columns = left.columns
    both = (left.withColumn("__side", F.lit(1)).unionByName(right.withColumn("__side", F.lit(-1)))
            .withColumn("__range", F.pmod(F.xxhash64(*keys), F.lit(ranges))))
    # The hash skips nulls, so a value that moves to a neighbouring column needs the null flags to show.
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    unequal = (both.groupBy("__range").agg(F.sum(F.col("__side") * row_hash).alias("digest"), F.sum("__side").alias("surplus"))
               .where((F.col("digest") != 0) | (F.col("surplus") != 0)))
    return (both.join(unequal, "__range", "left_semi").groupBy(*columns)
            .agg(F.count_if(F.col("__side") == 1).alias("left_copies"), F.count_if(F.col("__side") == -1).alias("right_copies"))
            .where(F.col("left_copies") != F.col("right_copies")))
