"""What the vector searches share: usable rows, matrices from Arrow columns, and the best rows per query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors are searched in blocks of about so many bytes at 4 bytes a component.
BLOCK_BYTES = 1 << 21
#: Queries that meet a block together.
CHUNK = 1024


def usable(table: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """``id``, ``vector`` and other columns of the rows with a key and a whole, finite vector."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return table.where(F.col(key).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), *others, F.col(vector).cast("array<double>").alias("vector"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of number lists as a matrix; shorter lists end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def first_places(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Which rows are among the first ``most`` of their group: highest score first, then smallest id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[place < most]


def best_rows(found: DataFrame, group: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of each group by score, then id, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def chunks(queries: DataFrame, count: int, *by: str) -> DataFrame:
    """Queries gathered into lists of about CHUNK rows, those of one ``query`` together, in column ``queries``."""
    part = F.pmod(F.xxhash64("query"), F.lit(max(1, -(-count // CHUNK))))
    rest = [name for name in queries.columns if name not in by]
    return queries.groupBy(*by, part.alias("chunk")).agg(F.collect_list(F.struct(*rest)).alias("queries"))
