"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows lie in buckets of similar length. In each bucket, every coordinate of the
normalised rows has a sorted list. To reach a score, a row must point in nearly
the anchor's direction, which leaves it a range on each coordinate; the lists
give the rows inside the ranges of the anchor's largest coordinates, and only
rows in all of these ranges are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.tables import stored
from loanmart.llm.vectors import BLOCK_BYTES, best_rows, chunks, first_places, matrix, usable

#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 3
#: Widens each range against rounding.
SLACK = 1e-4
#: Above this share of a bucket, scoring all its rows is quicker than picking some.
PICKED_SHARE = 0.25
#: Queries that a task holds while it goes through its buckets, in bytes of their vectors.
HELD_BYTES = 1 << 25

BUCKET = "bucket int, dtype string, ids binary, labels binary, vectors binary, lists binary"


def number_type(longest: float) -> str:
    """The smallest number type that holds every score exactly.

    No partial sum of a score exceeds the product of both lengths.
    """
    return "f4" if longest**2 < 2**24 else "f8" if longest**2 < 2**53 else "i8"


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Normalised columns; a zero vector stays zero."""
    length = np.sqrt((vectors.astype(float)**2).sum(axis=0))
    return (vectors / np.where(length > 0, length, 1)).astype("f4")


def buckets(rows: DataFrame, count: int, width: int, longest: float) -> tuple[DataFrame, int]:
    """Rows ``id, label, vector`` in buckets of similar length, longest first, with their sorted lists."""
    kind = number_type(longest)
    most = min(1 << 16, max(256, BLOCK_BYTES // (4 * max(1, width))))
    wanted = max(1, -(-count // most))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for first in range(0, len(table) if table else 0, 1 << 16):
            part = table.slice(first, 1 << 16).combine_chunks()
            vectors = np.ascontiguousarray(matrix(part["vector"].combine_chunks(), width).T).astype(kind)
            lists = np.argsort(_directions(vectors), axis=1, kind="stable").astype("u2")
            yield pa.RecordBatch.from_pylist([{
                "bucket": part["bucket"][0].as_py(), "dtype": kind, "ids": part["id"].to_numpy().tobytes(),
                "labels": part["label"].to_numpy().tobytes(), "vectors": vectors.tobytes(), "lists": lists.tobytes()}],
                schema=pa.schema([("bucket", pa.int32()), ("dtype", pa.string()), ("ids", pa.binary()),
                                  ("labels", pa.binary()), ("vectors", pa.binary()), ("lists", pa.binary())]))

    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    dealt = rows.repartitionByRange(wanted, length.desc(), "id").withColumn("bucket", F.spark_partition_id())
    packed = stored(dealt.mapInArrow(build, BUCKET), "length-buckets")
    return packed, 1 + (packed.agg(F.max("bucket")).first()[0] or 0)


def _within_ranges(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray,
                   lists: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which anchors must see the whole bucket, and the rows that each other anchor must see.

    ``least`` is the smallest cosine that can reach an anchor's threshold here.
    """
    focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
    turn = np.arccos(np.clip(least, -1, 1))[:, None]
    angle = np.arccos(np.clip(np.take_along_axis(anchors, focus, 1), -1, 1))
    low, high = np.cos(np.minimum(angle + turn, np.pi)) - SLACK, np.cos(np.maximum(angle - turn, 0)) + SLACK
    first, end = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
    for f in np.unique(focus):
        values, mine = rows[f][lists[f]], focus == f
        first[mine], end[mine] = np.searchsorted(values, low[mine]), np.searchsorted(values, high[mine], "right")
    sizes = np.where(least[:, None] > 1 + SLACK, 0, end - first)
    whole = sizes.min(axis=1) > PICKED_SHARE * rows.shape[1]
    picked = []
    for a in np.flatnonzero(~whole):
        best = sizes[a].argmin()
        some = lists[focus[a, best], first[a, best]:first[a, best] + sizes[a, best]]
        for f, lo, hi in zip(focus[a], low[a], high[a]):
            some = some[(rows[f][some] >= lo) & (rows[f][some] <= hi)]
        picked.append(some)
    return whole, picked


def _search(same_label: bool, most: int):
    """Per query, the best rows of a bucket whose scores lie within the query's limits."""

    def in_bucket(queries: pa.StructArray, bucket: dict) -> tuple[np.ndarray, ...]:
        kind, ids, labels = bucket["dtype"], np.frombuffer(bucket["ids"], "i8"), np.frombuffer(bucket["labels"], "i8")
        rows = np.frombuffer(bucket["vectors"], kind).reshape(-1, len(ids))
        query, low, high = (queries.field(name).to_numpy() for name in ("query", "low", "high"))
        anchor, at, of = np.unique(query, return_index=True, return_inverse=True)
        vectors = matrix(queries.field("vector"), len(rows)).astype(kind)[at]
        label = queries.field("label").to_numpy()[at]
        lowest, highest = np.full(len(anchor), np.inf), np.full(len(anchor), -np.inf)
        np.minimum.at(lowest, of, low)
        np.maximum.at(highest, of, high)
        directions = _directions(rows)
        reach = np.sqrt((vectors.astype(float)**2).sum(axis=1)) * np.sqrt((rows.astype(float)**2).sum(axis=0).max())
        least = np.where(lowest > 0, lowest / np.where(reach > 0, reach, 1e-300), -1)
        lists = np.frombuffer(bucket["lists"], "u2").reshape(rows.shape)
        whole, picked = _within_ranges(_directions(vectors.T).T, least, directions, lists)
        pairs = [(np.full(len(some), a), some, vectors[a] @ rows[:, some]) for a, some in zip(np.flatnonzero(~whole), picked)]
        for part in np.array_split(np.flatnonzero(whole), -(-np.count_nonzero(whole) // 256) or 1):
            scores = vectors[part] @ rows
            a, row = np.nonzero((scores >= lowest[part, None]) & (scores <= highest[part, None]))
            pairs.append((part[a], row, scores[a, row]))
        a, row, score = (np.concatenate(x) for x in zip(*pairs))
        fits = (labels[row] == label[a]) == same_label
        fits &= ids[row] != anchor[a]
        a, row, score = a[fits], row[fits], score[fits]
        # Each anchor's pairs count for all of its queries.
        order = np.argsort(of, kind="stable")
        n = np.bincount(of, minlength=len(anchor))
        start = np.cumsum(n) - n
        pair = np.repeat(np.arange(len(a)), n[a])
        q = order[np.arange(len(pair)) - np.repeat(np.cumsum(n[a]) - n[a], n[a]) + start[a][pair]]
        fits = (score[pair] >= low[q]) & (score[pair] <= high[q])
        pair, q = pair[fits], q[fits]
        best = first_places(q, score[pair], ids[row[pair]], most)
        return query[q[best]], queries.field("positive").to_numpy()[q[best]], ids[row[pair[best]]], score[pair[best]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                bucket = {name: batch.column(name)[k].as_py() for name in ("dtype", "ids", "labels", "vectors", "lists")}
                query, positive, ids, score = in_bucket(batch.column("queries")[k].values, bucket)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(positive), pa.array(ids),
                                                  pa.array(score.astype("i8"))], ["query", "positive", "id", "score"])

    return run


def _best(queries: DataFrame, packed: DataFrame, last: int, width: int, same_label: bool, most: int) -> DataFrame:
    """For each ``query, positive``: its best ``most`` rows with a score from ``low`` to ``high``."""
    queries = stored(queries, "queries")
    count = queries.count()
    files = 1 + 8 * width * count // HELD_BYTES

    def found(asked: DataFrame, end: int) -> DataFrame:
        # Every query meets every bucket, so tasks read both from their files: a join by bucket
        # would first copy the queries once per bucket, and send the copies through the driver.
        asked = stored(chunks(asked, count).select("queries").coalesce(files), "query-chunks")
        return packed.where(F.col("bucket") < end).hint("shuffle_replicate_nl").crossJoin(asked).select(
            "queries", "dtype", "ids", "labels", "vectors", "lists").mapInArrow(
            _search(same_label, most), "query long, positive long, id long, score long")

    if last > 1:
        # The best rows of the first buckets say what rows of the others must reach. With as many
        # buckets as the root of their number, both searches return about equally few rows.
        first = best_rows(found(queries, round(last**0.5)), ["query", "positive"], most)
        reached = first.groupBy("query", "positive").agg(
            F.count("*").alias("n"), F.min("score").alias("reached")).where(F.col("n") >= most).drop("n")
        queries = queries.join(reached, ["query", "positive"], "left").withColumn(
            "low", F.greatest("low", F.col("reached").cast("double"))).drop("reached")
    return best_rows(found(queries, last), ["query", "positive"], most)


def mine(table: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor's positives.

    Components are multiplied by ``scale`` and rounded down, so that scores (inner
    products) are exact whole numbers. An anchor's positives are its best other
    rows of the same label. Its negatives for a positive are the best rows of
    other labels that score between ``low`` and ``high`` percent of the positive.
    Ties go to the smaller key. Rows without key, label or a whole, finite vector
    take no part; shorter vectors end in zeros; rows that repeat a key count one
    by one, but it is an anchor once. Labels are whole numbers.
    """
    whole = usable(table.where(F.col(label).isNotNull() & F.col(vector).isNotNull()).withColumn(
        "_anchor", is_anchor), key, vector, F.col(label).cast("long").alias("label"), "_anchor")
    rows = whole.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    count, width, longest = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    width = width or 0
    packed, last = buckets(rows.drop("_anchor"), count, width, (longest or 0)**0.5)
    anchors = rows.where("_anchor").dropDuplicates(["id"]).select(F.col("id").alias("query"), "label", "vector")
    endless = F.lit(float("inf"))
    pairs = stored(_best(anchors.select("*", F.lit(0).cast("long").alias("positive"), (-endless).alias("low"), endless.alias("high")),
                         packed, last, width, True, positives).select("query", F.col("id").alias("positive"),
                                                               F.col("score").alias("positive_score")), "positives")
    limits = anchors.join(pairs, "query").select(
        "query", "label", "vector", "positive", F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * high / 100).cast("double").alias("high")).where("low <= high")
    return _best(limits, packed, last, width, False, negatives).join(pairs, ["query", "positive"]).select(
        F.col("query").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
