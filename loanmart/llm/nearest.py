"""Approximate nearest neighbours by cosine, with an adaptive scan over dimensions.

Rows lie in lists around centroids; a query looks into the lists nearest to it.
There, rotated vectors are compared a block of columns at a time. After each
block a hypothesis test drops the candidates whose distance so far is too long
for one of the nearest; what remains is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.tables import stored
from loanmart.llm.vectors import BLOCK_BYTES, best_rows, chunks, first_places, matrix, usable

#: Rows that centroids, the number of lists to look into, and first distance bounds are taken from.
SAMPLE_ROWS = 16_384
#: Rows per list aimed at, and the most lists.
LIST_ROWS, MOST_LISTS = 1024, 1024
#: Share of the sample's nearest neighbours that the lists looked into must hold.
LISTED_RECALL = 0.98
#: Columns compared between two tests, and how sure a test must be (2.1: wrong about once in a thousand).
COLUMNS, CERTAINTY = 16, 2.1
#: Below this share of candidates left, they are compared one by one.
SPARSE = 0.1

BLOCK = "block long, list int, ids binary, vectors binary, turned binary"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between unit vectors."""
    return 2 - 2 * (a @ b.T)


@dataclass
class Index:
    """Where rows belong: a rotation, the centroids of the lists, and how many lists a query looks into."""

    turn: np.ndarray
    centres: np.ndarray
    looks: int
    sample: np.ndarray
    sample_ids: np.ndarray

    def lists(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each rotated unit vector."""
        return np.concatenate([_squares(part, self.centres).argmin(axis=1)
                               for part in np.array_split(vectors, len(vectors) // 8192 + 1)])


def fit(ids: np.ndarray, vectors: np.ndarray, lists: int, nearest: int, seed: int = 3) -> Index:
    """Centroids by k-means on a sample, and the lists that its own nearest neighbours lie in.

    All rows have neighbours at least as near as the sample's, so lists that hold
    LISTED_RECALL of the sample's hold at least about as many of theirs.
    """
    draw = np.random.default_rng(seed)
    turn = np.linalg.qr(draw.normal(size=(vectors.shape[1],) * 2))[0]
    sample = (_unit(vectors) @ turn).astype("f4")
    centres = sample[draw.permutation(len(sample))[:lists]]
    for _ in range(8 if len(centres) > 1 else 0):
        own = np.concatenate([_squares(part, centres).argmin(axis=1) for part in np.array_split(sample, 8)])
        order = np.argsort(own, kind="stable")
        at = np.searchsorted(own[order], np.arange(len(centres)))
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.add.reduceat(sample[order], np.minimum(at, len(sample) - 1))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        centres = (centres / np.maximum(np.linalg.norm(centres, axis=1), 1e-9)[:, None]).astype("f4")
    index = Index(turn, centres, len(centres), sample, ids)
    asked = sample[:512]
    near = _squares(asked, sample)
    near[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    near = np.argsort(near, axis=1)[:, :min(nearest, len(sample) - 1)]
    if near.size:
        rank = np.argsort(np.argsort(_squares(asked, centres), axis=1), axis=1)
        needed = np.sort(np.take_along_axis(rank, index.lists(sample)[near], 1).ravel())
        index.looks = 1 + int(needed[int(np.ceil(LISTED_RECALL * len(needed))) - 1])
    return index


def _blocks(rows: DataFrame, index, count: int, width: int) -> DataFrame:
    """All rows by list, in blocks of bounded size: original vectors, and rotated ones column by column."""
    most = max(256, BLOCK_BYTES // (4 * width))

    def place(vectors: pa.Array) -> pa.Array:
        return pa.array(index.value.lists((_unit(matrix(vectors, width)) @ index.value.turn).astype("f4")), pa.int32())

    place.__annotations__ = {"vectors": pa.Array, "return": pa.Array}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        lists, part, made = table["list"].to_numpy(), table["part"][0].as_py(), 0
        edges = np.flatnonzero(np.diff(lists)) + 1
        for first, end in zip([0, *edges], [*edges, len(lists)]):
            for at in range(first, end, most):
                rows = table.slice(at, min(most, end - at)).combine_chunks()
                vectors = matrix(rows["vector"].combine_chunks(), width)
                turned = (_unit(vectors) @ index.value.turn).astype("f4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part << 32 | made]), pa.array([int(lists[at])], pa.int32()),
                     *(pa.array([x.tobytes()]) for x in (rows["id"].to_numpy(), vectors, np.ascontiguousarray(turned.T)))],
                    ["block", "list", "ids", "vectors", "turned"])
                made += 1

    dealt = rows.withColumn("list", F.arrow_udf(place, "int")("vector")).repartitionByRange(
        max(1, -(-count // most)), "list", "id").sortWithinPartitions("list").withColumn("part", F.spark_partition_id())
    return stored(dealt.mapInArrow(build, BLOCK), "vector-lists")


def _looking(index, width: int, nearest: int):
    """For each query vector: the lists to look into, and a distance that its nearest rows don't exceed."""

    def look(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        known, lists, bounds = index.value, [], []
        turned = (_unit(matrix(vectors, width)) @ known.turn).astype("f4")
        for part, own in zip(np.array_split(turned, len(turned) // 1024 + 1), np.array_split(ids.to_numpy(), len(turned) // 1024 + 1)):
            lists.append(np.argsort(_squares(part, known.centres), axis=1, kind="stable")[:, :known.looks])
            near = np.where(own[:, None] == known.sample_ids, 4, _squares(part, known.sample))
            near = np.partition(near, min(nearest, near.shape[1]) - 1, axis=1)
            bounds.append(near[:, nearest - 1] if near.shape[1] >= nearest else np.full(len(part), 4.0))
        lists, bounds = np.concatenate(lists), np.concatenate(bounds)
        listed = pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype="i4") * lists.shape[1], lists.ravel().astype("i4"))
        return pa.StructArray.from_arrays([listed, pa.array(bounds.astype("f8"))], ["lists", "bound"])

    look.__annotations__ = {"ids": pa.Array, "vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(look, "lists array<int>, bound double")


def candidates_left(queries: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of query and row that no test drops, with their squared distance.

    ``queries`` are rotated unit vectors, ``rows`` the same column by column.
    The distance over the first d of D columns, scaled up by D/d, estimates the
    whole; a pair goes if that is longer than the bound by more than chance allows.
    """
    width = len(rows)
    part, pairs = np.zeros((len(queries), rows.shape[1]), "f4"), None
    for first in range(0, width, COLUMNS):
        seen = min(first + COLUMNS, width)
        a, b = queries[:, first:seen], rows[first:seen]
        if pairs is None:
            part += (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=0) - 2 * (a @ b)
        else:
            step = a[pairs[0]] - b[:, pairs[1]].T
            pairs[2] += (step * step).sum(axis=1)
        limit = bounds * (seen / width) * (1 + CERTAINTY / seen**0.5 if seen < width else 1)**2 + 1e-5
        if pairs is not None:
            stay = pairs[2] <= limit[pairs[0]]
            pairs = [x[stay] for x in pairs]
        else:
            stay = part <= limit[:, None]
            if seen == width or np.count_nonzero(stay) < SPARSE * stay.size:
                q, row = np.nonzero(stay)
                pairs = [q, row, part[q, row]]
            else:
                part[~stay] = np.inf
    return tuple(pairs)


def _scan(width: int, nearest: int, turn):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                asked = batch.column("queries")[k].values
                ids = np.frombuffer(batch.column("ids")[k].as_buffer(), "i8")
                vectors = np.frombuffer(batch.column("vectors")[k].as_buffer()).reshape(-1, width)
                rows = np.frombuffer(batch.column("turned")[k].as_buffer(), "f4").reshape(width, -1)
                query, own = asked.field("query").to_numpy(), matrix(asked.field("vector"), width)
                turned = (_unit(own) @ turn.value.turn).astype("f4")
                found = []
                for part in np.array_split(np.arange(len(query)), len(query) // 256 + 1):
                    q, row, far = candidates_left(turned[part], rows, asked.field("bound").to_numpy()[part])
                    other = ids[row] != query[part[q]]
                    q, row, far = part[q[other]], row[other], far[other]
                    # Rounding aside, only the nearest by distance can be the best by score.
                    kept = first_places(q, -far, ids[row], nearest)
                    worst = np.full(len(query), np.inf)
                    full = np.bincount(q, minlength=len(query)) >= nearest
                    last = np.zeros(len(query))
                    np.maximum.at(last, q[kept], far[kept])
                    worst[full] = last[full] + 1e-5
                    near = far <= worst[q]
                    q, row = q[near], row[near]
                    norm = np.sqrt((vectors[row]**2).sum(axis=1)) * np.sqrt((own[q]**2).sum(axis=1))
                    score = (vectors[row] * own[q]).sum(axis=1) / norm
                    best = first_places(q, score, ids[row], nearest)
                    found.append((query[q[best]], ids[row[best]], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query", "id", "score"])

    return run


def neighbours(table: DataFrame, is_query: Column, nearest: int = 5, key: str = "vec_id",
               vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` other rows found for each query, by cosine.

    The search is approximate; the scores are exact. Ties go to the smaller key.
    Rows without key, or without a whole, finite vector other than zero, take no
    part; shorter vectors end in zeros. Every row is in the index; only its
    centroids come from a sample of SAMPLE_ROWS. A repeated key is a query once.
    """
    rows = usable(table.withColumn("_query", F.coalesce(is_query, F.lit(False))), key, vector, "_query") \
        .where(F.exists("vector", lambda x: x != 0))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.selectExpr("id as query_id", "0 as rank", "id as vec_id", "0.0D as score")
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    fitted = fit(sample["id"].to_numpy(), matrix(sample["vector"].combine_chunks(), width),
                 min(MOST_LISTS, -(-count // LIST_ROWS)), nearest)
    index = table.sparkSession.sparkContext.broadcast(fitted)
    blocks = _blocks(rows.drop("_query"), index, count, width)
    queries = stored(
        rows.where("_query").dropDuplicates(["id"]).withColumn("look", _looking(index, width, nearest)("id", "vector"))
        .select(F.col("id").alias("query"), "vector", "look.bound", "look.lists"), "queries")
    asked = queries.withColumn("list", F.explode("lists")).drop("lists").join(
        blocks.select("list", "block"), "list").drop("list")
    found = chunks(asked, queries.count(), "block").join(blocks, "block").select(
        "queries", "ids", "vectors", "turned").mapInArrow(
        _scan(width, nearest, index), "query long, id long, score double")
    return best_rows(found, ["query"], nearest).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
