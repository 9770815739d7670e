"""Documents drawn so that their words resemble those of a target collection.

Runs of words fall into buckets by CRC-32. A bucket's gain says how much more
common it is in the target than in the documents; a document's weight is the mean
gain of its runs, and random noise that depends on the key alone turns the
weights into a draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanmart.llm.tables import stored
from loanmart.llm.words import text_bytes, text_slices

#: Each byte as it counts: A-Z as a-z; 0 for what stands between words.
WORD_BYTE = np.arange(256, dtype=np.uint8)
WORD_BYTE[ord("A"):ord("Z") + 1] += 32
WORD_BYTE[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0

_REVERSED_POLYNOMIAL = 0xEDB88320
CRC_OF_BYTE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_OF_BYTE = (CRC_OF_BYTE >> 1) ^ np.where(CRC_OF_BYTE & 1, np.uint32(_REVERSED_POLYNOMIAL), np.uint32(0))


def crc32(pieces: pa.BinaryArray) -> np.ndarray:
    """The CRC-32 of every piece of bytes.

    Pieces of equal length form a matrix, one row each, whose CRCs are all
    carried on by one column at a time.
    """
    at = np.frombuffer(pieces.buffers()[1], "i4")[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
    lengths, out = np.diff(at), np.zeros(len(pieces), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, mine in zip(sizes.tolist(), np.split(order, first[1:])):
        crc = np.full(len(mine), 0xFFFFFFFF, np.uint32)
        for column in range(size):
            crc = CRC_OF_BYTE[(crc ^ data[at[mine] + column]) & 0xFF] ^ (crc >> 8)
        out[mine] = ~crc
    return out


def _runs(texts: pa.Array, longest: int) -> tuple[pa.BinaryArray, np.ndarray]:
    """All runs of 1 to ``longest`` words, joined by one blank, text by text, and how many each text has."""
    data, offsets = text_bytes(texts)
    data = WORD_BYTE[data]
    inside = data > 0
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[offsets[:-1][offsets[:-1] < offsets[1:]]] = inside[offsets[:-1][offsets[:-1] < offsets[1:]]]
    start = np.flatnonzero(begin)
    words = np.diff(np.searchsorted(start, offsets))
    # Words with one blank after each; a run is then a stretch of these bytes.
    close = np.searchsorted(np.flatnonzero(inside), np.append(start, len(data)))
    size = np.diff(close)
    at = np.cumsum(size + 1) - size - 1
    joined = np.full(int((size + 1).sum()), 0x20, np.uint8)
    joined[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = data[inside]
    left = np.repeat(np.cumsum(words), words) - np.arange(len(start))  # words to the end of the text
    text = np.repeat(np.arange(len(words)), words)
    first = np.concatenate([np.flatnonzero(left > k) for k in range(longest)])
    last = first + np.repeat(np.arange(longest), [np.count_nonzero(left > k) for k in range(longest)])
    if longest > 1:
        order = np.lexsort((first, text[first]))
        first, last = first[order], last[order]
    length = at[last] + size[last] - at[first]
    ends = np.cumsum(length)
    if longest > 1:
        joined = joined[np.arange(int(length.sum())) + np.repeat(at[first] - ends + length, length)]
    else:
        joined = data[inside]
    found = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(np.append(0, ends).astype("i4")), pa.py_buffer(joined)])
    return found, np.bincount(text[first], minlength=len(words))


def _hashed(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``key`` and the bucket of each run of its text, as packed numbers."""
    number = "u2" if buckets <= 1 << 16 else "u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                runs, counts = _runs(batch.column("text"), longest)
                distinct = runs.dictionary_encode()
                bucket = (crc32(distinct.dictionary) % buckets).astype(number)[distinct.indices.to_numpy()]
                ends = np.append(0, np.cumsum(counts)).astype("i4") * bucket.itemsize
                yield pa.RecordBatch.from_arrays([
                    batch.column("key"), pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(bucket)]),
                ], ["key", "runs"])

    return stored(texts.mapInArrow(run, "key long, runs binary"), "hashed-runs")


def _numbers(column: pa.BinaryArray, number: str) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows, and where each row's begin and end."""
    at = np.frombuffer(column.buffers()[1], "i4")[column.offset:column.offset + len(column) + 1].astype(np.int64)
    size = np.dtype(number).itemsize
    return np.frombuffer(column.buffers()[2] or b"", number)[at[0] // size:at[-1] // size], (at - at[0]) // size


def _totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket has."""
    number = "u2" if buckets <= 1 << 16 else "u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column("runs"), number)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("runs").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a run of the target falls into each bucket, rounded down."""
    n, m, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (n + buckets) / ((s + 1) * (m + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _ranked(rows: DataFrame, drawn: int) -> DataFrame:
    """``key``, ``rank`` of the ``drawn`` rows with the highest scores.

    Rows are dealt by score ranges; a row's rank is its place in its range after
    the rows of all ranges before it, so no task sorts the whole table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.select("key", "score").repartitionByRange(parts, F.desc("score"), "key")
                   .withColumn("part", F.spark_partition_id()), "score-ranges")
    before, ahead = 0, []
    for part, n in dealt.groupBy("part").count().orderBy("part").collect():
        if before < drawn:
            ahead.append((part, before))
        before += n
    ahead = rows.sparkSession.createDataFrame(ahead, "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), "key"))
    return dealt.join(ahead, "part").select("key", (F.col("before") + place).alias("rank")).where(F.col("rank") <= drawn)


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text",
         longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``key, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    Words are runs of digits, letters a-z (A-Z count as a-z) and all characters
    beyond ASCII; features are all runs of 1 to ``longest`` neighbouring words.
    Of the documents with ``least_words`` words, ``percent`` percent are drawn,
    ties going to the smaller key. Null or empty texts have no features and
    weight 0. Keys are unique integers. Texts are read once.
    """
    source = _hashed(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), longest, buckets)
    wanted = _hashed(target.select(F.lit(0).cast("long").alias("key"), F.col(text).alias("text")), longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(_totals(source, buckets), _totals(wanted, buckets)))
    number = "u2" if buckets <= 1 << 16 else "u4"

    def weigh(runs: pa.Array) -> pa.Array:
        values, at = _numbers(runs, number)
        total = np.append(0, np.cumsum(gains.value[values]))[at]
        n = np.diff(at)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(np.diff(total) // np.maximum(n, 1))], ["n", "weight"])

    weigh.__annotations__ = {"runs": pa.Array, "return": pa.Array}
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / 4294967296
    scored = stored(
        source.withColumn("of", F.arrow_udf(weigh, "n long, weight long")("runs"))
        .select("key", F.col("of.n").alias("n_features"), "of.weight",
                (F.col("of.weight") + F.floor(-1000 * F.log(-F.log(noise)))).alias("score")), "scored")
    # A text of n words has n + (n-1) + ... runs, up to the longest.
    least_runs = sum(max(0, least_words - k) for k in range(longest))
    able = scored.where(F.col("n_features") >= least_runs)
    return scored.join(_ranked(able, able.count() * percent // 100), "key", "left").select(
        F.col("key").alias(key), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
