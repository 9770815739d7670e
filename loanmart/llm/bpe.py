"""Byte-level BPE encoding and decoding of whole texts.

Texts longer than a chunk are cut into overlapping chunks that tasks split into
pre-tokens independently. A chunk may start inside a pre-token, so its first
boundaries can be wrong, but from the first boundary that two neighbours share
onwards both agree: there the texts are stitched, and the pieces between
stitches are encoded independently. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanmart.llm.words import text_slices

#: Splits text into pre-tokens: contractions, then letters, digits or other signs
#: with one blank before them, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A boundary so close to a chunk's end may change with the text that follows.
LOOKAHEAD = 3

_encodings: dict[int, tiktoken.Encoding] = {}


def read_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary (a rank file of about a megabyte), sent to all executors."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return spark.sparkContext.broadcast({base64.b64decode(t): int(r) for t, r in pairs})


def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    """The encoder, built once per Python worker."""
    key = id(ranks.value)
    if key not in _encodings:
        _encodings[key] = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
    return _encodings[key]


def _encode_column(df: DataFrame, ranks: Broadcast, text: str) -> DataFrame:
    """Replace a text column by ``ids`` (array of int)."""
    kept = [f for f in df.schema.fields if f.name != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for whole in batches:
            for batch in text_slices(whole, text):
                ids = [encoding.encode_to_numpy(t or "", disallowed_special=()) for t in batch.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept),
                     pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))],
                    [*(f.name for f in kept), "ids"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return df.select(*(f"`{f.name}`" for f in kept), F.col(text)).mapInArrow(encode, f"{names}, ids array<int>")


def _pieces(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(key, piece, text) of long texts: cut into chunks, split in parallel, stitched."""
    chunks = (
        long.select("key", "text", F.explode(F.expr(f"sequence(0, length(text) - 1, {chunk})")).alias("start"))
        .select("key", "start", F.length("text").alias("total"),
                F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("text"))
        .repartition("key", "start"))

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            rows = batch.to_pydict()
            heads, tails = [], []
            for start, total, text in zip(rows["start"], rows["total"], rows["text"]):
                safe = len(text) - LOOKAHEAD if start + len(text) < total else len(text)
                heads.append([start + m.end() for m in split.finditer(text, 0, min(len(text), overlap + LOOKAHEAD))
                              if m.end() <= overlap - LOOKAHEAD])
                tails.append([start + m.end() for m in split.finditer(text) if chunk <= m.end() <= safe])
            yield pa.RecordBatch.from_pydict(rows | {"head": heads, "tail": tails}, schema=schema)

    schema = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("total", pa.int32()), ("text", pa.string()),
                        ("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))])
    split = chunks.mapInArrow(
        boundaries, "key long, start int, total int, text string, head array<int>, tail array<int>")
    in_order = Window.partitionBy("key").orderBy("start")
    met = (
        split.withColumn("to", F.array_min(F.array_intersect("tail", F.lead("head").over(in_order))))
        .withColumn("from", F.lag("to").over(in_order))
        .withColumn("piece", F.count("from").over(in_order)))
    # Without a shared boundary (one pre-token longer than the overlap) neighbours stay one piece.
    own = met.select("key", "piece", "start", F.expr(
        f"substring(text, coalesce(from, start) - start + 1,"
        f" coalesce(to, least(start + {chunk}, total)) - coalesce(from, start))").alias("text"))
    return own.groupBy("key", "piece").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "text"))), lambda x: x["text"]), "")
        .alias("text"))


def encode(docs: DataFrame, ranks: Broadcast, key: str = "doc_id", text: str = "text",
           chunk: int = 65536, overlap: int = 1024) -> DataFrame:
    """Token ids of every text, as one array per row: ``key``, ``ids``.

    The ids are those of encoding the whole text at once. Null and empty texts
    have no ids; other columns are ignored; keys must be unique integers.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    is_long = F.length("text") > chunk + overlap
    short = _encode_column(source.where(F.coalesce(~is_long, F.lit(True))), ranks, "text")
    parts = _encode_column(_pieces(source.where(is_long), chunk, overlap), ranks, "text")
    long = parts.groupBy("key").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"])).alias("ids"))
    return short.unionByName(long).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: Broadcast, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes of all tokens, concatenated."""
    return _with_bytes(encoded, ranks, ids, digest=False)


def fingerprints(encoded: DataFrame, ranks: Broadcast, ids: str = "ids") -> DataFrame:
    """Replace ``ids`` by ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is of the decimal ids joined by commas, the second of the
    decoded bytes.
    """
    return _with_bytes(encoded, ranks, ids, digest=True)


def _with_bytes(encoded: DataFrame, ranks: Broadcast, ids: str, digest: bool) -> DataFrame:
    kept = [f for f in encoded.schema.fields if not digest or f.name != ids]
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = dict(map(reversed, ranks.value.items()))
        decimal = [str(i) for i in range(max(token, default=0) + 1)]
        for batch in batches:
            raw, counts, id_digests = [], [], []
            for row in batch.column(ids):
                row = [] if not row.is_valid else row.values.to_numpy().tolist()
                data = b"".join(map(token.__getitem__, row))
                raw.append(hashlib.sha256(data).hexdigest() if digest else data)
                if digest:
                    counts.append(len(row))
                    id_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, row)).encode()).hexdigest())
            new = [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(raw, pa.string())] \
                if digest else [pa.array(raw, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *new],
                [*(f.name for f in kept), *(x.split()[0] for x in added.split(", "))])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return encoded.mapInArrow(run, f"{names}, {added}")
