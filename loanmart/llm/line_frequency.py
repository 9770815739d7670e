"""Quality rules over texts, and removal of lines that a host repeats.

Menus, notices and other page furniture recur in many documents of a host. A
document that consists mostly of such lines is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.tables import stored
from loanmart.llm.words import IS_SPACE, shingle_hashes, text_bytes, text_slices, word_hashes

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

#: A line is page furniture when more than so many documents of a host hold it, however many others the host has.
FURNITURE_DOCUMENTS = 20
#: A document is depleted when less than this share of its characters is left.
LEAST_LEFT = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _repeated_words(shingles: np.ndarray) -> int:
    """Words inside runs of three that occur twice or more."""
    _, inverse, count = np.unique(shingles, return_inverse=True, return_counts=True)
    if len(count) == len(shingles):
        return 0
    twice = np.concatenate([[False, False], count[inverse] > 1, [False, False]])
    return int((twice[:-2] | twice[1:-1] | twice[2:]).sum())


def text_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc, host and text become doc, host, COUNTS and the distinct normalised lines with their characters.

    Lines are compared without blanks at the ends, case and the value of digits.
    """
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    digits = regex.compile("[0-9]+")
    for whole in batches:
        for batch in text_slices(whole, "text", 1 << 21):
            data, offsets = text_bytes(batch.column("text"))
            words, counts = word_hashes(data, offsets)
            shingles, runs = shingle_hashes(words, counts, 3)
            repeated = [_repeated_words(x) for x in np.split(shingles, np.cumsum(runs)[:-1])]
            twice, hashes, sizes, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
                twice.append(len(lines) - len(set(lines)))
                own: dict[int, int] = {}
                for line in lines:
                    line = line.strip(BLANKS)
                    h = xxhash.xxh3_64_intdigest(digits.sub("0", line.lower())) - (1 << 63)
                    own[h] = own.get(h, 0) + len(line)
                hashes += own.keys()
                sizes += own.values()
                ends.append(len(hashes))
            lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(hashes, pa.int64()), pa.array(sizes, pa.int64())], ["hash", "size"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("host"), pa.array(counts, pa.int64()),
                 pa.array(_per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets)),
                 pa.array(_per_text(symbol[data], offsets)), pa.array(twice, pa.int64()),
                 pa.array(repeated, pa.int64()), lines], ["doc", "host", *COUNTS, "lines"])


def quality(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``key``, COUNTS, ``base_failed``, ``left_share`` and ``kept`` for every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    runs of three. ``left_share`` is what remains of the text's characters after
    its host's furniture lines are gone (null without any line); documents
    below LEAST_LEFT aren't kept. Null texts have no words; documents without a
    host count as one host. Keys must be unique.
    """
    kinds = ", ".join(f"{c} long" for c in COUNTS)
    found = stored(
        docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                    F.col(text).alias("text"))
        .mapInArrow(text_statistics, f"doc long, host string, {kinds}, lines array<struct<hash:long,size:long>>"),
        "text-statistics")
    lines = found.select("doc", "host", F.inline("lines"))
    furniture = (
        lines.groupBy("host", "hash").agg(F.count("*").alias("documents")).where(F.col("documents") > FURNITURE_DOCUMENTS)
        .select("host", "hash"))
    removed = lines.join(furniture, ["host", "hash"]).groupBy("doc").agg(F.sum("size").alias("removed"))
    characters = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["size"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = 1 - F.coalesce("removed", F.lit(0)) / F.nullif(characters, F.lit(0))
    return (
        found.join(removed, "doc", "left")
        .select(F.col("doc").alias(key), *COUNTS, failed.alias("base_failed"), left.alias("left_share"))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("left_share") >= LEAST_LEFT, F.lit(False))))
