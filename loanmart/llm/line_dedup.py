"""Removal of lines that many documents repeat, with Spark's own functions only.

Lines travel as hashes; what comes back is one compressed bitmap per document
that loses lines, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanmart.llm.tables import free_name, stored

#: White space stripped from both ends of a line before comparing.
BLANKS = " \t\n\x0b\x0c\r"

#: Documents whose copies of a line are counted together before lines are ranged.
SLICE = 1 << 16


def lines_of(text: str) -> Column:
    """The lines of a text column; null and empty texts are one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks at the ends and the case of A-Z don't count."""
    line = F.btrim(line, F.lit(BLANKS))
    # lower() also folds other capitals, so it only serves lines that can't hold any.
    return F.when(line.rlike("[^\\x00-\\x7F\\xDF-\\xFF]"),
                  F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(line))


def dropped_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``key``, ``dropped``: which lines each document loses; others have no row.

    A line of ``min_length`` characters or more that ``min_documents`` documents
    hold stays only in the one with the largest key, there as often as it
    occurs. ``dropped`` is a compressed bitmap: it maps k to the bits of lines
    64k to 64k + 63, without the words that have no bit set. Keys must be unique
    integers.
    """
    keyed = F.transform(lines_of(text), lambda line: line_key(line))
    found = stored(
        docs.select(F.col(key).alias("doc"), F.posexplode(keyed).alias("line", "content"))
        .where(F.length("content") >= min_length)
        .select("doc", "line", F.xxhash64("content").alias("hash")), "lines")
    # A line that a third of all documents hold arrives as one row per slice of them.
    counted = (
        found.select("hash", "doc").distinct()
        .groupBy("hash", F.expr(f"doc div {SLICE}").alias("slice"))
        .agg(F.max("doc").alias("doc"), F.count("*").alias("documents")))
    latest_first = Window.partitionBy("hash").orderBy(F.desc("slice"))
    repeated = (
        counted.repartitionByRange("hash")
        .select("hash", F.col("doc").alias("keeper"), F.row_number().over(latest_first).alias("place"),
                F.sum("documents").over(Window.partitionBy("hash")).alias("documents"))
        .where((F.col("place") == 1) & (F.col("documents") >= min_documents))
        .select("hash", "keeper"))
    words = (
        found.join(repeated, "hash").where("doc != keeper")
        .groupBy("doc", F.expr("line div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, line % 64))").alias("bits")))
    return words.groupBy(F.col("doc").alias(key)).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` without the lines of :func:`dropped_lines`, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before. A text that loses nothing stays as it
    is, null included; one that loses all its lines becomes empty.
    """
    dropped = free_name(docs, "dropped")
    bits = dropped_lines(docs, key, text, min_length, min_documents).withColumnRenamed("dropped", dropped)
    kept = F.filter(lines_of(text), lambda line, i: F.coalesce(
        F.getbit(F.try_element_at(dropped, F.floor(i / 64)), i % 64), F.lit(0)) == 0)
    return (
        docs.join(bits, key, "left")
        .withColumn("n_lines", F.size(lines_of(text)).cast("long"))
        .withColumn("n_dropped", F.aggregate(
            F.coalesce(F.map_values(dropped), F.array().cast("array<bigint>")), F.lit(0).cast("long"),
            lambda n, word: n + F.bit_count(word)))
        .withColumn(text, F.when(F.col(dropped).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .select(*docs.columns, "n_lines", "n_dropped"))
