"""The corpus operators applied to the tables of a corpus folder.

Each function takes the session and the folder, reads whole tables and returns
one row per document or page, or per finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm import (bpe, decontamination, html_extraction, language_id, line_dedup, line_frequency, nearest,
                          personal_data, resharding, secret_scan, similarity_join, target_sampling)

SHARDS = 40
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the documents as SHARDS shards of nearly equal bytes, moving as little as possible."""
    placed = resharding.reshard(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", resharding.row_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also an edited one, with its score."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent alike."""
    return similarity_join.similar_groups(_table(spark, folder, "documents"), width=3, threshold=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is never learned from."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language_id.train(docs.where("not held_out"))
    return docs.withColumn("found", language_id.language_of(model)).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)), "base_sha256",
        F.array_join(F.transform("spans", lambda x: F.concat_ws(
            ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    field = html_extraction.fit(html_extraction.example_pages())
    return _table(spark, folder, "pages").select("page_id", "url", html_extraction.main_text(field).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.fingerprints(bpe.encode(_table(spark, folder, "documents"), ranks), ranks)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept once its source's furniture lines are gone."""
    return line_frequency.quality(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the lines that five or more documents share."""
    docs = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with weak candidates where their counterparts stand nearby."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest.neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return target_sampling.draw(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
