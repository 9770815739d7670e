"""From raw documents to training tokens, in stages that each store their result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm import bpe, decontamination, language_id, line_dedup, similarity_join
from loanmart.llm.queries import VOCABULARY
from loanmart.llm.tables import free_name, stored, stored_before

#: A text whose best language is less likely than this is no usable text in any.
LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language the model recognises.

    If no document states a language to learn from, keep those that have a letter.
    """
    model = language_id.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = free_name(docs, "found")
    return docs.withColumn(found, language_id.language_of(model)).where(
        (F.col(f"{found}.language") != language_id.UNKNOWN) & (F.col(f"{found}.score") >= LEAST_LANGUAGE_SCORE)).drop(found)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents share out of all but one; documents left empty go."""
    kept = line_dedup.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id."""
    groups = similarity_join.similar_groups(docs, width=5, threshold=0.8)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a test item."""
    leaked = decontamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaked.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.encode(docs, ranks).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("tokenize", tokenized),
]


def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a corpus folder.

    With ``root``, stages are stored below it, and a run that was stopped goes on
    after its last complete stage. Use one root per corpus.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        before = stored_before(spark, name, root) if root else None
        docs = stored(stage(spark, docs, folder), name, root) if before is None else before
    return docs
