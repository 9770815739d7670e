"""Every corpus query on empty tables, and on tables with columns named like the operators' own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanmart.llm import queries

OF_DOCUMENTS = [
    queries.reshard_documents, queries.similar_documents, queries.document_languages, queries.personal_data_in_documents,
    queries.tokenized_documents, queries.document_quality, queries.deduplicated_lines, queries.secrets_in_documents]
CLASHING = ["doc", "key", "set", "entries", "entry", "line", "lines", "hash", "size", "shard", "slot", "spans", "base",
            "found", "kept", "start", "end", "position", "host", "n_lines", "n_dropped", "ids", "piece", "score", "count"]


def write(spark, folder, texts):
    rows = [(k, t, "en", "site", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *(F.lit("x").alias(name) for name in CLASHING)).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("query", OF_DOCUMENTS, ids=lambda q: q.__name__)
def test_empty_documents(spark, tmp_path, query):
    assert query(spark, write(spark, tmp_path, {})).collect() == []


@pytest.mark.parametrize("query", OF_DOCUMENTS, ids=lambda q: q.__name__)
def test_clashing_columns_nulls_and_repeated_texts(spark, tmp_path, query):
    texts = {1: None, 2: "", 3: " \n\t", 4: "one two three four", 5: "one two three four", 6: "One line\nand another one"}
    rows = query(spark, write(spark, tmp_path, texts)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)


def test_empty_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.page_texts(spark, str(tmp_path)).collect() == []
