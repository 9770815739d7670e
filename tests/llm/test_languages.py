"""Language identification with unusual labels."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from loanmart.llm import language_id


def test_rare_languages_among_many_are_learned(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(210):  # languages made up for the test, each with 40 words of its own
        words = ["".join(chr(97 + int(c)) for c in rng.integers(0, 26, rng.integers(3, 8))) for _ in range(40)]
        rows += [(f"l{k:03d}", " ".join(rng.choice(words, 60))) for _ in range(12 if k < 200 else 10)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, lang string, text string")
    found = docs.where("lang >= 'l200'").select("lang", language_id.language_of(language_id.train(docs)).language).collect()
    assert len(found) == 100 and sum(stated == named for stated, named in found) >= 90


def test_documents_without_any_stated_language_are_kept(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "12 + 3", None), (3, None, None), (4, "текст", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}
