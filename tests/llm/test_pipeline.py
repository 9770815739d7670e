"""All stages together: what goes, what stays, and going on after a stop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanmart.llm.tables import stored_before
from test_unusual_tables import CLASHING


def write_corpus(spark, folder, texts, items):
    rows = [(k, t, "en", "site", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *(F.lit("x").alias(name) for name in (*CLASHING, "dropped", "_dropped", "_found"))) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_and_restart(spark, tmp_path, monkeypatch):
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(2000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    shared, item = "All rights to this made-up line are shared by many pages.", text(30)
    texts = {k: text(80) + (f"\n{shared}" if k % 3 == 0 else "") for k in range(30)}
    texts |= {100: None, 101: "", 102: "12 345", 103: texts[4], 104: texts[5] + " more", 105: f"{text(40)} {item} {text(40)}"}
    folder = write_corpus(spark, tmp_path, texts, [item])
    tokens = corpus_pipeline.run(spark, folder, str(tmp_path / "stages")).collect()
    assert {r.doc_id for r in tokens} == set(range(30)) and all(r.n_tokens == len(r.ids) > 0 for r in tokens)
    last = stored_before(spark, "decontamination", str(tmp_path / "stages"))
    assert last.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
    assert last.where(F.col("text").contains(shared)).count() == 1

    def stopped(*_):
        raise RuntimeError("must not run again")

    # Everything but the last stage is already there.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stopped) for name, _ in corpus_pipeline.STAGES[:-1]]
                        + [("tokens_again", corpus_pipeline.STAGES[-1][1])])
    assert corpus_pipeline.run(spark, folder, str(tmp_path / "stages")).count() == 30
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, str(tmp_path / "other"))


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, ["one item"])).collect() == []
