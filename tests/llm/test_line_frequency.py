"""Documents made of their host's repeated lines."""

from __future__ import annotations

from loanmart.llm import line_frequency


def test_template_is_removed_however_large_its_host(spark):
    words = lambda name: " ".join(f"{name}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60))
    own = lambda k: words("".join(chr(97 + int(c)) for c in str(k)) + "x")
    rows = [(k, words("template") if k < 30 else own(k), "large") for k in range(2000)]
    rows += [(2000 + k, words("template") if k < 30 else own(k), "small") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dropped = {r.doc_id for r in line_frequency.quality(docs).where("not kept").collect()}
    assert dropped == {*range(30), *range(2000, 2030)}
