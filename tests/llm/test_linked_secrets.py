"""Weak tokens are reported only beside their counterparts. All credentials here are made up."""

from __future__ import annotations

import time

import pytest

from loanmart.llm import secret_scan

TOKEN = "aB3dE6gH9jK2mN5pQ8sT"
WEAK = "IMG20240101HolidayPhotoBeach"

CASES = {
    f"client_id: shop-7 then {TOKEN}": [TOKEN],
    f"{TOKEN} belongs to login=anna": [TOKEN],
    f"https://example.org/page and file {WEAK}": [],
    f"host: db.example.org {WEAK}": [],
    f"login=anna {'x ' * 80} https://db.example.org {'y ' * 80} {TOKEN}": [TOKEN],
    f"login=anna {'x ' * 300} {TOKEN}": [],
    f"login={TOKEN}": [],
    f"ünï login=anna {TOKEN} {TOKEN[::-1]} {'z ' * 300} {TOKEN}": [TOKEN, TOKEN[::-1]],
    TOKEN: [], "": [],
}


def test_tokens_need_an_identifier(spark):
    docs = spark.createDataFrame(list(enumerate(CASES)), "doc_id long, text string")
    found = dict(secret_scan.scan(docs).select("doc_id", "spans").collect())
    for k, (text, expected) in enumerate(CASES.items()):
        spans = [s.split(":") for s in found[k].split(",") if s.startswith("linked")]
        assert [text[int(a):int(b)] for _, a, b in spans] == expected, text


@pytest.mark.parametrize("kind", ["0123456789abcdef" * 2 + " ", f"login=anna {TOKEN} "])
def test_time_grows_with_the_matches(spark, kind):
    def seconds(n):
        start = time.perf_counter()
        secret_scan.scan(spark.createDataFrame([(1, kind * n)], "doc_id long, text string")).collect()
        return time.perf_counter() - start

    seconds(10)
    assert seconds(32_000) < 4 * seconds(8_000) + 8
