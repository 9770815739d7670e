"""Drawing documents that resemble a target, against a plain version."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from plain import FOLD

from loanmart.llm import queries, target_sampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall((text or "").translate(FOLD))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain_draw(texts, targets, longest=1, percent=10):
    found = {k: features(t, longest) for k, t in texts.items()}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in targets for b in features(text, longest)[1])
    n, m = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n + 10000) / ((s[b] + 1) * (m + 10000))))
    out = {}
    for k, (_, f) in found.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in texts if found[k][0] >= 20), key=lambda k: (-out[k][2], k))
    for rank, k in enumerate(able[:percent * len(able) // 100]):
        out[k][3] = rank + 1
    return {k: tuple(v) for k, v in out.items()}


def test_crc_of_any_bytes():
    pieces = [random.Random(k).randbytes(k % 40) for k in range(500)] + [b"x" * 5000]
    assert target_sampling.crc32(pa.array(pieces, pa.binary())).tolist() == [zlib.crc32(p) for p in pieces]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_plain_version(spark, longest):
    draw = random.Random(longest)
    words = [*("".join(draw.choices("abcdefghij", k=draw.randint(1, 9))) for _ in range(300)), "ÄRGER", "слово", "x1", "İ", "A-b"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "_", "--"]) for _ in range(n))
    texts = {k: text(draw.choice([0, 1, 5, 19, 20, 21, 60, 200])) for k in range(300)}
    texts |= {1000: None, 1001: "", 1002: "...", 1003: "word " * 30000, 1004: texts[7], 1005: texts[7]}
    targets = [text(30) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, score string")
    found = target_sampling.draw(docs, spark.createDataFrame([(t,) for t in targets], "text string"), longest=longest).collect()
    assert len(found) == len(texts)
    assert {r[0]: tuple(r[1:]) for r in found} == plain_draw(texts, targets, longest)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    targets = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert {r[0]: tuple(r[1:]) for r in queries.benchmark_like_documents(spark, folder).collect()} == plain_draw(texts, targets)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.draw(nothing, nothing).collect() == []
