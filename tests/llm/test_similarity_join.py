"""The similarity join on small built texts, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from plain import similar_groups as plain_groups

from loanmart.llm.similarity_join import entries_of, light_boundary, similar_groups
from loanmart.llm.words import mixed


def edited_copies(draw: random.Random) -> dict[int, str | None]:
    """Copies of a few base texts with words replaced, cut off or added at many rates."""
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "ONE", 6: "one two", 7: "one  two\n"}
    for size in (4, 9, 12, 20, 60, 150):
        base = [word() for _ in range(size)]
        for _ in range(40):
            words, rate = list(base), draw.choice([0, 0.005, 0.01, 0.02, 0.04, 0.08])
            words = [word() if draw.random() < rate else w for w in words]
            if draw.random() < 0.3:
                words = words[:size - draw.randint(0, size // 6)]
            if draw.random() < 0.2:
                words = words[draw.randint(0, size // 8):] + [word() for _ in range(draw.randint(0, size // 12))]
            texts[len(texts) + 1] = " ".join(words)
    return texts


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    texts = edited_copies(random.Random(width))
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, `set` string")
    found = similar_groups(docs, width=width, threshold=percent / 100).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain_groups(texts, width, percent)
    assert len(found) == len(texts)


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_linked_sets_share_an_entry(threshold):
    draw = np.random.default_rng(4)
    for size in [*range(1, 45), 100, 333, 1000]:
        for _ in range(10):
            a = np.unique(mixed(draw.integers(0, 2**63, size, np.uint64)))
            most = int((1 - threshold) / (1 + threshold) * 2 * size + 1e-9)
            gone = draw.integers(0, most + 1)
            b = np.append(a[gone:], mixed(draw.integers(0, 2**63, max(0, most - gone), np.uint64)))
            common = len(a) - gone
            if len(b) and common >= threshold * (len(a) + len(b) - common) - 1e-9:
                assert np.intersect1d(entries_of(a, threshold), entries_of(np.unique(b), threshold)).size, (size, gone)
    assert light_boundary(threshold) > 5


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
