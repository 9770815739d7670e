"""Hard negatives and nearest neighbours on small built vectors, against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanmart.llm import hard_negatives, nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, is_anchor, positives=5, negatives=10, scale=256):
    rows = [(k, [math.floor(scale * float(np.float32(x))) for x in v], label) for k, v, label in rows
            if k is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for key, vector, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-score(vector, v), k, other) for k, v, other in rows if k != key)
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, k) for s, k, other in scored if other != label and 30 * -best <= 100 * -s <= 90 * -best][:negatives]
            out |= {(key, positive, rank + 1, k, -best, -s) for rank, (s, k) in enumerate(near)}
    return out


def built_vectors(kind: str, seed: int = 1) -> list[tuple]:
    """Rows around a few directions; ``lengths`` spreads their lengths, ``odd`` adds unusable and repeated vectors."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 16))
    vectors = centres[draw.integers(0, 6, 900)] + draw.normal(size=(900, 16)) * 0.6
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if kind == "lengths":
        vectors *= draw.lognormal(0, 1, 900)[:, None]
    rows = [(k, v.tolist(), int(draw.integers(0, 4))) for k, v in enumerate(vectors)]
    if kind == "odd":
        rows = [(k, rows[7][1] if k % 3 == 0 else v, label) for k, v, label in rows]
        rows += [(1000, None, 1), (1010, rows[0][1], None), (1020, [None] * 16, 1), (1030, [math.nan] * 16, 1), (1040, [0.0] * 16, 2),
                 (1050, [math.inf] * 16, 2), (1060, [1.0] * 5, 3), (1070, [], 3), (None, rows[0][1], 1)]
    return rows


@pytest.mark.parametrize("kind", ["unit", "lengths", "odd"])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1 << 14)  # several buckets
    rows = built_vectors(kind)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).withColumn("query", F.lit("x")), F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows, lambda k: k % 10 == 0)
    assert len(expected) > 1000
    assert {tuple(r) for r in found.collect()} == expected


def test_queries_are_not_copied_for_each_bucket(spark, monkeypatch):
    """Copies would outgrow the table, and Spark, not knowing their number, would broadcast them."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1 << 14)
    found = hard_negatives.mine(spark.createDataFrame(built_vectors("unit"), SCHEMA), F.col("vec_id") % 10 == 0)
    plan = found._jdf.queryExecution().toString()
    assert "MapInArrow" in plan
    assert "explode(" not in plan


def test_ranges_leave_few_rows_to_score():
    """In bundled data most rows are ruled out by the sorted lists alone."""
    draw = np.random.default_rng(2)
    rows = np.repeat(np.eye(16), 60, axis=0) + draw.normal(size=(960, 16)) * 0.05
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None]).T.astype("f4")
    whole, picked = hard_negatives._within_ranges(rows.T[::60], np.full(16, 0.9), rows, np.argsort(rows, axis=1))
    assert not whole.any()
    assert all(60 == len(some) for some in picked)


def test_hard_negatives_of_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def plain_neighbours(rows, is_query, nearest=5):
    rows = [(k, np.array(v, float)) for k, v, _ in rows if k is not None and v is not None and len(v)
            and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v in rows)
    ids, vectors = np.array([k for k, _ in rows]), np.array([np.pad(v.astype("f4").astype(float), (0, width - len(v))) for _, v in rows])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    out = {}
    for k, v in zip(ids.tolist(), unit):
        if is_query(k):
            scores = unit @ v
            order = [i for i in np.lexsort((ids, -np.round(scores, 9))) if ids[i] != k][:nearest]
            out[k] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


@pytest.mark.parametrize("kind", ["unit", "lengths", "odd"])
def test_neighbours_found(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest, "BLOCK_BYTES", 1 << 14)
    monkeypatch.setattr(nearest, "LIST_ROWS", 64)
    monkeypatch.setattr(nearest, "SAMPLE_ROWS", 512)
    rows = built_vectors(kind)
    expected, found = plain_neighbours(rows, lambda k: k % 5 == 0), {}
    for r in nearest.neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found.keys() == expected.keys()
    scores = {k: dict(plain) for k, plain in expected.items()}
    hits = sum(other in scores[k] for k, near in found.items() for other, _ in near)
    assert hits >= 0.95 * sum(map(len, expected.values()))
    for k, near in found.items():
        assert all(math.isclose(score, scores[k][other], rel_tol=1e-12, abs_tol=1e-12) for other, score in near if other in scores[k])
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))


def test_tests_drop_far_candidates_before_the_last_columns():
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(2000, 64))
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None]).astype("f4")
    queries = rows[:50] + draw.normal(size=(50, 64)).astype("f4") * 0.02
    queries /= np.linalg.norm(queries, axis=1)[:, None]
    q, row, far = nearest.candidates_left(queries, np.ascontiguousarray(rows.T), np.full(50, 0.2))
    assert {(k, k) for k in range(50)} == set(zip(q.tolist(), row.tolist()))
    assert np.allclose(far, ((queries[q] - rows[row])**2).sum(axis=1), atol=1e-4)


def test_neighbours_in_empty_table(spark):
    assert nearest.neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
