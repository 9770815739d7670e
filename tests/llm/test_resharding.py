"""Resharding moves the fewest bytes, also with more or fewer files than shards."""

from __future__ import annotations

import itertools
import random
import time
from collections import defaultdict

import pytest

from loanmart.llm import resharding


def capacities(total, shards):
    return [total * (j + 1) // shards - total * j // shards for j in range(shards)]


def test_no_other_homes_keep_more_bytes():
    draw = random.Random(1)
    for _ in range(300):
        sizes = [draw.choice([0, 1, 10, draw.randint(1, 100)]) for _ in range(draw.randint(1, 6))]
        room = [draw.randint(0, 60) for _ in range(draw.randint(1, 5))]
        room[0] += max(0, sum(sizes) - sum(room))
        room = room if sum(room) == sum(sizes) else capacities(sum(sizes), len(room))
        home, stay, enter = resharding.min_cost_flow(sizes, room)
        places = [*range(len(room)), *[None] * len(sizes)]
        best = max(sum(min(s, room[j]) for s, j in zip(sizes, order) if j is not None)
                   for order in set(itertools.permutations(places, len(sizes))))
        assert sum(stay) == best and sum(stay) + sum(enter) == sum(sizes)
        assert len({j for j in home if j is not None}) == sum(j is not None for j in home)
    assert sum(resharding.min_cost_flow([10, 10, 100], [60, 60])[1]) == 70


def test_many_files_are_planned_in_seconds():
    sizes = [random.Random(k).randint(1, 10**9) for k in range(100_000)]
    start = time.perf_counter()
    resharding.min_cost_flow(sizes, capacities(sum(sizes), 50_000))
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("files, shards", [(9, 4), (2, 7)])
def test_rows_move_whole(spark, tmp_path, files, shards):
    draw = random.Random(files)
    rows = [(k, "x" * draw.randint(0, 60), draw.randint(0, 3) * (k % files)) for k in range(600)]
    for part in range(files):
        own = [r[:2] for r in rows if r[2] % files == part] or [(1000 + part, None)]
        spark.createDataFrame(own, "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    placed = resharding.reshard(docs, shards).withColumn("size", resharding.row_size("text")).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r.doc_id for r in docs.collect())
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in placed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / shards
    assert len(sizes) == shards and all(abs(n - mean) <= 80 for n in sizes.values())
