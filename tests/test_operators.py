"""Keyed operators: newest per key, replace, insert-only, upsert, high-water marks, history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanmart.operators import (
    earliest_per_key,
    high_water_filter,
    insert_new_keys,
    latest_per_key,
    merge_upsert,
    reject_bad_keys,
    replace_by_key,
)

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_per_key_picks_newest_and_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [("k", 1, None, "a"), ("k", 1, "z", "b"), ("k", 0, "zz", "c"), ("j", None, None, "d")],
        "k string, o1 int, o2 string, v string")
    out = latest_per_key(df, ["k"], ["o1", "o2"], ["v"])
    assert rows(out, "k", "v") == [("j", "d"), ("k", "b")]


def test_latest_per_key_does_not_depend_on_partitioning(spark):
    # One hot key holding most rows, spread over many partitions.
    data = [("hot", i, f"v{i}") for i in range(2000)] + [(f"k{i}", i, "x") for i in range(50)]
    df = spark.createDataFrame(data, "k string, o int, v string")
    expected = rows(latest_per_key(df.coalesce(1), ["k"], ["o"], ["v"]), "k", "v")
    for n in (3, 17):
        got = rows(latest_per_key(df.repartition(n), ["k"], ["o"], ["v"]), "k", "v")
        assert got == expected
    assert ("hot", "v1999") in expected


def test_earliest_per_key_takes_first_date_then_newest(spark):
    df = spark.createDataFrame(
        [("k", D(2025, 1, 2), 9, "late"), ("k", D(2025, 1, 1), 1, "first-a"),
         ("k", D(2025, 1, 1), 2, "first-b")], "k string, d date, o int, v string")
    out = earliest_per_key(df, ["k"], "d", ["o"], ["v"])
    assert rows(out, "k", "v") == [("k", "first-b")]


def test_replace_by_key_replaces_adds_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "k string, v int")
    batch = spark.createDataFrame([("b", 2), ("d", 2)], "k string, v int")
    assert rows(replace_by_key(target, batch, ["k"]), "k", "v") == [("a", 1), ("b", 2), ("c", 1), ("d", 2)]


def test_insert_new_keys_never_changes_existing(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 2), ("b", 2)], "k string, v int")
    assert rows(insert_new_keys(target, batch, ["k"]), "k", "v") == [("a", 1), ("b", 2)]


def test_merge_upsert_updates_to_null_inserts_keys_and_rejects_bad_keys(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 1), ("c", "z", 1)],
                                   "k string, name string, n int")
    source = spark.createDataFrame(
        [("a", None, 2), ("d", "new", 2), (None, "keyless", 2), ("c", "dup1", 2), ("c", "dup2", 2)],
        "k string, name string, n int")
    out = merge_upsert(target, source, ["k"], ["name", "n"])
    assert rows(out, "k", "name", "n") == [("a", None, 2), ("b", "y", 1), ("c", "z", 1), ("d", "new", 2)]


def test_reject_bad_keys(spark):
    source = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, v int")
    assert rows(reject_bad_keys(source, ["k"]), "k", "v") == [("b", 4)]


def test_high_water_filter(spark):
    batch = spark.createDataFrame([(D(2025, 1, 1),), (D(2025, 1, 2),), (D(2025, 1, 3),)], "d date")
    loaded = spark.createDataFrame([(D(2025, 1, 2),)], "batch_date date")
    empty = spark.createDataFrame([], "batch_date date")
    assert rows(high_water_filter(batch, loaded, "d"), "d") == [(D(2025, 1, 3),)]
    assert len(rows(high_water_filter(batch, empty, "d"), "d")) == 3
    assert len(rows(high_water_filter(batch, None, "d"), "d")) == 3
    replay = batch.where(F.col("d") <= D(2025, 1, 2))
    assert rows(high_water_filter(replay, loaded, "d"), "d") == []
