"""Text cleaning and typed parsing of delivered values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanmart.functions import (
    blank_to_null,
    is_unparsable,
    parse_date,
    parse_money,
    parse_rate,
    parse_whole,
    utc_wall_time,
)


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw, expected", [
    (" ACC-1\t\n", "ACC-1"),
    ("\r\nx y ", "x y"),
    ("   ", None),
    ("", None),
    (None, None),
    ("cust-1", "cust-1"),
])
def test_blank_to_null(spark, raw, expected):
    assert one(spark, raw, blank_to_null) == expected


@pytest.mark.parametrize("raw, expected, bad", [
    ("100", Decimal("100.00"), False),
    (" 100.5 ", Decimal("100.50"), False),
    ("-0", Decimal("0.00"), False),
    ("-12.34", Decimal("-12.34"), False),
    ("1,000.00", None, True),
    ("100 USD", None, True),
    ("n/a", None, True),
    ("100.", None, True),
    ("1.234", None, True),
    ("12345678901234567", None, True),
    ("  ", None, False),
    (None, None, False),
])
def test_money(spark, raw, expected, bad):
    assert one(spark, raw, parse_money) == expected
    assert one(spark, raw, lambda c: is_unparsable(c, "money")) is bad


@pytest.mark.parametrize("raw, expected, bad", [
    ("0.0499", Decimal("0.0499"), False),
    ("0.25", Decimal("0.2500"), False),
    ("11%", None, True),
    ("0.12345", None, True),
    ("11", None, True),
])
def test_rate(spark, raw, expected, bad):
    assert one(spark, raw, parse_rate) == expected
    assert one(spark, raw, lambda c: is_unparsable(c, "rate")) is bad


@pytest.mark.parametrize("raw, expected, bad", [
    ("36", 36, False),
    ("036", 36, False),
    ("24.0", None, True),
    ("-6", -6, False),
    ("99999999999", None, True),
])
def test_whole(spark, raw, expected, bad):
    assert one(spark, raw, parse_whole) == expected
    assert one(spark, raw, lambda c: is_unparsable(c, "whole")) is bad


@pytest.mark.parametrize("raw, expected, bad", [
    ("2024-02-29", dt.date(2024, 2, 29), False),
    ("2025-02-29", None, True),
    ("2024-02-30", None, True),
    ("18/05/2025", None, True),
    ("2024-1-1", None, True),
    (" 2025-01-31\n", dt.date(2025, 1, 31), False),
])
def test_date(spark, raw, expected, bad):
    assert one(spark, raw, parse_date) == expected
    assert one(spark, raw, lambda c: is_unparsable(c, "date")) is bad


def test_utc_wall_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc),)],
                               "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(utc_wall_time("ts").alias("u")).collect()[0]["u"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2025, 1, 2, 3, 4, 5, 6)
