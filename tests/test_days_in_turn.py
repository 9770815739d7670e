"""A mart that runs every day must always equal one that loads everything at once."""

from __future__ import annotations

import datetime as dt
import random

from loanmart.plans.mart import LoanMart

from rows import facility_row, term_row
from test_daily import CUSTOMERS, write_landing


def tables(mart):
    found = [sorted(map(str, df.collect())) for df in (
        mart.tbl_account(), mart.tbl_account("insert_only"), mart.structured_loans())]
    mart.release()
    return found


def test_account_falls_back_to_its_remaining_loan(spark, tmp_path):
    term = [term_row("L-A-000000000001", "ACC-1", "CUST-1", 2), term_row("L-A-000000000002", "ACC-1", "CUST-2", 1),
            term_row("L-A-000000000001", "ACC-2", "CUST-1", 3)]
    write_landing(spark, str(tmp_path / "landing"), term, [], CUSTOMERS)
    for day in (2, 3):
        mart = LoanMart(spark, str(tmp_path / "landing"), str(tmp_path / "zones"), through=dt.date(2025, 1, day))
        owners = dict(mart.tbl_account().select("account_id", "customer_id").collect())
    assert owners == {"ACC-1": "CUST-2", "ACC-2": "CUST-1"}


def test_each_day_equals_a_full_load(spark, tmp_path):
    # Made-up deliveries: loans of both feeds move between few accounts and customers.
    draw = random.Random(1)
    row = lambda make, day, line: make(
        f"L{draw.randint(1, 8)}", draw.choice(["ACC-1", "ACC-2", "ACC-3", "ACC-4", None]),
        draw.choice(["CUST-1", "CUST-2", "CUST-3", None]), day, line=line,
        origination=draw.choice(["2024-12-01", "2024-12-15", ""]))
    days = range(1, 5)
    term, facility = ([row(make, day, line) for day in days for line in range(2, 2 + draw.randint(2, 5))]
                      for make in (term_row, facility_row))
    landing = str(tmp_path / "landing")
    write_landing(spark, landing, term, facility, CUSTOMERS)
    for day in map(lambda d: dt.date(2025, 1, d), days):
        assert tables(LoanMart(spark, landing, str(tmp_path / "zones"), through=day)) == \
            tables(LoanMart(spark, landing, str(tmp_path / f"whole-{day}"), through=day)), day
