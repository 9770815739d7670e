"""A further lending system joins every layer by its column mapping alone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loanmart.plans.mart import LoanMart
from loanmart.schemas import LendingSystem

from rows import landed
from test_daily import CUSTOMERS, FACILITY, TERM, write_landing

LEASING = LendingSystem("leasing", {"loan_id": "no", "account_id": "acct", "customer_id": "who", "origination_date": "signed",
                                    "loan_product": "kind", "loan_amount": "price", "utilized_amount": "drawn"},
                        {"customer_id": "who", "customer_industry": "trade", "customer_state_cd": "st", "customer_country_cd": "land"})
LANDING = "source_file string, line_no int, delivery_date date, landed_at timestamp"


def lease(no, acct, who, price, day, line, drawn="10.00"):
    return (price, f" {no} ", acct, who, "2024-11-05", "LEASE", drawn, "leases.csv", line, dt.date(2025, 1, day), landed(day))


def feeds(spark, leases):
    loans = spark.createDataFrame(leases, f"price string, no string, acct string, who string, signed string, kind string, drawn string, {LANDING}")
    clients = spark.createDataFrame([("W-1", "Printing", "AA", "NR", "clients.csv", 2, dt.date(2025, 1, 2), landed(2))],
                                    f"who string, trade string, st string, land string, {LANDING}")
    return [(LEASING, loans, clients)]


# Made-up leases: the first is corrected and moves to another account a day later.
LEASES = [lease("Z1", "A-1", "W-1", "900.00", 2, 2), lease("Z2", "A-1", "W-2", "n/a", 2, 3), lease("", "A-9", "W-1", "5.00", 2, 4),
          lease("Z1", "A-2", "W-1", "800.00", 3, 5)]


def test_loans_and_clients_reach_every_table(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write_landing(spark, landing, TERM, FACILITY, CUSTOMERS)
    plain, mart = LoanMart(spark, landing), LoanMart(spark, landing, systems=feeds(spark, LEASES))
    assert {r.loan_id: r.loan_amount for r in mart.system_loans()["leasing_trans"].collect()} == {"Z1": Decimal("800.00"), "Z2": None}

    def added(table):
        before = {tuple(r) for r in table(plain).collect()}
        after = {tuple(r) for r in table(mart).collect()}
        assert before <= after
        return after - before

    assert {(r[0], r[3]) for r in added(LoanMart.tbl_loan)} == {("Z1", Decimal("800.00")), ("Z2", None)}
    assert {r[:2] for r in added(LoanMart.tbl_account_loan)} == {("A-2", "Z1"), ("A-1", "Z2")}
    assert {r[:2] for r in added(LoanMart.tbl_account)} == {("A-1", "W-2"), ("A-2", "W-1")}
    assert {(r[0], r[2], r[4], r[6]) for r in added(LoanMart.tbl_customer)} == {("W-1", "Printing", "Alia", "Northreach")}
    assert {r[:6] for r in added(LoanMart.monthly_loan_sales)} == {
        (dt.date(2024, 11, 1), "AA", "Printing", "LEASE", 1, Decimal("800.00")), (dt.date(2024, 11, 1), None, None, "LEASE", 1, None)}
    drawn = {r.loan_id: r.exposure_amount for r in mart.tbl_loan("utilized").collect()}
    assert drawn["Z1"] == drawn["Z2"] == Decimal("10.00")
    plain.release(), mart.release()


def test_added_to_a_mart_that_already_runs(spark, tmp_path):
    landing, zones = str(tmp_path / "landing"), str(tmp_path / "zones")
    write_landing(spark, landing, TERM, FACILITY, CUSTOMERS)
    first = LoanMart(spark, landing, zones)
    first.structured_loans(), first.tbl_account()
    first.release()
    for day in (2, 3):
        mart = LoanMart(spark, landing, zones, through=dt.date(2025, 1, day), systems=feeds(spark, LEASES))
        mart.structured_loans(), mart.tbl_account()
        mart.release()
    whole = LoanMart(spark, landing, systems=feeds(spark, LEASES))
    for table in (LoanMart.structured_loans, LoanMart.tbl_account):
        assert sorted(map(str, table(mart).collect())) == sorted(map(str, table(whole).collect()))
    whole.release()


def test_a_mapping_must_name_canonical_columns():
    with pytest.raises(ValueError, match="amount"):
        LendingSystem("leasing", {"loan_id": "no", "amount": "price"}, {"customer_id": "who"})
    with pytest.raises(ValueError, match="customer_id"):
        LendingSystem("leasing", {"loan_id": "no"}, {})
    with pytest.raises(ValueError, match="another"):
        LendingSystem("loan_sys_a", {"loan_id": "no"}, {"customer_id": "who"})
