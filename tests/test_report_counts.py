"""The report and the exposure per borrower on loans that reach several borrowers (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loanmart.plans import report
from loanmart.plans.mart import LoanMart

from compare import data_dir
from test_plans import plan_of

DAY = dt.date(2025, 1, 5)


def layers(spark):
    """L1 is held in two systems and under two borrowers' accounts; L2 reaches no account."""
    loans = spark.createDataFrame(
        [("L1", DAY, "REVOLVER", Decimal(10), DAY), ("L1", DAY, "REVOLVER", Decimal(20), DAY), ("L2", DAY, "REVOLVER", Decimal(5), DAY)],
        "loan_id string, origination_date date, loan_product string, exposure_amount decimal(15,2), batch_date date")
    bridge = spark.createDataFrame([("A1", "L1"), ("A2", "L1")], "account_id string, loan_id string")
    accounts = spark.createDataFrame([("A1", "C1"), ("A2", "C2")], "account_id string, customer_id string")
    customers = spark.createDataFrame(
        [("C1", "S", "I"), ("C2", "S", "I")], "customer_id string, customer_state_cd string, customer_industry string")
    return loans, bridge, accounts, customers


def test_distinct_counts_copy_no_rows(spark):
    found = report.monthly_loan_sales(*layers(spark), dt.datetime(2026, 1, 1))
    assert "Expand" not in plan_of(found)
    assert {(r.us_region, r.loan_count, r.total_exposure, r.avg_exposure, r.unique_customers) for r in found.collect()} == {
        ("S", 1, Decimal(60), 15.0, 2), (None, 1, Decimal(5), 5.0, 0)}
    assert dict(found.dtypes)["total_exposure"] == "decimal(25,2)"


def test_exposure_per_borrower(spark):
    found = report.exposure_per_customer(*layers(spark))
    assert {tuple(r) for r in found.collect()} == {
        ("C1", 1, 1, Decimal(30)), ("C2", 1, 1, Decimal(30)), (None, 1, 0, Decimal(5))}


def test_portfolio_shares_do_not_join_the_loans_again(spark):
    shares = report.customer_exposure_rollup(LoanMart(spark, data_dir("sf0.001")).customer_exposure())
    assert "Join" not in plan_of(shares)
    assert abs(sum(r.portfolio_share or 0 for r in shares.collect()) - 1) < 1e-9
