"""The loan book over time, with rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from loanmart import jobs, schemas
from loanmart.plans import daily, portfolio, quality, violations
from loanmart.sources import TableStore

from rows import facility_row, term_row
from test_daily import CUSTOMERS, FACILITY, TERM, write_landing

D = dt.date
LOANS = "source_system string, loan_id string, loan_amount decimal(15,2), batch_date date, ingestion_ts timestamp"
HISTORY = "source_system string, loan_id string, account_id string, loan_amount decimal(15,2), valid_from date, valid_to date"


def plain(rows):
    """Rows as tuples, with amounts as numbers."""
    return [tuple(float(v) if type(v).__name__ == "Decimal" else v for v in r) for r in rows]


def test_spellings_of_one_loan(spark):
    at = dt.datetime(2025, 1, 1)
    loans = spark.createDataFrame([
        ("loan_sys_a", "LA-12", 5, D(2025, 1, 2), at), ("loan_sys_a", "l-a-12", None, D(2025, 1, 3), at),
        ("loan_sys_a", "L-A-12", 7, D(2025, 1, 1), at), ("loan_sys_b", "LA12", 9, D(2025, 1, 9), at),
        ("loan_sys_a", "--", 1, D(2025, 1, 9), at), ("loan_sys_a", None, 1, D(2025, 1, 9), at)],
        LOANS.replace("decimal(15,2)", "int")).withColumn("loan_amount", portfolio.F.col("loan_amount").cast("decimal(15,2)"))
    found = portfolio.loan_spellings(loans)
    assert sorted(plain(found.collect())) == [
        ("loan_sys_a", "LA12", ["L-A-12", "LA-12", "l-a-12"], "l-a-12", 12.0, 12.0),
        ("loan_sys_b", "LA12", ["LA12"], "LA12", 9.0, 0.0)]
    assert portfolio.current_ids(found).count() == 4


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY.replace("decimal(15,2)", "int")) \
        .withColumn("loan_amount", portfolio.F.col("loan_amount").cast("decimal(15,2)"))


def test_roll_forward_adds_up(spark):
    book = history(spark, [
        ("loan_sys_a", "1", "A", 100, D(2025, 1, 5), D(2025, 1, 9)), ("loan_sys_a", "1", "A", 80, D(2025, 1, 9), D(2025, 3, 1)),
        ("loan_sys_a", "1", "A", None, D(2025, 3, 1), None), ("loan_sys_a", "2", "A", 10, D(2025, 3, 2), D(2025, 4, 1)),
        ("loan_sys_a", "2", "A", 15, D(2025, 4, 1), None)])
    days = spark.createDataFrame([(D(2025, 1, 5),), (D(2025, 4, 2),)], "delivery_date date")
    rows = plain(portfolio.exposure_roll_forward(book, days).orderBy("source_system", "month").collect())
    assert rows[:4] == [("loan_sys_a", D(2025, 1, 1), 0, 1, 80, 0, 0, 80), ("loan_sys_a", D(2025, 2, 1), 80, 0, 0, 0, 0, 80),
                        ("loan_sys_a", D(2025, 3, 1), 80, 1, 10, 0, 80, 10), ("loan_sys_a", D(2025, 4, 1), 10, 0, 0, 5, 0, 15)]
    assert [r[2:] for r in rows[4:]] == [(0,) * 6] * 4
    assert portfolio.exposure_roll_forward(book.limit(0), days.limit(0)).count() == 0


def test_forecast_repays_each_loan_month_by_month(spark):
    loans = [(1200.0, "0.12", 12, D(2025, 1, 31)), (2400.0, "0.12", 12, D(2025, 1, 1)), (600.0, "0.05", 24, D(2025, 3, 9)),
             (100.0, "0.40", 12, D(2025, 1, 1)), (None, "0.12", 12, D(2025, 1, 1)), (100.0, "0.12", 7, D(2025, 1, 1)),
             (100.0, "0.12", 12, D(2026, 1, 1)), (100.0, None, 12, D(2025, 1, 1))]
    df = spark.createDataFrame(loans, "loan_amount double, interest_rate string, term_months int, origination_date date") \
        .selectExpr("CAST(loan_amount AS DECIMAL(15,2)) loan_amount", "CAST(interest_rate AS DECIMAL(6,4)) interest_rate",
                    "term_months", "origination_date", "DATE'2025-12-31' AS batch_date")
    expected: dict[int, list[float]] = {}
    for amount, rate, months, start in loans[:3]:
        i, left = float(rate) / 12, amount
        payment = amount * i / (1 - (1 + i) ** -months)
        for k in range(months + 1):
            row = expected.setdefault(start.month + k, [0.0] * 5)
            interest = left * i if k else 0
            repaid = payment - interest if k else 0
            left -= repaid
            for n, value in enumerate((0 if k else amount, int(k > 0), repaid, interest, left)):
                row[n] += value
    rows = portfolio.repayment_forecast(df).orderBy("month").collect()
    assert [r.month for r in rows] == [D(2025 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in sorted(expected)]
    for row, month in zip(rows, sorted(expected)):
        assert list(row[1:]) == pytest.approx(expected[month], abs=0.006)
    assert rows[-1].closing_balance == 0


def test_borrower_is_the_one_known_at_booking(spark):
    book = history(spark, [("s", "1", "A", 5, D(2025, 1, 5), D(2025, 2, 1)), ("s", "1", "B", 6, D(2025, 2, 1), None),
                           ("s", "2", "A", 7, D(2025, 3, 1), None), ("s", "3", None, 8, D(2025, 3, 1), None),
                           ("s", "4", "A", 9, D(2025, 3, 1), None), ("s", "5", "B", 9, D(2025, 3, 2), None)])
    owners = spark.createDataFrame([("A", "C1", D(2025, 1, 5), D(2025, 3, 1)), ("A", "C2", D(2025, 3, 1), None),
                                    ("B", "C1", D(2025, 2, 1), D(2025, 3, 2)), ("B", None, D(2025, 3, 2), None)],
                                   "account_id string, customer_id string, valid_from date, valid_to date")
    customers = spark.createDataFrame([("C1", "Late", "I", "NR", "AA", D(2025, 1, 6)), ("C2", "Old", None, "NR", "AA", D(2025, 1, 1)),
                                       ("C2", "New", "I", "NR", "AA", D(2025, 3, 2))],
                                      "customer_id string, customer_name string, customer_industry string,"
                                      "customer_country_cd string, customer_state_cd string, valid_from date")
    rows = portfolio.borrower_at_booking(book, owners, customers).orderBy("loan_id").collect()
    assert [(r.loan_id, r.booking_date, r.account_id, int(r.loan_amount), r.customer_id, r.customer_name) for r in rows] == [
        ("1", D(2025, 1, 5), "A", 5, "C1", None), ("2", D(2025, 3, 1), "A", 7, "C2", "Old"),
        ("3", D(2025, 3, 1), None, 8, None, None), ("4", D(2025, 3, 1), "A", 9, "C2", "Old"),
        ("5", D(2025, 3, 2), "B", 9, None, None)]


def test_id_formats_are_detected_and_accepted(spark):
    ids = [("L-A-0001", "ACC-01", None), ("L-A-0002", "ACC-1", None), ("L-A-1\n", "acc-01", None), ("L-A-", "ACC-2x", None)]
    loans = spark.createDataFrame(ids, "loan_id string, account_id string, customer_id string")
    found = {r.column_name: tuple(r)[3:] for r in portfolio.id_formats("sys_a_loan_trans", loans).collect()}
    assert found == {"loan_id": (4, 2, 2), "account_id": (1, 1, 3), "customer_id": (None, 0, 0)}
    bad = violations.id_format_violations(loans, loans.limit(0), {"loan_id": 4, "account_id": 2})
    assert {r.value for r in bad.collect()} == {"ACC-1", "L-A-1\n", "acc-01", "L-A-", "ACC-2x"}
    assert quality.id_patterns("sys_a_loan_trans", 3)["account_id"] == r"^ACC-[0-9]{3}\z"


def test_kept_reports_show_what_changed(spark, tmp_path):
    more = term_row("L-A-000000000003", "ACC-000000000001", "CUST-000000000001", 9)
    write_landing(spark, str(tmp_path / "landing"), TERM + [more], FACILITY, CUSTOMERS)
    root = str(tmp_path / "reports")
    rows = daily.restated_report(spark, str(tmp_path / "landing"), root, D(2025, 1, 2), D(2025, 1, 9)).collect()
    found = {(r.us_region, r.loan_product): (r.change, r.old_loan_count, r.new_loan_count) for r in rows}
    assert found == {("AA", "TERM_LOAN"): ("restated", 1, 2), ("AA", "REVOLVER"): ("unchanged", 1, 1),
                     ("BD", "TERM_LOAN"): ("added", None, 1), ("BD", "REVOLVER"): ("added", None, 1)}
    later = TableStore(spark, root)
    assert later.read("monthly_loan_sales_2025_01_02").count() == 2
    assert later.read("monthly_loan_sales").count() == 4


def test_jobs_balance_with_the_structured_tables(spark, tmp_path):
    folder = str(tmp_path / "landing")
    raised = facility_row("F-B-000000000002", "ACC-000000000003", "CUST-000000000002", 9, limit="70000.00")
    write_landing(spark, folder, TERM, FACILITY + [raised], CUSTOMERS)
    closing = {r.source_system: float(r.closing_exposure) for r in jobs.exposure_roll_forward(spark, folder).collect()}
    assert closing == dict(zip(schemas.SOURCE_SYSTEMS.values(), (200000.0, 120000.0)))
    assert jobs.double_counted_loans(spark, folder).count() == 0
    assert {r.customer_name for r in jobs.loan_borrower_at_booking(spark, folder).collect()} == {"Alia Mills", "Brenland Tools"}
