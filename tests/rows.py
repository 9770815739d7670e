"""Builders for small feed tables used by the unit tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanmart import schemas

UTC = dt.timezone.utc


def landed(day: int, hour: int = 22, month: int = 1, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, day, hour, 0, 0, tzinfo=UTC)


def term_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows: (loan_id, account_id, customer_id, origination_date, product, amount, rate, term,
    source_file, line_no, delivery_date, landed_at)."""
    return spark.createDataFrame(rows, schemas.TERM_LOAN_FEED.schema)


def facility_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows: (facility_id, acct_id, customer_id, open_date, product, limit, drawn,
    source_file, line_no, delivery_date, landed_at)."""
    return spark.createDataFrame(rows, schemas.FACILITY_FEED.schema)


def customer_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows: (cust_code, company_name, sector, nation, st, source_file, line_no,
    delivery_date, landed_at)."""
    return spark.createDataFrame(rows, schemas.CUSTOMER_FEED.schema)


def term_row(loan, account, customer, day, amount="100000.00", rate="0.1000", term="36",
             product="TERM_LOAN", line=2, origination="2025-01-01", landed_hour=22):
    delivery = dt.date(2025, 1, day)
    return (loan, account, customer, origination, product, amount, rate, term,
            f"landing/loan_sys_a/2025-01-{day:02d}/credit_loans_2025_01.s000.csv", line,
            delivery, landed(day, landed_hour))


def facility_row(loan, account, customer, day, limit="50000.00", drawn="1000.00",
                 product="REVOLVER", line=2, origination="2025-01-01", landed_hour=23):
    delivery = dt.date(2025, 1, day)
    return (loan, account, customer, origination, product, limit, drawn,
            f"landing/loan_sys_b/2025-01-{day:02d}/lender_facilities_2025_01.s000.csv", line,
            delivery, landed(day, landed_hour))
