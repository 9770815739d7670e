"""The loan history in two times against histories computed from what had landed by each day."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st

from loanmart import jobs
from loanmart.plans import borrowers, curated, known_history, structured

from compare import data_dir, normalized
from rows import facility_feed, facility_row, term_feed, term_row
from test_plans import plan_of


def landed_by(rows, day):
    return rows.where(rows.ingestion_ts < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(known_history, "ROWS_PER_TASK", 2)
    term = structured.conform_term_loans(term_feed(spark, [term_row(f"L{i}", "A1", "C1", 1, line=i) for i in range(40)]))
    landed = spark.createDataFrame(known_history.landed_rows(term, "loan_sys_a").collect(), "source_system string, loan_id string, "
                                   "delivery_date date, landed_on date, account_id string, customer_id string, origination_date date, "
                                   "loan_product string, loan_amount decimal(15,2), utilized_amount decimal(15,2), "
                                   "interest_rate decimal(5,4), term_months int")
    found = known_history.loan_history_as_known(landed)
    plan = plan_of(found)
    assert plan.count("hashpartitioning(") == 1 and ", 21), REPARTITION_BY_NUM" in plan
    assert found.count() == 40


def test_lines_add_up_to_the_report(spark):
    folder = data_dir("sf0.001")
    lines = jobs.report_drill_through(spark, folder)
    lines.createOrReplaceTempView("lines")
    summed = spark.sql("""SELECT origination_month, us_region, industry, loan_product, count(DISTINCT loan_id) AS loan_count,
        CAST(sum(exposure_amount) AS DECIMAL(25,2)) AS total_exposure FROM lines GROUP BY ALL""")
    assert lines.count() == lines.select("loan_file", "loan_line", "bridge_file", "bridge_line").distinct().count()
    summed = normalized(summed.collect())
    assert summed == normalized(jobs.monthly_loan_sales_report(spark, folder).select(
        "origination_month", "us_region", "industry", "loan_product", "loan_count", "total_exposure").collect())


def test_borrowers_linked_through_a_chain_of_accounts(spark):
    """Made-up loans: C3-C1 and C1-C2 share an account each, C4 and C5 have none in common, case counts."""
    term = structured.conform_term_loans(term_feed(spark, [
        term_row("L1", "ACC-1", "C3", 1, "100.00"), term_row("L2", "ACC-1", "C1", 1, "20.00", line=3),
        term_row("L3", None, "C4", 1, "n/a", line=4), term_row("L4", "acc-1", "C5", 1, "7.00", line=5),
        term_row("L5", "ACC-1", None, 1, "9.00", line=6)]))
    facility = structured.conform_facilities(facility_feed(spark, [
        facility_row("F1", "ACC-2", "C1", 1, "3.50"), facility_row("F2", "ACC-2", "C2", 1, "1.00", line=3)]))
    found = borrowers.connected_borrowers(curated.structured_union(term, facility))
    assert {r.customer_id: (r.group_id, r.group_customers, float(r.customer_exposure), float(r.group_exposure))
            for r in found.collect()} == {
        "C1": ("C1", 3, 23.5, 124.5), "C2": ("C1", 3, 1.0, 124.5), "C3": ("C1", 3, 100.0, 124.5),
        "C4": ("C4", 1, 0.0, 0.0), "C5": ("C5", 1, 7.0, 7.0)}
