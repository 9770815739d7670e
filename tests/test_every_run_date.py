"""Reports and checks of every run date against runs that stop on that date."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loanmart import jobs
from loanmart.plans.mart import LoanMart
from rows import facility_row, landed, term_row
from test_daily import write_landing

DAYS = range(1, 5)


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Made-up deliveries: loans move between accounts, borrowers between states, and some ids are in both feeds."""
    draw = random.Random(4)
    row = lambda make, day, line: make(
        f"L{draw.randint(1, 9)}", draw.choice(["ACC-1", "ACC-2", "ACC-3", None]), draw.choice(["C1", "C2", "C3", "C9", None]), day,
        draw.choice(["100.00", "250.50", "n/a"]), line=line, origination=draw.choice(["2024-12-01", "2024-11-15", ""]))
    term, facility = ([row(make, day, line) for day in DAYS for line in range(2, 2 + draw.randint(1, 5))]
                      for make in (term_row, facility_row))
    customers = [(f"C{draw.randint(1, 4)}", "Alia Mills", draw.choice(["Retail", None]), "NR", draw.choice(["AA", "BD"]),
                  f"landing/customers/2025-01-{day:02d}/c.csv", line, dt.date(2025, 1, day), landed(day))
                 for day in DAYS[1:] for line in range(2, 4)]
    folder = str(tmp_path_factory.mktemp("deliveries"))
    write_landing(spark, folder, term, facility, customers)
    return folder


def stopped_reports(spark, folder):
    for day in DAYS:
        mart = LoanMart(spark, folder, through=dt.date(2025, 1, day))
        yield dt.date(2025, 1, day), mart
        mart.release()


def test_daily_changes_lead_from_report_to_report(spark, deliveries):
    changes = jobs.report_daily_changes(spark, deliveries).collect()
    assert {r.change for r in changes} == {"added", "changed", "removed"}
    report = {}
    for day, mart in stopped_reports(spark, deliveries):
        before = dict(report)
        for r in filter(lambda r: r.run_date == day, changes):
            group, measures = tuple(r[1:5]), tuple(r[6:])
            assert (group in report) == (r.change != "added") and report.get(group) != measures
            report[group] = measures
            if r.change == "removed":
                assert measures == (None,) * 5
                del report[group]
        expected = {tuple(r[:4]): tuple(r[4:9]) for r in mart.monthly_loan_sales().collect()}
        assert report == expected, day
        assert report != before


def test_check_history_holds_every_days_reports(spark, deliveries):
    failing, kept = {}, {(r.run_date, r.table_name, r.check_name): r for r in jobs.dq_check_history(spark, deliveries).collect()}
    assert len(kept) == 91 * len(DAYS)
    for day, mart in stopped_reports(spark, deliveries):
        for r in mart.structured_dq_report().unionByName(mart.curated_dq_report()).collect():
            key, held = (r.table_name, r.check_name), kept[day, r.table_name, r.check_name]
            failing[key] = None if r.status == "pass" else failing.get(key) or day
            assert (held.severity, held.failures, held.status, held.failing_since) == (*r[2:], failing[key]), (day, key)
