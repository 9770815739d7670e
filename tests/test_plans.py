"""Physical plans: lookups broadcast, no Python in the hot path, no pair-emitting joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from compare import data_dir
from loanmart.plans import curated, report
from loanmart.plans.mart import LoanMart


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def mart(spark):
    return LoanMart(spark, data_dir("sf0.001"))


def test_customer_lookups_are_broadcast(spark, mart):
    plan = plan_of(curated.curated_customers(mart.customer_records(), mart.country_state_ref(),
                                             mart.country_ref()))
    assert plan.count("BroadcastHashJoin") >= 2


def test_newest_row_is_aggregated_map_side(spark, mart):
    plan = plan_of(curated.loan_day_rows(mart.term_rows(), "loan_sys_a"))
    assert "partial_max" in plan


def test_a_loan_feed_is_shuffled_by_loan_only_once(spark, mart):
    plan = plan_of(mart.loan_versions())
    assert "hashpartitioning(source_system" not in plan
    plan = plan_of(mart.versions_of("sys_a_loan_trans").where("next_delivery IS NULL"))
    assert plan.count("hashpartitioning(loan_id#") == 2  # one for the loans that are reduced before


def test_records_are_sorted_by_a_hash_before_their_ids(spark, mart):
    plan = plan_of(curated.feed_versions(mart.term_rows(), "loan_sys_a"))
    assert "[place#" in plan and "hashpartitioning(place#" not in plan


def test_report_joins_sort_loans_by_the_ends_of_their_ids(spark, mart):
    assert "reverse(loan_id#" in plan_of(report.monthly_loan_sales(*mart.report_inputs(), mart.params.report_ts))


def test_loan_versions_leave_memory_once_the_report_tables_are_stored(spark):
    own = LoanMart(spark, data_dir("sf0.001"))
    versions = own.versions_of("sys_a_loan_trans")
    assert "InMemoryTableScan" in plan_of(versions.select("loan_id"))
    own.report_inputs()
    assert "InMemoryTableScan" not in plan_of(versions.select("loan_id"))
