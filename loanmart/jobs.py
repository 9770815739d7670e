"""Whole jobs, one function each, taking ``(spark, landing_dir)``.

``landing_dir`` holds the delivered feed tables and lookups. Each job builds
what it needs in a fresh mart (stored under the session's shared folder) and
returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.operators import latest_per_key
from loanmart.operators.compare import differing_values
from loanmart.plans import (borrowers, check_history, curated, daily, file_loads, history, known_history, landing, lineage,
                            portfolio, quality, report, report_history, violations)
from loanmart.plans.mart import LOAN_TABLES, LoanMart
from loanmart.session import new_run_folder
from loanmart.sources.dated import replace_dates


#: The mart of the job run last; its in-memory day rows are released when the
#: next job starts, so a session running many jobs holds one run's cache at most.
_current: list[LoanMart] = []


def _mart(spark: SparkSession, landing_dir: str) -> LoanMart:
    while _current:
        _current.pop().release()
    mart = LoanMart(spark, landing_dir)
    _current.append(mart)
    return mart


# -- structured layer ---------------------------------------------------------
def term_loan_structured_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Structured term loans: one current row per loan after every daily batch."""
    return _mart(spark, landing_dir).sys_a().select(*schemas.TERM_COLUMNS)


def facility_structured_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Structured facilities conformed to the loan schema, one current row per facility."""
    return _mart(spark, landing_dir).sys_b().select(*schemas.LOAN_COLUMNS)


def customer_structured_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every delivered customer record, conformed, as a full rewrite."""
    return _mart(spark, landing_dir).customer_demographics()


def country_ref_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The country lookup, trimmed, as the structured country reference table."""
    return _mart(spark, landing_dir).country_ref()


def state_ref_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The state lookup, trimmed, as the structured country-state reference table."""
    return _mart(spark, landing_dir).country_state_ref()


# -- curated layer --------------------------------------------------------------
def curated_loan_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Both loan tables stacked; a facility's exposure is its credit limit."""
    return _mart(spark, landing_dir).tbl_loan("limit")


def curated_loan_build_utilized(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Curated loans with a facility's exposure taken as its drawn amount."""
    return _mart(spark, landing_dir).tbl_loan("utilized")


def curated_account_loan_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The account-to-loan bridge, stored sorted by account and date."""
    return _mart(spark, landing_dir).tbl_account_loan()


def curated_account_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Account master kept current by daily upserts of each account's newest owner."""
    return _mart(spark, landing_dir).tbl_account("upsert")


def curated_account_insert_only(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Account master where accounts are added once and never updated."""
    return _mart(spark, landing_dir).tbl_account("insert_only")


def curated_customer_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer master upserted daily and enriched with state and country names."""
    return _mart(spark, landing_dir).tbl_customer("upsert")


def curated_customer_insert_only(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer master keeping each customer's first delivered record."""
    return _mart(spark, landing_dir).tbl_customer("insert_only")


def latest_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest delivered record per customer."""
    return curated.latest_customer_records(_mart(spark, landing_dir).customer_records())


def source_system_tag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Curated loan rows tagged with the feed they came from."""
    m = _mart(spark, landing_dir)
    return curated.source_tagged_loans(m.sys_a(), m.sys_b())


# -- report ---------------------------------------------------------------------
def monthly_loan_sales_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly lending report by month, state, industry and product (a named view)."""
    return _mart(spark, landing_dir).publish_monthly_loan_sales("limit")


def monthly_loan_sales_utilized(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The monthly report with facility exposure as the drawn amount."""
    return _mart(spark, landing_dir).publish_monthly_loan_sales("utilized")


def monthly_loan_sales_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The monthly report with approximate distinct counts."""
    return _mart(spark, landing_dir).publish_monthly_loan_sales(
        "limit", approximate=True, view_name="monthly_loan_sales_approx")


def customer_exposure_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loans, accounts, exposure and portfolio share per account owner."""
    return report.customer_exposure_rollup(_mart(spark, landing_dir).customer_exposure())


def exposure_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loan-table exposure against the report's, per month and product."""
    m = _mart(spark, landing_dir)
    return report.exposure_reconciliation(m.tbl_loan(), m.monthly_loan_sales())


def test_mode_parity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Values of the account and customer masters that differ between test mode and production mode."""
    m = _mart(spark, landing_dir)
    found = None
    for table, build, key in (("tbl_account", m.tbl_account, "account_id"), ("tbl_customer", m.tbl_customer, "customer_id")):
        part = differing_values(build("insert_only"), build("upsert"), [key]).select(
            F.lit(table).alias("table_name"), "key_value", "column_name", F.col("left_value").alias("test_value"),
            F.col("right_value").alias("production_value"))
        found = part if found is None else found.unionByName(part)
    return found


def connected_borrowers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Borrowers grouped by the accounts they share, with each group's exposure."""
    return borrowers.connected_borrowers(_mart(spark, landing_dir).structured_loans())


def report_drill_through(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The delivered file lines behind every figure of the monthly report."""
    m = _mart(spark, landing_dir)
    return lineage.report_lines(m.loan_versions(), m.customer_records())


# -- data quality -----------------------------------------------------------------
def structured_dq_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 43 structured-layer checks graded pass, warn or error."""
    return _mart(spark, landing_dir).structured_dq_report()


def curated_dq_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 48 curated-layer checks graded pass, warn or error."""
    return _mart(spark, landing_dir).curated_dq_report()


def dq_gate_verdict(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per layer: failing errors and warnings, passes, and whether the gate is open."""
    m = _mart(spark, landing_dir)
    return m.gate("structured").unionByName(m.gate("curated"))


def accepted_values_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct unexpected product and term values, with the rows carrying each."""
    m = _mart(spark, landing_dir)
    return violations.accepted_values_violations(m.sys_a(), m.sys_b())


def id_format_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Structured loan rows whose loan, account or customer id breaks its format."""
    m = _mart(spark, landing_dir)
    return violations.id_format_violations(m.sys_a(), m.sys_b())


def loan_value_rule_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Term loans breaking the date, amount, rate or term rules."""
    return violations.loan_value_rule_violations(_mart(spark, landing_dir).sys_a())


def facility_value_rule_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Facilities breaking the date or limit rules, or carrying a rate or term."""
    return violations.facility_value_rule_violations(_mart(spark, landing_dir).sys_b())


def utilization_bounds_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Facilities whose drawn amount is missing, negative or above the limit."""
    return violations.utilization_bounds_violations(_mart(spark, landing_dir).sys_b())


def curated_loan_rule_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Curated loans breaking the exposure rule or the per-product rate and term rules."""
    return violations.curated_loan_rule_violations(_mart(spark, landing_dir).tbl_loan())


def report_check_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report groups failing the report's checks, with the sorted names of the checks."""
    return violations.report_check_violations(_mart(spark, landing_dir).monthly_loan_sales())


def one_term_loan_per_account(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accounts holding more than one term loan."""
    return violations.one_term_loan_per_account(_mart(spark, landing_dir).sys_a())


def orphan_account_owners(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accounts whose owner is missing from the customer master."""
    m = _mart(spark, landing_dir)
    return violations.orphan_account_owners(m.tbl_account(), m.tbl_customer())


def duplicate_loan_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loan ids occurring more than once in the curated loan table, with their feeds."""
    m = _mart(spark, landing_dir)
    return violations.duplicate_loan_keys(curated.source_tagged_loans(m.sys_a(), m.sys_b()))


def account_loan_composite_unique(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Account-loan pairs repeated in the bridge, which inflate reported exposure."""
    return violations.account_loan_composite_unique(_mart(spark, landing_dir).tbl_account_loan())


def customer_required_field_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer records missing required (error) or expected (warn) fields."""
    return violations.customer_required_field_violations(
        _mart(spark, landing_dir).customer_demographics())


def geo_code_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers with an unknown country code or an unknown home-country state code."""
    m = _mart(spark, landing_dir)
    return violations.geo_code_violations(m.tbl_customer(), m.country_ref(), m.country_state_ref(),
                                          m.params.home_country)


def home_customer_missing_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Home-country customers without a state code."""
    m = _mart(spark, landing_dir)
    return violations.home_customer_missing_state(m.tbl_customer(), m.params.home_country)


def layer_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Structured loans, borrowers and account-loan pairs missing from the curated tables."""
    m = _mart(spark, landing_dir)
    return violations.layer_completeness(m.structured_loans(), m.tbl_loan(), m.tbl_customer(),
                                         m.tbl_account_loan())


def layer_row_differences(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows in which the curated loan table and bridge differ from the structured layer."""
    m = _mart(spark, landing_dir)
    return violations.layer_row_differences(m.structured_loans(), m.tbl_loan(), m.tbl_account_loan())


def account_derivation_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Master accounts no current loan names, and loan accounts missing from the master."""
    m = _mart(spark, landing_dir)
    return violations.account_derivation_check(m.tbl_account(), m.structured_loans())


def loan_lineage_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Curated loans that reach no account, or no customer, through the bridge."""
    return violations.loan_lineage_check(*_mart(spark, landing_dir).report_inputs())


def account_owner_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accounts whose current loans name several customers, with the owner chosen."""
    m = _mart(spark, landing_dir)
    return violations.account_owner_conflicts(m.structured_loans(), m.tbl_account())


def customer_mismatch_on_loans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loans whose own customer differs from their account's owner."""
    m = _mart(spark, landing_dir)
    return violations.customer_mismatch_on_loans(m.structured_loans(), m.tbl_account())


# -- landing audits ---------------------------------------------------------------
#: Calendar span the feeds are expected to cover, one file per feed per day.
DELIVERY_SPAN = (dt.date(2024, 1, 1), dt.date(2025, 12, 31))


def landing_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct and repeated records, malformed records."""
    m = _mart(spark, landing_dir)
    return m.store.commit({"landing_audit": landing.landing_audit(m.feeds())},
                          mark_column=None)["landing_audit"]


def late_file_detection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files that landed after a file of a later delivery date of the same feed."""
    m = _mart(spark, landing_dir)
    files = m.store.commit({"landed_files": landing.files_of(m.feeds())}, mark_column=None)["landed_files"]
    return landing.late_files(files)


def missing_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed, the days of the delivery span without any delivered file."""
    return landing.missing_deliveries(spark, _mart(spark, landing_dir).feeds(), *DELIVERY_SPAN)


def feed_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected delivered records with their reasons.

    Both halves are stored together: the rejects as the quarantine table, all
    other records as one ``<feed>_loadable`` table per feed.
    """
    m = _mart(spark, landing_dir)
    feeds = m.feeds()
    halves = {f"{name}_loadable": landing.loadable_records(name, feed) for name, feed in feeds.items()}
    return m.store.commit({"feed_quarantine": landing.quarantine(feeds), **halves},
                          mark_column=None)["feed_quarantine"]


def schema_conformance_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed column, records whose value does not fit the declared type or length."""
    return landing.schema_conformance(_mart(spark, landing_dir).feeds())


def null_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Null counts and shares per column of the structured tables."""
    return landing.null_profile(_mart(spark, landing_dir).structured_tables())


def batch_load_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per loan feed and delivery date: records, rejects, new and replaced keys."""
    m = _mart(spark, landing_dir)
    stats = landing.batch_load_stats({schemas.SOURCE_SYSTEMS["term"]: m.term_rows(),
                                      schemas.SOURCE_SYSTEMS["facility"]: m.facility_rows()})
    return m.store.commit({"batch_load_stats": stats}, mark_column=None)["batch_load_stats"]


def high_water_marks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored high-water mark and row count of each incrementally loaded table."""
    m = _mart(spark, landing_dir)
    m.sys_a()
    m.sys_b()
    log = m.store.log().where(F.col("table_name").isin("sys_a_loan_trans", "sys_b_loan_trans"))
    return (latest_per_key(log, ["table_name"], ["version"], ["high_water", "row_count"])
            .select("table_name", "high_water", "row_count"))


# -- history ----------------------------------------------------------------------
def _stored_versions(m: LoanMart) -> DataFrame:
    """The loan versions, stored once for jobs that read them several times; the day rows behind them are let go."""
    versions = m.store.commit({"loan_versions": m.loan_versions()}, mark_column=None)["loan_versions"]
    m.release()
    return versions


AS_OF = dt.date(2025, 6, 30)
LATER = dt.date(2025, 12, 31)
BACKFILL_FROM = dt.date(2025, 3, 1)


def customer_history_scd2(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type 2 history of each customer, stored as the history table."""
    m = _mart(spark, landing_dir)
    return m.store.commit({"customer_history": history.customer_history(m.customer_records())},
                          mark_column=None)["customer_history"]


def loan_history_scd2(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type 2 history of each loan and facility, stored beside the current-state tables."""
    m = _mart(spark, landing_dir)
    return m.store.commit({"loan_history": history.loan_history(m.loan_versions())},
                          mark_column=None)["loan_history"]


def loan_history_as_known(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The loan history in two times, valid and known, stored as the history behind past figures."""
    m = _mart(spark, landing_dir)
    term, facility = (schemas.SOURCE_SYSTEMS[kind] for kind in ("term", "facility"))
    landed = known_history.landed_rows(m.term_rows(), term).unionByName(known_history.landed_rows(m.facility_rows(), facility))
    stored = m.store.commit({"loan_landings": landed}, mark_column=None)["loan_landings"]
    return m.store.commit({"loan_history_as_known": known_history.loan_history_as_known(stored)},
                          mark_column=None)["loan_history_as_known"]


def customer_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each customer's newest record delivered on or before 2025-06-30."""
    return history.customer_as_of(_mart(spark, landing_dir).customer_records(), AS_OF)


def customer_delta_classification(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers new, removed, changed or unchanged between 2025-06-30 and 2025-12-31."""
    records = _mart(spark, landing_dir).customer_records()
    return history.classify_changes(history.customer_as_of(records, AS_OF),
                                    history.customer_as_of(records, LATER),
                                    ["customer_id"], history.CUSTOMER_TRACKED)


def loan_state_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Both structured loan tables as they stood after loading 2025-06-30."""
    m = _mart(spark, landing_dir)
    return history.loan_state_as_of(m.term_rows(), m.facility_rows(), AS_OF)


def account_owner_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The owner the account master held after each daily run, as dated versions."""
    return history.account_owner_history(_mart(spark, landing_dir).loan_versions())


# -- runs over time -----------------------------------------------------------------
#: Where the interrupted run stops: committed through the first date, and a
#: second attempt that wrote its batch through the second date but never committed.
STOP_AFTER = dt.date(2024, 12, 31)
CRASH_THROUGH = dt.date(2025, 1, 15)


def interrupted_load_resume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Structured loads stopped mid-way, then restarted: the same tables as one full run."""
    root = new_run_folder(spark, "resume")
    stopped = LoanMart(spark, landing_dir, root, through=STOP_AFTER)
    daily.structured_loan_state(stopped)
    stopped.release()
    crashed = LoanMart(spark, landing_dir, root, through=CRASH_THROUGH)
    daily.write_uncommitted_batch(crashed)
    crashed.release()
    return daily.resume_loads(spark, landing_dir, root)


def backfill_from_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Structured loan tables rebuilt from 2025-03-01 onward over a completed load."""
    root = new_run_folder(spark, "backfill")
    completed = LoanMart(spark, landing_dir, root)
    daily.structured_loan_state(completed)
    completed.release()
    return daily.backfill_loans(spark, landing_dir, root, BACKFILL_FROM)


def file_ledger_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed file loaded once, late files included, and the keys that each one changed."""
    m = _mart(spark, landing_dir)
    return file_loads.load_new_files(m.store, m.feeds())


def layer_export_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export the ten layer relations as CSV; the rows written per relation."""
    return daily.export_manifest(_mart(spark, landing_dir))


def daily_run_end_to_end(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole run with its gates; returns the log of steps taken or skipped."""
    return daily.daily_run(_mart(spark, landing_dir))


# -- further reports ----------------------------------------------------------------
def facility_utilization_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per month end and product: open facilities, limits, drawn amounts and usage."""
    m = _mart(spark, landing_dir)
    facilities = history.loan_history(m.facility_versions())
    horizon = m.feed("facility_feed").agg(F.max("delivery_date")).scalar()
    return history.facility_utilization_trend(facilities, horizon)


def customer_exposure_top(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 20 borrowers with the largest exposure and their portfolio share."""
    rollup = report.customer_exposure_rollup(_mart(spark, landing_dir).customer_exposure())
    return report.top_customers_by_exposure(rollup, 20)


# -- the book over time ---------------------------------------------------------------
def double_counted_loans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loans held under several spellings of their id, and the exposure counted too often."""
    m = _mart(spark, landing_dir)
    spellings = portfolio.loan_spellings(m.structured_loans())
    m.store.commit({"loan_id_spellings": portfolio.current_ids(spellings)}, mark_column=None)
    return spellings.where(F.size("loan_ids") > 1)


def exposure_roll_forward(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How exposure moved each month, from opening to closing balance, per source system."""
    m = _mart(spark, landing_dir)
    deliveries = m.feed("term_loan_feed").select("delivery_date").unionByName(
        m.feed("facility_feed").select("delivery_date"))
    return portfolio.exposure_roll_forward(history.loan_history(m.loan_versions()), deliveries)


def term_loan_repayment_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repayments of the whole term-loan book per month until the last loan matures."""
    return portfolio.repayment_forecast(_mart(spark, landing_dir).sys_a())


def loan_borrower_at_booking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each loan with its borrower as known on the day it was booked."""
    m = _mart(spark, landing_dir)
    versions = _stored_versions(m)
    return portfolio.borrower_at_booking(history.loan_history(versions), history.account_owner_history(versions),
                                         history.customer_history(m.customer_records()))


def id_format_detection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The id format each loan table follows, and how many ids break it."""
    m = _mart(spark, landing_dir)
    return portfolio.id_formats("sys_a_loan_trans", m.sys_a()).unionByName(
        portfolio.id_formats("sys_b_loan_trans", m.sys_b()))


def report_restatement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How deliveries between 2025-06-30 and 2025-12-31 restated the monthly report."""
    return daily.restated_report(spark, landing_dir, new_run_folder(spark, "reports"), AS_OF, LATER)


# -- reports of every run date ----------------------------------------------------------
def _book_over_time(m: LoanMart) -> dict[str, DataFrame]:
    """Loan versions, account owners and customer records, each stored once."""
    stored = {"loan_versions": _stored_versions(m)}
    return stored | m.store.commit({"account_owners": history.account_owner_history(stored["loan_versions"]),
                                    "customer_records": m.customer_records()}, mark_column=None)


def _report_steps(m: LoanMart, book: dict[str, DataFrame]) -> DataFrame:
    """How the report changed with every run date; its rows and versions are stored in the mart."""
    rows = m.store.commit({"report_rows": report_history.credited_rows(
        book["loan_versions"], book["account_owners"], history.customer_history(book["customer_records"]))},
        mark_column=None)["report_rows"]
    changed = m.store.commit({"report_steps": report_history.report_steps(rows)}, mark_column=None)["report_steps"]
    m.store.commit({"report_versions": report_history.report_versions(changed)}, mark_column=None)
    return changed


def report_daily_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The groups of the monthly report that each run date's deliveries added, changed or removed."""
    m = _mart(spark, landing_dir)
    return replace_dates(report_history.report_changes(_report_steps(m, _book_over_time(m))), f"{m.root}/report_changes", "run_date")


def dq_check_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The check reports of every run date, and since when each check has been failing."""
    m = _mart(spark, landing_dir)
    book = _book_over_time(m)
    _report_steps(m, book)
    tables = check_history.checked_tables(
        book["loan_versions"], book["account_owners"], book["customer_records"], m.country_state_ref(), m.country_ref(),
        m.store.read("report_versions"), {table: system for table, (_, system) in LOAN_TABLES.items()})
    run_dates = None
    for feed in m.feeds().values():
        days = feed.select(F.col("delivery_date").alias("run_date")).distinct()
        run_dates = days if run_dates is None else run_dates.union(days)
    suite = quality.structured_suite(m.params.id_digits) | quality.curated_suite()
    return replace_dates(check_history.check_history(tables, suite, run_dates.distinct()), f"{m.root}/check_history", "run_date")
