"""A mart kept over several days, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loanmart import schemas
from loanmart.functions.text import utc_wall_time
from loanmart.plans import curated, daily, landing, report
from loanmart.plans.mart import LoanMart, RunParams
from loanmart.sources.feeds import read_delivered_csv

from rows import facility_row, term_row
from test_daily import CUSTOMERS, FACILITY, TERM, write_landing


def test_second_day_reads_new_records_only_and_keeps_tables_together(spark, tmp_path):
    root = str(tmp_path / "zones")
    write_landing(spark, str(tmp_path / "one"), TERM + [term_row(None, "ACC-000000000009", "CUST-000000000001", 2, line=9)],
                  FACILITY, CUSTOMERS)
    first = LoanMart(spark, str(tmp_path / "one"), root, RunParams())
    first.tbl_account(), first.sys_a(), first.sys_b()
    late = term_row("L-A-000000000007", "ACC-000000000007", "CUST-000000000001", 2, line=7)
    new = term_row("L-A-000000000008", "ACC-000000000008", "CUST-000000000002", 5, line=2)
    moved = term_row("L-A-000000000001", "ACC-000000000001", "CUST-000000000002", 5, line=3)
    write_landing(spark, str(tmp_path / "two"), TERM + [late, new, moved], FACILITY, CUSTOMERS)

    second = LoanMart(spark, str(tmp_path / "two"), root, RunParams())
    plan = second._new_rows("sys_a_loan_trans")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(delivery_date," in plan.split("PushedFilters")[1]
    owners = dict(second.tbl_account().select("account_id", "customer_id").collect())
    assert owners == {"ACC-000000000001": "CUST-000000000002", "ACC-000000000002": "CUST-000000000002",
                      "ACC-000000000003": "CUST-000000000002", "ACC-000000000008": "CUST-000000000002"}
    loans = {r[0] for r in second.sys_a().select("loan_id").collect()}
    assert loans == {"L-A-000000000001", "L-A-000000000002", "L-A-000000000008"}
    assert second.store.read("sys_a_loan_trans_quarantine").count() == 1


def test_closed_curated_gate_publishes_no_report(spark, tmp_path):
    orphan = term_row("L-A-000000000003", "ACC-000000000005", "CUST-000000000099", 3, line=3)
    write_landing(spark, str(tmp_path / "landing"), TERM + [orphan], FACILITY, CUSTOMERS)
    spark.catalog.dropTempView("monthly_loan_sales")
    mart = LoanMart(spark, str(tmp_path / "landing"), str(tmp_path / "zones"), RunParams())
    log = {r.step: r.status for r in daily.daily_run(mart).collect()}
    assert (log["gate:structured"], log["gate:curated"]) == ("open", "closed")
    assert log["publish:monthly_loan_sales"] == "skipped"
    assert not spark.catalog.tableExists("monthly_loan_sales")


def test_monthly_report_by_hand(spark):
    loans = spark.createDataFrame([
        ("L1", dt.date(2025, 1, 5), "TERM_LOAN", 100.0, dt.date(2025, 1, 6)),
        ("L2", dt.date(2025, 1, 31), "TERM_LOAN", 50.0, dt.date(2025, 2, 1)),
        ("L3", dt.date(2025, 1, 9), "TERM_LOAN", None, dt.date(2025, 1, 9)),
        ("L4", None, "REVOLVER", 7.0, dt.date(2025, 1, 9)),
    ], "loan_id string, origination_date date, loan_product string, exposure_amount double, batch_date date") \
        .withColumn("exposure_amount", report.F.col("exposure_amount").cast(schemas.MONEY))
    # L1 is in the bridge twice, so its exposure counts twice; L4 has no account.
    bridge = spark.createDataFrame([("A1", "L1"), ("A1", "L1"), ("A2", "L2"), ("A1", "L3")], "account_id string, loan_id string")
    accounts = spark.createDataFrame([("A1", "C1"), ("A2", "C2")], "account_id string, customer_id string")
    customers = spark.createDataFrame([("C1", "AA", "Retail"), ("C2", "AA", "Retail")],
                                      "customer_id string, customer_state_cd string, customer_industry string")
    rows = report.monthly_loan_sales(loans, bridge, accounts, customers, dt.datetime(2025, 3, 1)).collect()
    found = {tuple(r[:4]): (r.loan_count, float(r.total_exposure), r.avg_exposure, r.unique_customers, r.batch_date) for r in rows}
    assert found == {
        (dt.date(2025, 1, 1), "AA", "Retail", "TERM_LOAN"): (3, 250.0, pytest.approx(250 / 3), 2, dt.date(2025, 2, 1)),
        (None, None, None, "REVOLVER"): (1, 7.0, 7.0, 0, dt.date(2025, 1, 9))}


def test_each_record_is_loadable_or_rejected(spark):
    rows = [*TERM, term_row("L-A-000000000004", "ACC-000000000004", "CUST-000000000001", 3, line=4)[:5] + ("n/a",)
            + term_row("L-A-000000000004", "ACC-000000000004", "CUST-000000000001", 3, line=4)[6:]]
    feed = spark.createDataFrame(rows, schemas.TERM_LOAN_FEED.schema)
    rejected = {(r.source_file, r.line_no) for r in landing.quarantine({"term_loan_feed": feed}).collect()}
    loadable = {(r.source_file, r.line_no) for r in landing.loadable_records("term_loan_feed", feed).collect()}
    assert len(rejected) == 1 and not rejected & loadable and len(rejected | loadable) == 3


def test_utc_time_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT explode(array(timestamp'2025-11-02T05:30:00Z', timestamp'2025-11-02T06:30:00Z',"
                       " timestamp'1960-01-01T00:00:00.000001Z', CAST(NULL AS TIMESTAMP))) AS t")
        found = [r[0] for r in df.select(utc_wall_time("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2025-11-02 05:30:00", "2025-11-02 06:30:00", "1960-01-01 00:00:00.000001", None]


def test_every_record_of_a_csv_file_loads(spark, tmp_path):
    folder = tmp_path / "customers" / "2025-01-03"
    folder.mkdir(parents=True)
    header = ",".join(schemas.FEEDS["customer_feed"].value_columns)
    # Made-up companies.
    (folder / "customers.csv").write_text(header + "\n" + "\n".join(
        f'CUST-00000000000{i},"Company\n{i}",Retail,NR,AA' for i in range(1, 6)) + "\n")
    feed = read_delivered_csv(spark, str(tmp_path / "customers"), "customer_feed")
    from loanmart.plans import structured
    loaded = structured.structured_customers(structured.conform_customers(feed)).collect()
    assert {r.customer_id for r in loaded} == {f"CUST-00000000000{i}" for i in range(1, 6)}
    assert {(r.line_no, r.delivery_date) for r in feed.collect()} == {(i, dt.date(2025, 1, 3)) for i in range(2, 7)}
    assert all(r.landed_at for r in feed.collect())
