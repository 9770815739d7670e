"""The daily run end to end over a small landing folder written by the test.

A clean folder passes both gates and reaches the export; planting one
repeated loan id closes the structured gate and nothing curated is built.
"""

from __future__ import annotations

import datetime as dt
import os

from loanmart import schemas
from loanmart.plans import daily
from loanmart.plans.mart import LoanMart, RunParams

from rows import facility_row, landed, term_row

UTC = dt.timezone.utc


def write_landing(spark, folder, term, facility, customers):
    spark.createDataFrame(term, schemas.TERM_LOAN_FEED.schema).write.parquet(f"{folder}/term_loan_feed.parquet")
    spark.createDataFrame(facility, schemas.FACILITY_FEED.schema).write.parquet(f"{folder}/facility_feed.parquet")
    spark.createDataFrame(customers, schemas.CUSTOMER_FEED.schema).write.parquet(f"{folder}/customer_feed.parquet")
    spark.createDataFrame([("NR", "Northreach")], schemas.COUNTRY_LOOKUP) \
        .write.parquet(f"{folder}/country_lookup.parquet")
    spark.createDataFrame([("NR", "Northreach", "AA", "Alia"), ("NR", "Northreach", "BD", "Brenland")],
                          schemas.STATE_LOOKUP).write.parquet(f"{folder}/state_lookup.parquet")


# Made-up, clean rows: every one of the 91 checks passes on them.
TERM = [term_row("L-A-000000000001", "ACC-000000000001", "CUST-000000000001", 2),
        term_row("L-A-000000000002", "ACC-000000000002", "CUST-000000000002", 3, line=2)]
FACILITY = [facility_row("F-B-000000000001", "ACC-000000000001", "CUST-000000000001", 2),
            facility_row("F-B-000000000002", "ACC-000000000003", "CUST-000000000002", 3)]
CUSTOMERS = [("CUST-000000000001", "Alia Mills", "Utilities", "NR", "AA",
              "landing/customers/2025-01-01/customers.s000.csv", 2, dt.date(2025, 1, 1), landed(1)),
             ("CUST-000000000002", "Brenland Tools", "Retail", "NR", "BD",
              "landing/customers/2025-01-01/customers.s000.csv", 3, dt.date(2025, 1, 1), landed(1))]


def run_log(spark, folder, root):
    mart = LoanMart(spark, folder, root, RunParams())
    return {r["step"]: r["status"] for r in daily.daily_run(mart).collect()}, mart


def test_clean_run_passes_both_gates_and_exports(spark, tmp_path):
    folder = str(tmp_path / "landing")
    write_landing(spark, folder, TERM, FACILITY, CUSTOMERS)
    log, mart = run_log(spark, folder, str(tmp_path / "zones"))
    assert log["gate:structured"] == "open", log
    assert log["gate:curated"] == "open", log
    assert log["export"] == "done"
    manifest = {r["table_name"]: r["row_count"] for r in mart.store.read("export_manifest").collect()}
    assert manifest["tbl_loan"] == 4 and manifest["tbl_account"] == 3 and manifest["monthly_loan_sales"] == 4
    assert os.path.isdir(tmp_path / "zones" / "export" / "curated" / "tbl_account_loan")


def test_failing_structured_gate_stops_the_run(spark, tmp_path):
    folder = str(tmp_path / "landing")
    dirty = TERM + [term_row("F-B-000000000001", "ACC-000000000009", "CUST-000000000001", 3, line=3)]
    write_landing(spark, folder, dirty, FACILITY, CUSTOMERS)
    log, mart = run_log(spark, folder, str(tmp_path / "zones"))
    assert log["gate:structured"] == "closed"
    for step in ("build:tbl_loan", "build:tbl_account", "publish:monthly_loan_sales", "export"):
        assert log[step] == "skipped"
    assert mart.store.read("tbl_loan") is None
    assert not os.path.exists(tmp_path / "zones" / "export")


def test_second_run_loads_only_newer_batches_and_replay_changes_nothing(spark, tmp_path):
    folder1, folder2 = str(tmp_path / "day1"), str(tmp_path / "day2")
    write_landing(spark, folder1, TERM, FACILITY, CUSTOMERS)
    later = [term_row("L-A-000000000001", "ACC-000000000001", "CUST-000000000001", 4, amount="150000.00"),
             term_row("L-A-000000000003", "ACC-000000000004", "CUST-000000000002", 4, line=3)]
    write_landing(spark, folder2, TERM + later, FACILITY, CUSTOMERS)
    root = str(tmp_path / "zones")
    first = LoanMart(spark, folder1, root).sys_a()
    assert first.count() == 2
    second = {r["loan_id"]: r for r in LoanMart(spark, folder2, root).sys_a().collect()}
    assert set(second) == {"L-A-000000000001", "L-A-000000000002", "L-A-000000000003"}
    assert str(second["L-A-000000000001"]["loan_amount"]) == "150000.00"
    replay = LoanMart(spark, folder2, root).sys_a().collect()
    assert sorted(r["loan_id"] for r in replay) == sorted(second)
