"""Data-quality checks count planted defects exactly; gates follow severities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from loanmart.operators import checks as ck
from loanmart.plans import quality


def report_of(spark, df, checks, tables=None):
    tables = dict(tables or {})
    tables["t"] = df
    return {r["check_name"]: (r["failures"], r["status"])
            for r in ck.run_checks(tables, {"t": checks}).collect()}


def test_each_kind_counts_what_it_should(spark):
    df = spark.createDataFrame(
        [("a", "LEASE", None), ("a", "LEASE", "p1"), ("b", "LEASE", "p1"), ("c", "TERM_LOAN", "zz"),
         ("c", None, None), ("d", "RCF", "p2"), (None, "RCF", "p2")],
        "k string, product string, parent string")
    parents = spark.createDataFrame([("p1",), ("p2",)], "id string")
    got = report_of(spark, df, [
        ck.not_null("k"),
        ck.unique("k"),
        ck.accepted_values("product", ["TERM_LOAN"]),
        ck.relationships("parent", "parents", "id"),
        ck.expression("product", lambda: F.col("product") != "RCF", severity="warn"),
    ], {"parents": parents})
    assert got["not_null:k"] == (1, "error")
    assert got["unique:k"] == (2, "error")              # 'a' and 'c' repeat; null ignored
    assert got["accepted_values:product"] == (2, "error")  # LEASE and RCF, once each
    assert got["relationships:parent"] == (1, "error")  # the 'zz' row; nulls pass
    assert got["expression:product"] == (2, "warn")     # two RCF rows; the null passes


def test_rate_bounds_and_nulls(spark):
    rates = [Decimal("0.0499"), Decimal("0.05"), Decimal("0.25"), Decimal("0.2501"), None]
    df = spark.createDataFrame([(r,) for r in rates], "interest_rate decimal(5,4)")
    rule = quality.structured_suite()["sys_a_loan_trans"]
    checks = [c for c in rule if c.column == "interest_rate"]
    got = report_of(spark, df, checks)
    assert got["expression:interest_rate"] == (2, "error")
    assert got["not_null:interest_rate"] == (1, "error")


def test_id_formats_are_whole_value_and_case_sensitive(spark):
    ids = ["L-A-000000000001", "L-A-000000000001\n", "l-a-000000000002", "LA-000000000003",
           "L-A-0000000000044", None]
    df = spark.createDataFrame([(i,) for i in ids], "loan_id string")
    got = report_of(spark, df, [c for c in quality.structured_suite()["sys_a_loan_trans"]
                                if c.kind == "expression" and c.column == "loan_id"])
    assert got["expression:loan_id"] == (4, "error")


def test_product_rule_null_product_passes_and_other_products_fail(spark):
    df = spark.createDataFrame(
        [("TERM_LOAN", Decimal("0.1"), 12), ("TERM_LOAN", None, None), ("REVOLVER", None, None),
         ("REVOLVER", Decimal("0.1"), None), ("LEASE", None, None), (None, Decimal("0.1"), 12)],
        "loan_product string, interest_rate decimal(5,4), term_months int")
    got = report_of(spark, df, [ck.expression("interest_rate", lambda: quality.product_rule("interest_rate")),
                                ck.expression("term_months", lambda: quality.product_rule("term_months"))])
    assert got["expression:interest_rate"] == (3, "error")
    assert got["expression:term_months"] == (2, "error")


def test_suites_hold_the_declared_checks():
    s, c = quality.structured_suite(), quality.curated_suite()
    assert {t: len(v) for t, v in s.items()} == {
        "sys_a_loan_trans": 19, "sys_b_loan_trans": 17, "customer_demographics": 7}
    assert {t: len(v) for t, v in c.items()} == {
        "tbl_loan": 12, "tbl_account": 6, "tbl_customer": 9, "tbl_account_loan": 7,
        "monthly_loan_sales": 14}
    assert sum(1 for v in (*s.values(), *c.values()) for x in v if x.severity == "warn") == 7
    for suite in (s, c):
        for checks in suite.values():
            names = [x.name for x in checks]
            assert len(names) == len(set(names))


def test_gate_counts_statuses(spark):
    report = spark.createDataFrame(
        [("t", "a", "error", 0, "pass"), ("t", "b", "warn", 3, "warn"), ("t", "c", "error", 1, "error")],
        ck.REPORT_COLUMNS)
    row = ck.gate(report, "structured").collect()[0]
    assert (row["errors"], row["warnings"], row["passed"], row["open"]) == (1, 1, 1, False)
    only_warn = report.where(F.col("status") != "error")
    assert ck.gate(only_warn, "curated").collect()[0]["open"] is True
