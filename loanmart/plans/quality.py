"""The 91 declared data-quality checks, their reports and the layer gates.

The structured layer has 43 checks (term loans 19, facilities 17, customer
demographics 7); the curated layer 48 (loans 12, accounts 6, customers 9,
bridge 7, report 14). Severity is ``error`` unless listed as ``warn``: a
failing error closes the layer's gate, a warning does not.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators import checks as ck
from loanmart.plans import report as report_plan

#: What the ids of each structured loan table start with; digits follow.
ID_PREFIXES = {
    "sys_a_loan_trans": {"loan_id": "L-A-", "account_id": "ACC-", "customer_id": "CUST-"},
    "sys_b_loan_trans": {"loan_id": "F-B-", "account_id": "ACC-", "customer_id": "CUST-"},
}
ID_DIGITS = 12


def id_patterns(table: str, digits: int | Mapping[str, int] = ID_DIGITS) -> dict[str, str]:
    """The format of each id column, whole value and case-sensitive.

    ``digits`` is one number for all columns, or one per column (others keep ID_DIGITS).
    """
    count = (lambda c: digits) if isinstance(digits, int) else (lambda c: digits.get(c, ID_DIGITS))
    return {c: rf"^{prefix}[0-9]{{{count(c)}}}\z" for c, prefix in ID_PREFIXES[table].items()}


#: Accepted values.
TERM_PRODUCTS = ("TERM_LOAN",)
FACILITY_PRODUCTS = ("REVOLVER",)
CURATED_PRODUCTS = ("TERM_LOAN", "REVOLVER")
TERMS = (12, 24, 36, 48, 60)
RATE_MIN, RATE_MAX = Decimal("0.05"), Decimal("0.25")


def _c(name):
    return F.col(name)


def _pattern(column, pattern):
    return ck.expression(column, lambda: _c(column).rlike(pattern))


def _not_future():
    return ck.expression("origination_date", lambda: _c("origination_date") <= _c("batch_date"))


def _positive(column, strict=True):
    if strict:
        return ck.expression(column, lambda: _c(column) > 0)
    return ck.expression(column, lambda: _c(column) >= 0)


def product_rule(column: str):
    """Rate or term set for term loans and null for revolvers; any other product fails."""
    return ((_c("loan_product") == "TERM_LOAN") & _c(column).isNotNull()) | \
           ((_c("loan_product") == "REVOLVER") & _c(column).isNull())


def structured_suite(id_digits: int | Mapping[str, int] = ID_DIGITS) -> dict[str, list[ck.Check]]:
    """Structured checks; ``id_digits`` as in :func:`id_patterns`."""
    term_cols = ["loan_id", "account_id", "customer_id", "origination_date", "loan_product",
                 "loan_amount", "interest_rate", "term_months", "batch_date", "ingestion_ts"]
    sys_a = [ck.not_null(c) for c in term_cols] + [
        ck.unique("loan_id"),
        ck.accepted_values("loan_product", TERM_PRODUCTS),
        ck.accepted_values("term_months", TERMS),
        *(_pattern(c, p) for c, p in id_patterns("sys_a_loan_trans", id_digits).items()),
        _not_future(),
        _positive("loan_amount"),
        ck.expression("interest_rate", lambda: _c("interest_rate").between(RATE_MIN, RATE_MAX)),
    ]
    fac_cols = ["loan_id", "account_id", "customer_id", "origination_date", "loan_product",
                "loan_amount", "batch_date", "ingestion_ts"]
    sys_b = [ck.not_null(c) for c in fac_cols] + [
        ck.unique("loan_id"),
        ck.accepted_values("loan_product", FACILITY_PRODUCTS),
        *(_pattern(c, p) for c, p in id_patterns("sys_b_loan_trans", id_digits).items()),
        _not_future(),
        _positive("loan_amount"),
        ck.expression("term_months", lambda: _c("term_months").isNull()),
        ck.expression("interest_rate", lambda: _c("interest_rate").isNull()),
    ]
    customers = [
        ck.not_null("customer_id"), ck.not_null("customer_name"),
        ck.not_null("customer_industry", "warn"), ck.not_null("customer_country_cd"),
        ck.not_null("customer_state_cd", "warn"), ck.not_null("ingestion_ts"),
        ck.unique("customer_id"),
    ]
    return {"sys_a_loan_trans": sys_a, "sys_b_loan_trans": sys_b,
            "customer_demographics": customers}


def curated_suite(exposure_basis: str = "limit") -> dict[str, list[ck.Check]]:
    """Curated checks; under the drawn-amount basis exposure may be zero."""
    strict = exposure_basis == "limit"
    loans = [ck.not_null(c) for c in ("loan_id", "origination_date", "loan_product",
                                      "exposure_amount", "batch_date", "ingestion_ts")] + [
        ck.unique("loan_id"),
        ck.accepted_values("loan_product", CURATED_PRODUCTS),
        _not_future(),
        _positive("exposure_amount", strict),
        ck.expression("interest_rate", lambda: product_rule("interest_rate")),
        ck.expression("term_months", lambda: product_rule("term_months")),
    ]
    accounts = [ck.not_null(c) for c in ("account_id", "customer_id", "batch_date", "ingestion_ts")] + [
        ck.unique("account_id"),
        ck.relationships("customer_id", "tbl_customer", "customer_id"),
    ]
    customers = [
        ck.not_null("customer_id"), ck.not_null("customer_name"),
        ck.not_null("customer_industry", "warn"), ck.not_null("customer_country_cd"),
        ck.not_null("customer_state_cd", "warn"), ck.not_null("customer_country_name", "warn"),
        ck.not_null("customer_state_name", "warn"), ck.not_null("ingestion_ts"),
        ck.unique("customer_id"),
    ]
    bridge = [ck.not_null(c) for c in ("account_id", "loan_id", "origination_date",
                                       "batch_date", "ingestion_ts")] + [
        ck.relationships("account_id", "tbl_account", "account_id"),
        ck.relationships("loan_id", "tbl_loan", "loan_id"),
    ]
    report = [
        ck.not_null("origination_month"), ck.not_null("us_region"),
        ck.not_null("industry", "warn"), ck.not_null("loan_product"),
        ck.not_null("loan_count"), ck.not_null("total_exposure"), ck.not_null("avg_exposure"),
        ck.not_null("unique_customers"), ck.not_null("batch_date"), ck.not_null("ingestion_ts"),
        _positive("loan_count"), _positive("total_exposure", strict),
        _positive("avg_exposure", strict), _positive("unique_customers"),
    ]
    return {"tbl_loan": loans, "tbl_account": accounts, "tbl_customer": customers,
            "tbl_account_loan": bridge, "monthly_loan_sales": report}


def structured_report(tables: dict[str, DataFrame], id_digits: int | Mapping[str, int] = ID_DIGITS) -> DataFrame:
    return ck.run_checks(tables, structured_suite(id_digits))


def curated_report(tables: dict[str, DataFrame], exposure_basis: str = "limit") -> DataFrame:
    return ck.run_checks(tables, curated_suite(exposure_basis))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the two check reports, one SELECT per check.

def _nn(t, c, sev="error"):
    return f"SELECT '{t}', 'not_null:{c}', '{sev}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}"


def _uq(t, c):
    return (f"SELECT '{t}', 'unique:{c}', 'error', (SELECT count(*) FROM (SELECT {c} FROM {t} "
            f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))")


def _av(t, c, values):
    lst = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
    return (f"SELECT '{t}', 'accepted_values:{c}', 'error', count(DISTINCT {c}) "
            f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({lst})")


def _rel(t, c, parent, pc):
    return (f"SELECT '{t}', 'relationships:{c}', 'error', count(*) FROM {t} x "
            f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pc} = x.{c})")


def _ex(t, c, pred):
    return f"SELECT '{t}', 'expression:{c}', 'error', count(*) FILTER (WHERE NOT ({pred})) FROM {t}"


def _report_sql(selects: list[str], ctes: str) -> str:
    body = "\nUNION ALL ".join(selects)
    return f"""WITH {ctes},
checks(table_name, check_name, severity, failures) AS ({body})
SELECT table_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM checks"""


_PRODUCT_RULE_SQL = ("(loan_product = 'TERM_LOAN' AND {c} IS NOT NULL) OR "
                     "(loan_product = 'REVOLVER' AND {c} IS NULL)")

STRUCTURED_CHECKS_SQL = [
    *[_nn("sys_a_loan_trans", c) for c in ("loan_id", "account_id", "customer_id", "origination_date",
                                           "loan_product", "loan_amount", "interest_rate", "term_months",
                                           "batch_date", "ingestion_ts")],
    _uq("sys_a_loan_trans", "loan_id"),
    _av("sys_a_loan_trans", "loan_product", ["TERM_LOAN"]),
    _av("sys_a_loan_trans", "term_months", [12, 24, 36, 48, 60]),
    _ex("sys_a_loan_trans", "loan_id", "regexp_full_match(loan_id, 'L-A-[0-9]{12}')"),
    _ex("sys_a_loan_trans", "account_id", "regexp_full_match(account_id, 'ACC-[0-9]{12}')"),
    _ex("sys_a_loan_trans", "customer_id", "regexp_full_match(customer_id, 'CUST-[0-9]{12}')"),
    _ex("sys_a_loan_trans", "origination_date", "origination_date <= batch_date"),
    _ex("sys_a_loan_trans", "loan_amount", "loan_amount > 0"),
    _ex("sys_a_loan_trans", "interest_rate", "interest_rate BETWEEN 0.05 AND 0.25"),
    *[_nn("sys_b_loan_trans", c) for c in ("loan_id", "account_id", "customer_id", "origination_date",
                                           "loan_product", "loan_amount", "batch_date", "ingestion_ts")],
    _uq("sys_b_loan_trans", "loan_id"),
    _av("sys_b_loan_trans", "loan_product", ["REVOLVER"]),
    _ex("sys_b_loan_trans", "loan_id", "regexp_full_match(loan_id, 'F-B-[0-9]{12}')"),
    _ex("sys_b_loan_trans", "account_id", "regexp_full_match(account_id, 'ACC-[0-9]{12}')"),
    _ex("sys_b_loan_trans", "customer_id", "regexp_full_match(customer_id, 'CUST-[0-9]{12}')"),
    _ex("sys_b_loan_trans", "origination_date", "origination_date <= batch_date"),
    _ex("sys_b_loan_trans", "loan_amount", "loan_amount > 0"),
    _ex("sys_b_loan_trans", "term_months", "term_months IS NULL"),
    _ex("sys_b_loan_trans", "interest_rate", "interest_rate IS NULL"),
    _nn("customer_demographics", "customer_id"),
    _nn("customer_demographics", "customer_name"),
    _nn("customer_demographics", "customer_industry", "warn"),
    _nn("customer_demographics", "customer_country_cd"),
    _nn("customer_demographics", "customer_state_cd", "warn"),
    _nn("customer_demographics", "ingestion_ts"),
    _uq("customer_demographics", "customer_id"),
]

CURATED_CHECKS_SQL = [
    *[_nn("tbl_loan", c) for c in ("loan_id", "origination_date", "loan_product", "exposure_amount",
                                   "batch_date", "ingestion_ts")],
    _uq("tbl_loan", "loan_id"),
    _av("tbl_loan", "loan_product", ["TERM_LOAN", "REVOLVER"]),
    _ex("tbl_loan", "origination_date", "origination_date <= batch_date"),
    _ex("tbl_loan", "exposure_amount", "exposure_amount > 0"),
    _ex("tbl_loan", "interest_rate", _PRODUCT_RULE_SQL.format(c="interest_rate")),
    _ex("tbl_loan", "term_months", _PRODUCT_RULE_SQL.format(c="term_months")),
    *[_nn("tbl_account", c) for c in ("account_id", "customer_id", "batch_date", "ingestion_ts")],
    _uq("tbl_account", "account_id"),
    _rel("tbl_account", "customer_id", "tbl_customer", "customer_id"),
    _nn("tbl_customer", "customer_id"), _nn("tbl_customer", "customer_name"),
    _nn("tbl_customer", "customer_industry", "warn"), _nn("tbl_customer", "customer_country_cd"),
    _nn("tbl_customer", "customer_state_cd", "warn"), _nn("tbl_customer", "customer_country_name", "warn"),
    _nn("tbl_customer", "customer_state_name", "warn"), _nn("tbl_customer", "ingestion_ts"),
    _uq("tbl_customer", "customer_id"),
    *[_nn("tbl_account_loan", c) for c in ("account_id", "loan_id", "origination_date", "batch_date",
                                           "ingestion_ts")],
    _rel("tbl_account_loan", "account_id", "tbl_account", "account_id"),
    _rel("tbl_account_loan", "loan_id", "tbl_loan", "loan_id"),
    *[_nn("monthly_loan_sales", c, "warn" if c == "industry" else "error")
      for c in ("origination_month", "us_region", "industry", "loan_product", "loan_count",
                "total_exposure", "avg_exposure", "unique_customers", "batch_date", "ingestion_ts")],
    *[_ex("monthly_loan_sales", c, f"{c} > 0")
      for c in ("loan_count", "total_exposure", "avg_exposure", "unique_customers")],
]

STRUCTURED_DQ_REPORT_SQL = _report_sql(STRUCTURED_CHECKS_SQL, report_plan.REPORT_CTES)
CURATED_DQ_REPORT_SQL = _report_sql(CURATED_CHECKS_SQL, report_plan.REPORT_CTES)

DQ_GATE_SQL = f"""WITH {report_plan.REPORT_CTES},
s(table_name, check_name, severity, failures) AS ({chr(10).join(['UNION ALL ' + x if i else x for i, x in enumerate(STRUCTURED_CHECKS_SQL)])}),
c(table_name, check_name, severity, failures) AS ({chr(10).join(['UNION ALL ' + x if i else x for i, x in enumerate(CURATED_CHECKS_SQL)])}),
graded AS (
  SELECT 'structured' AS layer, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM s
  UNION ALL
  SELECT 'curated', CASE WHEN failures = 0 THEN 'pass' ELSE severity END FROM c)
SELECT layer, count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'warn') AS warnings,
       count(*) FILTER (WHERE status = 'pass') AS passed,
       count(*) FILTER (WHERE status = 'error') = 0 AS open
FROM graded GROUP BY layer"""
