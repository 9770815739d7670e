"""Row-level findings behind the checks: which rows break which rule.

Where a check in the report only counts failures, these jobs list the
offending rows (or values) so they can be fixed at the source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.operators.compare import unmatched_rows
from loanmart.plans import quality, report


def _rules(df: DataFrame, keep: list[str], rules: dict[str, F.Column]) -> DataFrame:
    """One row per (row, broken rule); a rule whose condition is null is not broken."""
    entries = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return (df.select(*keep, F.explode(F.array_compact(F.array(*entries))).alias("rule")))


def accepted_values_violations(term: DataFrame, facility: DataFrame) -> DataFrame:
    """Distinct unexpected product and term values, with the rows carrying each."""
    def bad(df, table, column, allowed):
        c = F.col(column)
        return (df.where(c.isNotNull() & ~c.isin(*allowed))
                .groupBy(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         c.cast("string").alias("bad_value"))
                .agg(F.count(F.lit(1)).alias("rows")))
    return (bad(term, "sys_a_loan_trans", "loan_product", quality.TERM_PRODUCTS)
            .unionByName(bad(term, "sys_a_loan_trans", "term_months", quality.TERMS))
            .unionByName(bad(facility, "sys_b_loan_trans", "loan_product", quality.FACILITY_PRODUCTS)))


def id_format_violations(term: DataFrame, facility: DataFrame,
                         id_digits: int | Mapping[str, int] = quality.ID_DIGITS) -> DataFrame:
    """Loan, account and customer ids breaking their format (nulls pass)."""
    def bad(df, table):
        entries = [F.when(F.col(c).isNotNull() & ~F.col(c).rlike(p),
                          F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                   for c, p in quality.id_patterns(table, id_digits).items()]
        return df.select(F.lit(table).alias("table_name"), "loan_id",
                         F.inline(F.array_compact(F.array(*entries))))
    return bad(term, "sys_a_loan_trans").unionByName(bad(facility, "sys_b_loan_trans"))


def loan_value_rule_violations(term: DataFrame) -> DataFrame:
    c = F.col
    return _rules(term, ["loan_id"], {
        "future_date": c("origination_date") > c("batch_date"),
        "amount": c("loan_amount") <= 0,
        "rate": (c("interest_rate") < quality.RATE_MIN) | (c("interest_rate") > quality.RATE_MAX),
        "term": ~c("term_months").isin(*quality.TERMS),
    })


def facility_value_rule_violations(facility: DataFrame) -> DataFrame:
    c = F.col
    return _rules(facility, ["loan_id"], {
        "future_date": c("origination_date") > c("batch_date"),
        "amount": c("loan_amount") <= 0,
        "term_set": c("term_months").isNotNull(),
        "rate_set": c("interest_rate").isNotNull(),
    })


def utilization_bounds_violations(facility: DataFrame) -> DataFrame:
    c = F.col
    return _rules(facility, ["loan_id", "utilized_amount", "loan_amount"], {
        "missing": c("utilized_amount").isNull(),
        "negative": c("utilized_amount") < 0,
        "over_limit": c("utilized_amount") > c("loan_amount"),
    }).select("loan_id", "rule", "utilized_amount", "loan_amount")


def curated_loan_rule_violations(loans: DataFrame) -> DataFrame:
    c = F.col
    return _rules(loans, ["loan_id", "loan_product"], {
        "exposure": c("exposure_amount") <= 0,
        "rate": ~quality.product_rule("interest_rate"),
        "term": ~quality.product_rule("term_months"),
    })


def report_check_violations(report_df: DataFrame) -> DataFrame:
    """Report groups failing the report's own checks, with the sorted failed names."""
    keys = ["origination_month", "us_region", "industry", "loan_product"]
    measures = ["loan_count", "total_exposure", "avg_exposure", "unique_customers"]
    entries = [F.when(F.col(k).isNull(), F.lit(f"not_null:{k}")) for k in keys + measures] + \
              [F.when(F.col(m) <= 0, F.lit(f"positive:{m}")) for m in measures]
    failed = F.array_sort(F.array_compact(F.array(*entries)))
    return (report_df.select(*keys, failed.alias("failed"))
            .where(F.size("failed") > 0))


def one_term_loan_per_account(term: DataFrame) -> DataFrame:
    return (term.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.count_distinct("loan_id").alias("term_loans"))
            .where(F.col("term_loans") > 1))


def orphan_account_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    owned = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    return owned.join(customers.select("customer_id"), "customer_id", "left_anti") \
        .select("account_id", "customer_id")


def duplicate_loan_keys(tagged: DataFrame) -> DataFrame:
    """Loan ids occurring more than once in the curated loan table, with their feeds."""
    return (tagged.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.max(F.col("source_system") == schemas.SOURCE_SYSTEMS["term"]).alias("in_term_feed"),
        F.max(F.col("source_system") == schemas.SOURCE_SYSTEMS["facility"]).alias("in_facility_feed"),
    ).where(F.col("occurrences") > 1))


def account_loan_composite_unique(bridge: DataFrame) -> DataFrame:
    return (bridge.where(F.col("account_id").isNotNull() & F.col("loan_id").isNotNull())
            .groupBy("account_id", "loan_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def customer_required_field_violations(customers: DataFrame) -> DataFrame:
    """Per delivered record and missing field: required ('error') or expected ('warn')."""
    fields = {"customer_name": "error", "customer_country_cd": "error",
              "customer_industry": "warn", "customer_state_cd": "warn"}
    entries = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                  F.lit(s).alias("severity")))
               for c, s in fields.items()]
    return customers.select("customer_id", "batch_date",
                            F.inline(F.array_compact(F.array(*entries))))


def geo_code_violations(customers: DataFrame, countries: DataFrame, states: DataFrame,
                        home_country: str) -> DataFrame:
    """Unknown country codes, and home-country state codes that are not home states."""
    known_countries = countries.select(F.col("country_cd").alias("k_country")).distinct()
    home_states = (states.where(F.col("country_cd") == home_country)
                   .select(F.col("state_cd").alias("k_state")).distinct())
    c = customers
    unknown_country = (c.where(F.col("customer_country_cd").isNotNull())
                       .join(known_countries, F.col("customer_country_cd") == F.col("k_country"), "left_anti")
                       .select("customer_id", F.lit("unknown_country").alias("rule"),
                               F.col("customer_country_cd").alias("value")))
    unknown_state = (c.where((F.col("customer_country_cd") == home_country)
                             & F.col("customer_state_cd").isNotNull())
                     .join(home_states, F.col("customer_state_cd") == F.col("k_state"), "left_anti")
                     .select("customer_id", F.lit("unknown_state").alias("rule"),
                             F.col("customer_state_cd").alias("value")))
    return unknown_country.unionByName(unknown_state)


def home_customer_missing_state(customers: DataFrame, home_country: str) -> DataFrame:
    return (customers.where((F.col("customer_country_cd") == home_country)
                            & F.col("customer_state_cd").isNull())
            .select("customer_id", "customer_name"))


def layer_completeness(loans_union: DataFrame, tbl_loan: DataFrame, tbl_customer: DataFrame,
                       bridge: DataFrame) -> DataFrame:
    """Structured keys that fail to reach their curated tables."""
    loan_keys = loans_union.select(F.col("loan_id").alias("key_value")).distinct()
    missing_loans = loan_keys.join(tbl_loan.select(F.col("loan_id").alias("key_value")),
                                   "key_value", "left_anti")
    cust_keys = (loans_union.where(F.col("customer_id").isNotNull())
                 .select(F.col("customer_id").alias("key_value")).distinct())
    missing_customers = cust_keys.join(tbl_customer.select(F.col("customer_id").alias("key_value")),
                                       "key_value", "left_anti")
    pairs = loans_union.where(F.col("account_id").isNotNull()).select("account_id", "loan_id").distinct()
    missing_pairs = pairs.join(bridge.select("account_id", "loan_id"), ["account_id", "loan_id"],
                               "left_anti")
    return (missing_loans.select(F.lit("loan").alias("check_name"), "key_value")
            .unionByName(missing_customers.select(F.lit("customer").alias("check_name"), "key_value"))
            .unionByName(missing_pairs.select(
                F.lit("account_loan").alias("check_name"),
                F.concat_ws("|", "account_id", "loan_id").alias("key_value"))))


def layer_row_differences(loans_union: DataFrame, tbl_loan: DataFrame, bridge: DataFrame) -> DataFrame:
    """Rows of the loan table and the bridge that the structured layer doesn't hold, or holds more or less often.

    None as long as both curated tables were built from the structured tables as
    they stand now. The loan table is compared with credit limits as exposure.
    """
    held = loans_union.withColumn("exposure_amount", F.col("loan_amount"))
    parts = [unmatched_rows(held.select(*columns), table.select(*columns), ["loan_id"]).withColumn("table_name", F.lit(name))
             for name, table, columns in (("tbl_loan", tbl_loan, schemas.TBL_LOAN_COLUMNS),
                                          ("tbl_account_loan", bridge, schemas.TBL_ACCOUNT_LOAN_COLUMNS))]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(
        "table_name", "loan_id", "account_id", "origination_date", "loan_product", "exposure_amount", "batch_date",
        F.col("left_copies").alias("structured_rows"), F.col("right_copies").alias("curated_rows"))


def account_derivation_check(accounts: DataFrame, loans_union: DataFrame) -> DataFrame:
    master = accounts.select(F.col("account_id").alias("m"))
    named = loans_union.where(F.col("account_id").isNotNull()).select(F.col("account_id").alias("n")).distinct()
    joined = master.join(named, master["m"] == named["n"], "full_outer")
    return (joined.where(F.col("m").isNull() | F.col("n").isNull())
            .select(F.coalesce("m", "n").alias("account_id"),
                    F.when(F.col("n").isNull(), F.lit("no_current_loan"))
                    .otherwise(F.lit("not_derived")).alias("issue")))


def loan_lineage_check(loans: DataFrame, bridge: DataFrame, accounts: DataFrame,
                       customers: DataFrame) -> DataFrame:
    j = report.joined_loans(loans, bridge, accounts, customers)
    per_loan = j.groupBy("loan_id").agg(
        F.max(F.col("account_id").isNotNull()).alias("has_account"),
        F.max(F.col("customer_id").isNotNull()).alias("has_customer"))
    return (per_loan.where(~F.col("has_customer"))
            .select("loan_id", F.when(~F.col("has_account"), F.lit("account"))
                    .otherwise(F.lit("customer")).alias("broken_link")))


def account_owner_conflicts(loans_union: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose current loan rows name more than one customer."""
    pairs = (loans_union.where(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
             .select("account_id", "customer_id").distinct())
    counted = pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("owner_count"))
    conflicted = counted.where(F.col("owner_count") > 1)
    listed = (pairs.join(conflicted.select("account_id"), "account_id", "left_semi")
              .groupBy("account_id").agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids")))
    chosen = accounts.select("account_id", F.col("customer_id").alias("chosen_customer_id"))
    return (conflicted.join(listed, "account_id").join(chosen, "account_id", "left")
            .select("account_id", "owner_count", "customer_ids", "chosen_customer_id"))


def customer_mismatch_on_loans(loans_union: DataFrame, accounts: DataFrame) -> DataFrame:
    master = accounts.select(F.col("account_id").alias("m_account"),
                             F.col("customer_id").alias("account_customer_id"))
    j = loans_union.join(master, loans_union["account_id"] == master["m_account"], "inner")
    return (j.where(~F.col("customer_id").eqNullSafe(F.col("account_customer_id")))
            .select("source_system", "loan_id", F.col("customer_id").alias("loan_customer_id"),
                    "account_customer_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_C = report.REPORT_CTES

ACCEPTED_VALUES_VIOLATIONS_SQL = f"""WITH {_C}
SELECT 'sys_a_loan_trans' AS table_name, 'loan_product' AS column_name, loan_product AS bad_value, count(*) AS rows
FROM sys_a_loan_trans WHERE loan_product IS NOT NULL AND loan_product <> 'TERM_LOAN' GROUP BY ALL
UNION ALL
SELECT 'sys_a_loan_trans', 'term_months', CAST(term_months AS VARCHAR), count(*)
FROM sys_a_loan_trans WHERE term_months IS NOT NULL AND term_months NOT IN (12, 24, 36, 48, 60) GROUP BY ALL
UNION ALL
SELECT 'sys_b_loan_trans', 'loan_product', loan_product, count(*)
FROM sys_b_loan_trans WHERE loan_product IS NOT NULL AND loan_product <> 'REVOLVER' GROUP BY ALL"""


def _id_sql(table, loan_pat):
    parts = []
    for col, pat in (("loan_id", loan_pat), ("account_id", "ACC-[0-9]{12}"), ("customer_id", "CUST-[0-9]{12}")):
        parts.append(f"SELECT '{table}' AS table_name, loan_id, '{col}' AS column_name, {col} AS value "
                     f"FROM {table} WHERE {col} IS NOT NULL AND NOT regexp_full_match({col}, '{pat}')")
    return "\nUNION ALL ".join(parts)


ID_FORMAT_VIOLATIONS_SQL = f"""WITH {_C}
{_id_sql('sys_a_loan_trans', 'L-A-[0-9]{12}')}
UNION ALL {_id_sql('sys_b_loan_trans', 'F-B-[0-9]{12}')}"""

LOAN_VALUE_RULE_VIOLATIONS_SQL = f"""WITH {_C}
SELECT loan_id, 'future_date' AS rule FROM sys_a_loan_trans WHERE origination_date > batch_date
UNION ALL SELECT loan_id, 'amount' FROM sys_a_loan_trans WHERE loan_amount <= 0
UNION ALL SELECT loan_id, 'rate' FROM sys_a_loan_trans WHERE interest_rate < 0.05 OR interest_rate > 0.25
UNION ALL SELECT loan_id, 'term' FROM sys_a_loan_trans WHERE term_months NOT IN (12, 24, 36, 48, 60)"""

FACILITY_VALUE_RULE_VIOLATIONS_SQL = f"""WITH {_C}
SELECT loan_id, 'future_date' AS rule FROM sys_b_loan_trans WHERE origination_date > batch_date
UNION ALL SELECT loan_id, 'amount' FROM sys_b_loan_trans WHERE loan_amount <= 0
UNION ALL SELECT loan_id, 'term_set' FROM sys_b_loan_trans WHERE term_months IS NOT NULL
UNION ALL SELECT loan_id, 'rate_set' FROM sys_b_loan_trans WHERE interest_rate IS NOT NULL"""

UTILIZATION_BOUNDS_VIOLATIONS_SQL = f"""WITH {_C}
SELECT loan_id, 'missing' AS rule, utilized_amount, loan_amount FROM sys_b_loan_trans WHERE utilized_amount IS NULL
UNION ALL SELECT loan_id, 'negative', utilized_amount, loan_amount FROM sys_b_loan_trans WHERE utilized_amount < 0
UNION ALL SELECT loan_id, 'over_limit', utilized_amount, loan_amount FROM sys_b_loan_trans WHERE utilized_amount > loan_amount"""

CURATED_LOAN_RULE_VIOLATIONS_SQL = f"""WITH {_C}
SELECT loan_id, loan_product, 'exposure' AS rule FROM tbl_loan WHERE exposure_amount <= 0
UNION ALL SELECT loan_id, loan_product, 'rate' FROM tbl_loan
  WHERE NOT ((loan_product = 'TERM_LOAN' AND interest_rate IS NOT NULL) OR (loan_product = 'REVOLVER' AND interest_rate IS NULL))
UNION ALL SELECT loan_id, loan_product, 'term' FROM tbl_loan
  WHERE NOT ((loan_product = 'TERM_LOAN' AND term_months IS NOT NULL) OR (loan_product = 'REVOLVER' AND term_months IS NULL))"""

REPORT_CHECK_VIOLATIONS_SQL = f"""WITH {_C},
f AS (
  SELECT origination_month, us_region, industry, loan_product,
    list_sort(list_filter([
      CASE WHEN origination_month IS NULL THEN 'not_null:origination_month' END,
      CASE WHEN us_region IS NULL THEN 'not_null:us_region' END,
      CASE WHEN industry IS NULL THEN 'not_null:industry' END,
      CASE WHEN loan_product IS NULL THEN 'not_null:loan_product' END,
      CASE WHEN loan_count IS NULL THEN 'not_null:loan_count' END,
      CASE WHEN total_exposure IS NULL THEN 'not_null:total_exposure' END,
      CASE WHEN avg_exposure IS NULL THEN 'not_null:avg_exposure' END,
      CASE WHEN unique_customers IS NULL THEN 'not_null:unique_customers' END,
      CASE WHEN loan_count <= 0 THEN 'positive:loan_count' END,
      CASE WHEN total_exposure <= 0 THEN 'positive:total_exposure' END,
      CASE WHEN avg_exposure <= 0 THEN 'positive:avg_exposure' END,
      CASE WHEN unique_customers <= 0 THEN 'positive:unique_customers' END], lambda x: x IS NOT NULL)) AS failed
  FROM monthly_loan_sales)
SELECT * FROM f WHERE len(failed) > 0"""

ONE_TERM_LOAN_PER_ACCOUNT_SQL = f"""WITH {_C}
SELECT account_id, count(DISTINCT loan_id) AS term_loans FROM sys_a_loan_trans
WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(DISTINCT loan_id) > 1"""

ORPHAN_ACCOUNT_OWNERS_SQL = f"""WITH {_C}
SELECT account_id, customer_id FROM tbl_account a
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tbl_customer c WHERE c.customer_id = a.customer_id)"""

DUPLICATE_LOAN_KEYS_SQL = f"""WITH {_C},
t AS (SELECT 'loan_sys_a' AS s, loan_id FROM sys_a_loan_trans UNION ALL SELECT 'loan_sys_b', loan_id FROM sys_b_loan_trans)
SELECT loan_id, count(*) AS occurrences, bool_or(s = 'loan_sys_a') AS in_term_feed, bool_or(s = 'loan_sys_b') AS in_facility_feed
FROM t GROUP BY loan_id HAVING count(*) > 1"""

ACCOUNT_LOAN_COMPOSITE_UNIQUE_SQL = f"""WITH {_C}
SELECT account_id, loan_id, count(*) AS occurrences FROM tbl_account_loan
WHERE account_id IS NOT NULL AND loan_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CUSTOMER_REQUIRED_FIELD_VIOLATIONS_SQL = f"""WITH {_C}
SELECT customer_id, batch_date, 'customer_name' AS column_name, 'error' AS severity FROM customer_demographics WHERE customer_name IS NULL
UNION ALL SELECT customer_id, batch_date, 'customer_country_cd', 'error' FROM customer_demographics WHERE customer_country_cd IS NULL
UNION ALL SELECT customer_id, batch_date, 'customer_industry', 'warn' FROM customer_demographics WHERE customer_industry IS NULL
UNION ALL SELECT customer_id, batch_date, 'customer_state_cd', 'warn' FROM customer_demographics WHERE customer_state_cd IS NULL"""

GEO_CODE_VIOLATIONS_SQL = f"""WITH {_C}
SELECT customer_id, 'unknown_country' AS rule, customer_country_cd AS value FROM tbl_customer c
WHERE customer_country_cd IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country_lookup k WHERE k.country_cd = c.customer_country_cd)
UNION ALL
SELECT customer_id, 'unknown_state', customer_state_cd FROM tbl_customer c
WHERE customer_country_cd = 'NR' AND customer_state_cd IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_lookup s WHERE s.country_cd = 'NR' AND s.state_cd = c.customer_state_cd)"""

HOME_CUSTOMER_MISSING_STATE_SQL = f"""WITH {_C}
SELECT customer_id, customer_name FROM tbl_customer WHERE customer_country_cd = 'NR' AND customer_state_cd IS NULL"""

_UNION_SQL = """(SELECT 'loan_sys_a' AS source_system, loan_id, account_id, customer_id FROM sys_a_loan_trans
  UNION ALL SELECT 'loan_sys_b', loan_id, account_id, customer_id FROM sys_b_loan_trans)"""

LAYER_COMPLETENESS_SQL = f"""WITH {_C}, u AS {_UNION_SQL}
SELECT DISTINCT 'loan' AS check_name, loan_id AS key_value FROM u WHERE loan_id NOT IN (SELECT loan_id FROM tbl_loan)
UNION ALL
SELECT DISTINCT 'customer', customer_id FROM u
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tbl_customer c WHERE c.customer_id = u.customer_id)
UNION ALL
SELECT DISTINCT 'account_loan', account_id || '|' || loan_id FROM u
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tbl_account_loan b WHERE b.account_id = u.account_id AND b.loan_id = u.loan_id)"""

ACCOUNT_DERIVATION_CHECK_SQL = f"""WITH {_C}, u AS {_UNION_SQL},
n AS (SELECT DISTINCT account_id FROM u WHERE account_id IS NOT NULL)
SELECT account_id, 'no_current_loan' AS issue FROM tbl_account WHERE account_id NOT IN (SELECT account_id FROM n)
UNION ALL
SELECT account_id, 'not_derived' FROM n WHERE account_id NOT IN (SELECT account_id FROM tbl_account)"""

LOAN_LINEAGE_CHECK_SQL = f"""WITH {_C}
SELECT loan_id, if(count(account_id) = 0, 'account', 'customer') AS broken_link
FROM loan_paths WHERE loan_id IN (SELECT loan_id FROM tbl_loan) GROUP BY loan_id HAVING count(customer_id) = 0"""

ACCOUNT_OWNER_CONFLICTS_SQL = f"""WITH {_C}, u AS {_UNION_SQL},
p AS (SELECT DISTINCT account_id, customer_id FROM u WHERE account_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT p.account_id, count(*) AS owner_count, list_sort(list(p.customer_id)) AS customer_ids,
       any_value(a.customer_id) AS chosen_customer_id
FROM p LEFT JOIN tbl_account a ON a.account_id = p.account_id
GROUP BY p.account_id HAVING count(*) > 1"""

CUSTOMER_MISMATCH_ON_LOANS_SQL = f"""WITH {_C}, u AS {_UNION_SQL}
SELECT u.source_system, u.loan_id, u.customer_id AS loan_customer_id, a.customer_id AS account_customer_id
FROM u JOIN tbl_account a ON u.account_id = a.account_id
WHERE u.customer_id IS DISTINCT FROM a.customer_id"""
