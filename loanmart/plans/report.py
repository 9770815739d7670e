"""The monthly lending report and the views built on the same join chain.

Each curated loan row is left-joined to its bridge rows, those to the
account master and that to the customer master; unmatched rows survive with
null attributes, and a loan reaching several bridge rows is counted once per
joined row in sums (fan-out), once in distinct counts.

Plan: accounts and customers are one row per key, so they are joined first
into a per-account dimension (account -> owner's customer id, state and
industry). The bridge takes its columns from there, and the loans are joined
last: rows of one loan then lie together, so loans are counted once per group
without another shuffle of all rows. AQE splits a skewed account partition and
broadcasts the dimension when it is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.plans import curated

#: Size of the approximate distinct-count sketches (DataSketches HLL, 2**14 slots):
#: about 0.8% standard error on large groups. Small groups stay in the sketch's
#: exact coupon list, so they are counted exactly (bar 26-bit hash collisions).
SKETCH_LG_K = 14


def account_dimension(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account: the owner as found in the customer master, and its state and industry."""
    c = customers.select(
        F.col("customer_id").alias("dim_customer_id"),
        F.col("customer_state_cd").alias("dim_state"),
        F.col("customer_industry").alias("dim_industry"))
    a = accounts.select(F.col("account_id").alias("dim_account_id"),
                        F.col("customer_id").alias("owner_id"))
    return (a.join(c, a["owner_id"] == c["dim_customer_id"], "left")
            .select("dim_account_id", "dim_customer_id", "dim_state", "dim_industry"))


def joined_loans(loans: DataFrame, bridge: DataFrame, accounts: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """Loan rows through bridge, account and customer, all left joins.

    Columns: the loan's columns, ``account_id`` (the master's, null when the
    bridge row's account is not in it), ``customer_id``, ``customer_state_cd``
    and ``customer_industry`` (the customer master's).
    """
    b = bridge.select(F.col("loan_id").alias("br_loan_id"), F.col("account_id").alias("br_account_id"))
    dim = account_dimension(accounts, customers)
    owned = b.join(dim, b["br_account_id"] == dim["dim_account_id"], "left").drop("br_account_id")
    out = loans.join(owned, loans["loan_id"] == owned["br_loan_id"], "left")
    return out.select(
        *loans.columns,
        F.col("dim_account_id").alias("account_id"),
        F.col("dim_customer_id").alias("customer_id"),
        F.col("dim_state").alias("customer_state_cd"),
        F.col("dim_industry").alias("customer_industry"),
    )


def _by_end(df: DataFrame) -> DataFrame:
    """``df`` with reversed loan ids, for joins and counts: ids begin alike, and sorting them by their ends is faster."""
    return df.withColumn("loan_id", F.reverse("loan_id"))


def _loans_by(joined: DataFrame, group: list[str], member: str, *measures: Column) -> DataFrame:
    """Per ``group`` and ``member`` value: ``measures``, and ``loans``, which add up to the group's distinct loans.

    A loan counts in one of its rows of a group. Further grouping by ``group``
    alone counts distinct members as well, so rows are not copied for either count.
    """
    in_group = Window.partitionBy("loan_id", *group).orderBy("loan_id")
    first = F.col("loan_id").isNotNull() & (F.row_number().over(in_group) == 1)
    return joined.withColumn("counts", first).groupBy(*group, member).agg(F.count_if("counts").alias("loans"), *measures)


def monthly_loan_sales(loans: DataFrame, bridge: DataFrame, accounts: DataFrame,
                       customers: DataFrame, report_ts: dt.datetime,
                       approximate: bool = False) -> DataFrame:
    """Loans, exposure and borrowers by origination month, state, industry and product.

    ``report_ts`` is the run's timestamp, stamped as ``ingestion_ts`` (never
    the wall clock). ``approximate`` swaps the two distinct counts for HLL
    sketches: one mergeable sketch per group, built map-side, instead of the
    shuffle of a row per group and customer that exact distinct counts need.
    """
    group = ["origination_month", "us_region", "industry", "loan_product"]
    j = joined_loans(_by_end(loans), _by_end(bridge), accounts, customers).select(
        F.trunc("origination_date", "month").alias("origination_month"), F.col("customer_state_cd").alias("us_region"),
        F.col("customer_industry").alias("industry"), "loan_product", "loan_id", "customer_id", "exposure_amount", "batch_date")
    measures = [F.sum("exposure_amount").alias("total_exposure"), F.count("exposure_amount").alias("exposures"),
                F.max("batch_date").alias("batch_date")]
    if approximate:
        estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))
        totals = j.groupBy(*group).agg(estimate("loan_id").alias("loan_count"), estimate("customer_id").alias("unique_customers"),
                                       *measures)
    else:
        per_customer = _loans_by(j, group, "customer_id", *measures)
        totals = per_customer.groupBy(*group).agg(
            F.sum("loans").alias("loan_count"), F.count("customer_id").alias("unique_customers"),
            F.sum("total_exposure").cast(per_customer.schema["total_exposure"].dataType).alias("total_exposure"),
            F.sum("exposures").alias("exposures"), F.max("batch_date").alias("batch_date"))
    report = totals.withColumns({
        "avg_exposure": F.when(F.col("exposures") > 0, F.col("total_exposure").cast("double") / F.col("exposures")),
        "ingestion_ts": F.lit(report_ts).cast("timestamp_ntz")})
    return report.select(*schemas.REPORT_COLUMNS).orderBy(
        F.col("origination_month").desc(), F.col("total_exposure").desc())


def exposure_per_customer(loans: DataFrame, bridge: DataFrame, accounts: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Loans, accounts and exposure per account owner (the customer master's id).

    Loans reaching no customer form one group with a null id.
    """
    per_account = _loans_by(joined_loans(_by_end(loans), _by_end(bridge), accounts, customers), ["customer_id"], "account_id",
                            F.sum("exposure_amount").alias("exposure"))
    return per_account.groupBy("customer_id").agg(
        F.sum("loans").alias("loan_count"),
        F.count("account_id").alias("account_count"),
        F.sum("exposure").cast(per_account.schema["exposure"].dataType).alias("total_exposure"))


def customer_exposure_rollup(per_customer: DataFrame) -> DataFrame:
    """Exposure concentration: :func:`exposure_per_customer` with each owner's share of the portfolio.

    ``per_customer`` is read twice, so it should be stored. The portfolio total
    is a scalar subquery, not a window over all rows, so no single task sees the
    whole result.
    """
    grand = per_customer.agg(F.sum("total_exposure")).scalar()
    return per_customer.withColumn(
        "portfolio_share",
        F.try_divide(F.col("total_exposure").cast("double"), grand.cast("double")))


def exposure_reconciliation(loans: DataFrame, report: DataFrame) -> DataFrame:
    """Exposure per (month, product) in the loan table against the report."""
    month = F.trunc("origination_date", "month")
    left = loans.groupBy(month.alias("m"), F.col("loan_product").alias("p")) \
        .agg(F.sum("exposure_amount").alias("loan_total"))
    right = report.groupBy(F.col("origination_month").alias("rm"), F.col("loan_product").alias("rp")) \
        .agg(F.sum("total_exposure").alias("report_total"))
    joined = left.join(right, left["m"].eqNullSafe(right["rm"]) & left["p"].eqNullSafe(right["rp"]),
                       "full_outer")
    return joined.select(
        F.coalesce("m", "rm").alias("origination_month"),
        F.coalesce("p", "rp").alias("loan_product"),
        F.col("loan_total").cast("decimal(25,2)").alias("loan_total"),
        F.col("report_total").cast("decimal(25,2)").alias("report_total"),
        F.col("loan_total").eqNullSafe(F.col("report_total")).alias("matches"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the report by how many ways lead from a loan to a borrower.

LOAN_PATHS_SQL = """borrower_of AS (
  SELECT account_id, m.* FROM tbl_account LEFT JOIN tbl_customer m USING (customer_id)),
loan_paths AS (
  SELECT b.loan_id, o.account_id, o.customer_id, o.customer_state_cd, o.customer_industry, count(*) AS ways
  FROM tbl_account_loan b LEFT JOIN borrower_of o USING (account_id) GROUP BY ALL
  UNION ALL
  SELECT DISTINCT loan_id, NULL, NULL, NULL, NULL, 1 FROM tbl_loan
  WHERE loan_id NOT IN (SELECT loan_id FROM tbl_account_loan))"""


def _report_sql(loan_table: str) -> str:
    return f"""
WITH credited AS (
  SELECT p.*, x.origination_date, x.loan_product, x.exposure_amount, x.batch_date FROM loan_paths p JOIN {loan_table} x USING (loan_id))
SELECT CAST(date_trunc('month', origination_date) AS DATE) AS origination_month, customer_state_cd AS us_region,
       customer_industry AS industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       CAST(sum(ways * exposure_amount) AS DECIMAL(25,2)) AS total_exposure,
       CAST(sum(ways * exposure_amount) AS DOUBLE) / sum(ways) FILTER (exposure_amount IS NOT NULL) AS avg_exposure,
       count(DISTINCT customer_id) AS unique_customers, max(batch_date) AS batch_date,
       TIMESTAMP '2026-01-01 00:00:00' AS ingestion_ts
FROM credited GROUP BY ALL"""


REPORT_CTES = f"""{curated.CURATED_CTES},
{LOAN_PATHS_SQL},
monthly_loan_sales AS ({_report_sql('tbl_loan')}),
monthly_loan_sales_utilized AS ({_report_sql('tbl_loan_utilized')})"""

MONTHLY_LOAN_SALES_SQL = f"WITH {REPORT_CTES} SELECT * FROM monthly_loan_sales"
MONTHLY_LOAN_SALES_UTILIZED_SQL = f"WITH {REPORT_CTES} SELECT * FROM monthly_loan_sales_utilized"

CUSTOMER_EXPOSURE_ROLLUP_SQL = f"""WITH {REPORT_CTES},
per_customer AS (
  SELECT customer_id, count(DISTINCT loan_id) AS loan_count, count(DISTINCT account_id) AS account_count,
         CAST(sum(ways * exposure_amount) AS DECIMAL(25,2)) AS total_exposure
  FROM loan_paths JOIN tbl_loan USING (loan_id) GROUP BY customer_id)
SELECT *, CAST(total_exposure AS DOUBLE) / CAST((SELECT sum(total_exposure) FROM per_customer) AS DOUBLE) AS portfolio_share
FROM per_customer"""

EXPOSURE_RECONCILIATION_SQL = f"""WITH {REPORT_CTES},
l AS (SELECT CAST(date_trunc('month', origination_date) AS DATE) AS m, loan_product AS p,
             CAST(sum(exposure_amount) AS DECIMAL(25,2)) AS t FROM tbl_loan GROUP BY ALL),
r AS (SELECT origination_month AS m, loan_product AS p, CAST(sum(total_exposure) AS DECIMAL(25,2)) AS t
      FROM monthly_loan_sales GROUP BY ALL)
SELECT coalesce(l.m, r.m) AS origination_month, coalesce(l.p, r.p) AS loan_product,
       l.t AS loan_total, r.t AS report_total, (l.t IS NOT DISTINCT FROM r.t) AS matches
FROM l FULL OUTER JOIN r ON l.m IS NOT DISTINCT FROM r.m AND l.p IS NOT DISTINCT FROM r.p"""


def top_customers_by_exposure(rollup: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` borrowers with the largest exposure (ties by id), ranked.

    The limit is the report itself: Spark keeps a per-partition top ``k`` and
    merges them, so no task sorts the whole rollup.
    """
    top = (rollup.where(F.col("customer_id").isNotNull())
           .orderBy(F.col("total_exposure").desc_nulls_last(), F.col("customer_id").asc())
           .limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_exposure").desc_nulls_last(), F.col("customer_id").asc())))
    return ranked.select("rank", "customer_id", "loan_count", "account_count", "total_exposure",
                         "portfolio_share")


CUSTOMER_EXPOSURE_TOP_SQL = f"""
SELECT row_number() OVER (ORDER BY total_exposure DESC NULLS LAST, customer_id) AS rank,
       customer_id, loan_count, account_count, total_exposure, portfolio_share
FROM ({CUSTOMER_EXPOSURE_ROLLUP_SQL}) r
WHERE customer_id IS NOT NULL
ORDER BY total_exposure DESC NULLS LAST, customer_id LIMIT 20"""
