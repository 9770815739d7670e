"""Borrowers connected through shared accounts, and what each group owes together.

If one borrower of a group fails, the loans of the others are at risk too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.components import connected_components
from loanmart.plans import structured


def connected_borrowers(loans: DataFrame) -> DataFrame:
    """Per customer: its group, the group's size, and the exposure of both.

    ``loans`` holds both structured loan tables. Customers of one account are
    linked to the smallest of them rather than to each other, so an account that
    many customers share adds one link per customer.
    """
    loans = loans.where(F.col("customer_id").isNotNull())
    own = loans.groupBy("customer_id").agg(
        F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("decimal(25,2)").alias("customer_exposure"))
    users = loans.where(F.col("account_id").isNotNull()).select("account_id", "customer_id").distinct()
    first = users.groupBy("account_id").agg(F.min("customer_id").alias("a"))
    groups = connected_components(users.join(first, "account_id").select("a", F.col("customer_id").alias("b")))
    member = own.join(groups.withColumnsRenamed({"node": "customer_id", "component": "group_id"}), "customer_id", "left") \
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    total = member.groupBy("group_id").agg(
        F.count("*").alias("group_customers"), F.sum("customer_exposure").cast("decimal(25,2)").alias("group_exposure"))
    return member.join(total, "group_id").select(
        "customer_id", "group_id", "group_customers", "customer_exposure", "group_exposure")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): everyone that each borrower reaches, by walking the shared accounts.

CONNECTED_BORROWERS_SQL = f"""WITH RECURSIVE {structured.STRUCTURED_CTES},
loans AS (
  SELECT account_id, customer_id, loan_amount FROM sys_a_loan_trans WHERE customer_id IS NOT NULL
  UNION ALL SELECT account_id, customer_id, loan_amount FROM sys_b_loan_trans WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM loans x JOIN loans y USING (account_id)),
reached(a, b) AS (
  SELECT DISTINCT customer_id, customer_id FROM loans
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
members AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a),
exposures AS (SELECT customer_id, coalesce(sum(loan_amount), 0) AS exposure FROM loans GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER g AS group_customers, CAST(exposure AS DECIMAL(25,2)) AS customer_exposure,
       CAST(sum(exposure) OVER g AS DECIMAL(25,2)) AS group_exposure
FROM members JOIN exposures USING (customer_id) WINDOW g AS (PARTITION BY group_id)"""
