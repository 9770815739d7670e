"""Where report figures come from: the delivered file lines behind every joined row.

The report joins each loan row through the bridge to the account's owner and the
owner's customer record. Here every one of these rows brings along the file and line
that it was delivered in, through the same joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.operators import latest_per_key
from loanmart.plans import curated, report, structured
from loanmart.plans.report_history import GROUP

LINE = ["source_file", "line_no"]


def _from(prefix: str) -> list:
    return [F.col("source_file").alias(f"{prefix}_file"), F.col("line_no").alias(f"{prefix}_line")]


def report_lines(versions: DataFrame, customer_records: DataFrame) -> DataFrame:
    """One row per joined row of the monthly report: its group, loan, exposure and four delivered lines.

    ``versions`` are the loan versions, ``customer_records`` the conformed
    customer records. The owner's and the customer's lines are null where the
    report finds no such row.
    """
    loans = versions.where(F.col("next_delivery").isNull())
    owners = latest_per_key(versions.where(F.col("account_id").isNotNull()), ["account_id"],
                            [curated.last_run(), *curated.OWNER_ORDER, *LINE], ["customer_id", *LINE])
    customers = latest_per_key(customer_records, ["customer_id"], list(structured.RECORD_ORDER),
                               ["customer_state_cd", "customer_industry", *LINE])
    borrowers = owners.select("account_id", "customer_id", *_from("owner")).join(
        customers.select("customer_id", F.col("customer_state_cd").alias(GROUP[1]), F.col("customer_industry").alias(GROUP[2]),
                         *_from("customer")), "customer_id", "left")
    bridge = loans.select("loan_id", "account_id", *_from("bridge"))
    joined = loans.select("loan_id", F.trunc("origination_date", "month").alias(GROUP[0]), "loan_product",
                          F.col("loan_amount").alias("exposure_amount"), *_from("loan")) \
        .join(bridge, "loan_id").join(borrowers, "account_id", "left")
    lines = [f"{part}_{what}" for part in ("loan", "bridge", "owner", "customer") for what in ("file", "line")]
    return joined.select(*GROUP, "loan_id", "exposure_amount", *lines)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the loan tables' newest records and each account's deciding record.

REPORT_LINES_SQL = f"""WITH {report.REPORT_CTES},
current_rows AS (SELECT * FROM loan_versions WHERE next_delivery IS NULL),
owner_rows AS (
  SELECT v.* FROM version_runs v JOIN account_last_run a ON v.account_id = a.account_id
  WHERE v.delivery_date <= a.run AND (v.next_delivery IS NULL OR a.run < v.next_delivery)
  QUALIFY row_number() OVER (PARTITION BY v.account_id ORDER BY v.batch_date DESC, v.ingestion_ts DESC,
    v.origination_date DESC NULLS LAST, v.loan_id DESC, v.customer_id DESC NULLS LAST, v.source_file DESC, v.line_no DESC) = 1),
customer_lines AS (
  SELECT * FROM customer_rows WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date DESC, landed_at DESC,
                                          source_file DESC, line_no DESC) = 1)
SELECT CAST(date_trunc('month', l.origination_date) AS DATE) AS origination_month, c.customer_state_cd AS us_region,
       c.customer_industry AS industry, l.loan_product, l.loan_id, l.loan_amount AS exposure_amount,
       l.source_file AS loan_file, l.line_no AS loan_line, b.source_file AS bridge_file, b.line_no AS bridge_line,
       o.source_file AS owner_file, o.line_no AS owner_line, c.source_file AS customer_file, c.line_no AS customer_line
FROM current_rows l JOIN current_rows b ON l.loan_id = b.loan_id
LEFT JOIN owner_rows o ON b.account_id = o.account_id LEFT JOIN customer_lines c ON o.customer_id = c.customer_id"""
