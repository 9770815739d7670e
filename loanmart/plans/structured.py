"""Structured layer: each feed conformed to canonical names and types.

* Term loans (``sys_a_loan_trans``) and facilities (``sys_b_loan_trans``)
  hold one current row per loan. Each delivery date is a batch applied in
  ascending order; a batch replaces stored rows with the same ``loan_id``
  and leaves other loans alone. A run applies every batch strictly newer
  than the stored high-water mark in one step, which equals applying them
  one by one because the newest row per key wins either way.
* Customers (``customer_demographics``) keep every delivered record.
* The two lookups are trimmed copies.

Values are trimmed, blanks become null, typed fields are parsed (an
unparsable value becomes null) and ids keep their case. Repeated rows —
equal in ``source_file`` and ``line_no`` — count once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanmart import schemas
from loanmart.functions import clean_text, parse_clean, trimmed, utc_wall_time
from loanmart.operators import high_water_filter, latest_per_key, replace_by_key
from loanmart.plans import sql_text as q

#: Newest-first order of delivered records: later delivery, later landing,
#: then file name and line, all descending.
RECORD_ORDER = ("delivery_date", "landed_at", "source_file", "line_no")


def _landing(df: DataFrame) -> list:
    return [
        F.col("source_file"), F.col("line_no"), F.col("delivery_date"), F.col("landed_at"),
        F.col("delivery_date").alias("batch_date"),
        utc_wall_time("landed_at").alias("ingestion_ts"),
    ]


def conform(feed: DataFrame, columns: Mapping[str, str], target: StructType) -> DataFrame:
    """Feed rows under the canonical names and types of ``target`` (no dedup).

    ``columns`` says which delivered column holds each canonical one. Text is
    trimmed and typed fields are parsed; canonical columns that the feed lacks
    are null.
    """
    c = clean_text(feed, columns.values())

    def value(field):
        if field.name not in columns:
            return F.lit(None).cast(field.dataType)
        kind = schemas.PARSED_AS.get(field.dataType)
        return parse_clean(columns[field.name], kind) if kind else F.col(columns[field.name])

    values = [value(field).alias(field.name) for field in target.fields if field not in schemas.AUDIT]
    return c.select(*values, *_landing(c))


def conform_term_loans(feed: DataFrame) -> DataFrame:
    """Term-loan feed rows with canonical names and parsed values (no dedup)."""
    return conform(feed, schemas.TERM_LOAN_MAPPING, schemas.SYS_B)


def conform_facilities(feed: DataFrame) -> DataFrame:
    """Facility feed rows renamed to the loan schema; rate and term are null."""
    return conform(feed, schemas.FACILITY_MAPPING, schemas.SYS_B)


def conform_customers(feed: DataFrame) -> DataFrame:
    """Customer feed rows renamed to the demographics schema (no dedup)."""
    return conform(feed, schemas.CUSTOMER_MAPPING, schemas.CUSTOMER_DEMOGRAPHICS)


def blank_key_rows(conformed: DataFrame, key: str = "loan_id") -> DataFrame:
    """Delivered records that cannot load because their key is blank."""
    return (conformed.where(F.col(key).isNull())
            .select("source_file", "line_no", "delivery_date", "landed_at")
            .dropDuplicates(["source_file", "line_no"]))


def load_loan_batches(conformed: DataFrame, previous: DataFrame | None,
                      columns: list[str]) -> DataFrame:
    """Next state of a structured loan table after every batch newer than its mark.

    ``previous`` is the stored table (None on a first load). Batches not newer
    than the stored high-water mark are skipped, so a replay changes nothing.
    """
    return apply_loan_batches(high_water_filter(conformed, previous, "delivery_date"), previous, columns)


def apply_loan_batches(fresh: DataFrame, previous: DataFrame | None, columns: list[str]) -> DataFrame:
    """Next state of a structured loan table after the given new records."""
    winners = latest_per_key(fresh.where(F.col("loan_id").isNotNull()), ["loan_id"], list(RECORD_ORDER), columns)
    return replace_by_key(previous, winners.select(*columns), ["loan_id"])


def structured_customers(conformed: DataFrame) -> DataFrame:
    """Every delivered customer record with a key, repeated rows counted once."""
    return (conformed.where(F.col("customer_id").isNotNull())
            .dropDuplicates(["source_file", "line_no"])
            .select(*schemas.CUSTOMER_COLUMNS))


def structured_countries(lookup: DataFrame) -> DataFrame:
    return lookup.select(trimmed("country_cd").alias("country_cd"),
                         trimmed("country_name").alias("country_name"))


def structured_states(lookup: DataFrame) -> DataFrame:
    return lookup.select(*[trimmed(c).alias(c) for c in
                           ("country_cd", "country_name", "state_cd", "state_name")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the structured tables, over the feed tables.

_LANDING_SQL = f"source_file, line_no, delivery_date, landed_at, delivery_date AS batch_date, {q.utc('landed_at')} AS ingestion_ts"

TERM_ROWS_SQL = f"""
SELECT DISTINCT {q.blank('loan_id')} AS loan_id, {q.blank('account_id')} AS account_id,
  {q.blank('customer_id')} AS customer_id, {q.date('origination_date')} AS origination_date,
  {q.blank('loan_product')} AS loan_product, {q.money('loan_amount')} AS loan_amount,
  CAST(NULL AS DECIMAL(15,2)) AS utilized_amount,
  {q.rate('interest_rate')} AS interest_rate, {q.whole('term_months')} AS term_months,
  {_LANDING_SQL}
FROM term_loan_feed"""

FACILITY_ROWS_SQL = f"""
SELECT DISTINCT {q.blank('facility_id')} AS loan_id, {q.blank('acct_id')} AS account_id,
  {q.blank('customer_id')} AS customer_id, {q.date('open_date')} AS origination_date,
  {q.blank('product_type')} AS loan_product, {q.money('credit_limit')} AS loan_amount,
  {q.money('utilized_amount')} AS utilized_amount,
  CAST(NULL AS DECIMAL(5,4)) AS interest_rate, CAST(NULL AS INTEGER) AS term_months,
  {_LANDING_SQL}
FROM facility_feed"""

CUSTOMER_ROWS_SQL = f"""
SELECT DISTINCT {q.blank('cust_code')} AS customer_id, {q.blank('company_name')} AS customer_name,
  {q.blank('sector')} AS customer_industry, {q.blank('nation')} AS customer_country_cd,
  {q.blank('st')} AS customer_state_cd, {_LANDING_SQL}
FROM customer_feed"""

_NEWEST = "ORDER BY delivery_date DESC, landed_at DESC, source_file DESC, line_no DESC"

#: Common table expressions defining every structured table.
STRUCTURED_CTES = f"""
term_rows AS ({TERM_ROWS_SQL}),
facility_rows AS ({FACILITY_ROWS_SQL}),
customer_rows AS ({CUSTOMER_ROWS_SQL}),
sys_a_loan_trans AS (
  SELECT loan_id, account_id, customer_id, origination_date, loan_product, loan_amount,
         interest_rate, term_months, batch_date, ingestion_ts
  FROM term_rows WHERE loan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id {_NEWEST}) = 1),
sys_b_loan_trans AS (
  SELECT loan_id, account_id, customer_id, origination_date, loan_product, loan_amount,
         utilized_amount, interest_rate, term_months, batch_date, ingestion_ts
  FROM facility_rows WHERE loan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id {_NEWEST}) = 1),
customer_demographics AS (
  SELECT customer_id, customer_name, customer_industry, customer_country_cd,
         customer_state_cd, batch_date, ingestion_ts
  FROM customer_rows WHERE customer_id IS NOT NULL),
country_ref AS (
  SELECT trim(country_cd, {q.WS}) AS country_cd, trim(country_name, {q.WS}) AS country_name
  FROM country_lookup),
country_state_ref AS (
  SELECT trim(country_cd, {q.WS}) AS country_cd, trim(country_name, {q.WS}) AS country_name,
         trim(state_cd, {q.WS}) AS state_cd, trim(state_name, {q.WS}) AS state_name
  FROM state_lookup)"""

TERM_LOAN_TABLE_SQL = f"WITH {STRUCTURED_CTES} SELECT * FROM sys_a_loan_trans"
FACILITY_TABLE_SQL = f"WITH {STRUCTURED_CTES} SELECT * FROM sys_b_loan_trans"
CUSTOMER_TABLE_SQL = f"WITH {STRUCTURED_CTES} SELECT * FROM customer_demographics"
COUNTRY_TABLE_SQL = f"WITH {STRUCTURED_CTES} SELECT * FROM country_ref"
STATE_TABLE_SQL = f"WITH {STRUCTURED_CTES} SELECT * FROM country_state_ref"
