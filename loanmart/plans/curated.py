"""Curated layer: loans, the account-loan bridge, accounts and customers.

The account master is defined by daily runs: on every delivery date D of
either loan feed, the union of both structured tables as loaded up to D
names each account's owner (its newest loan row), and the master is upserted
(or, in insert-only mode, only extended) with those owners.

Replaying 700 daily runs one by one would cost 700 jobs. Instead the master
is computed from *loan versions*: a version is the row that is current for a
loan from its delivery date up to (not including) the loan's next delivery.

* Upsert: an account keeps the owner of the last run that derived it. Run
  dates are the delivery dates, so a version whose successor arrives on run
  ``n`` is last current on run ``n-1``; ordering versions by their successor's
  date (open versions last of all) orders them by their last run. The versions
  current on an account's last run are therefore exactly those with the
  greatest successor date, and the owner is the newest of them.
* Insert-only: an account keeps the owner of the first run that derived it,
  the newest of the versions delivered on its earliest date.

Both reduce to one grouped ``max`` per account, combined on the map side, so
an account with a third of all rows does not land in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.functions import utc_wall_time
from loanmart.operators import earliest_per_key, frequent_values, latest_per_key, lookup_join
from loanmart.plans import structured

#: Order that picks an account's owner among its current loan rows, newest first.
OWNER_ORDER = ("batch_date", "ingestion_ts", "origination_date", "loan_id", "customer_id")
#: Far-future stand-in for "no successor yet".
OPEN_END = "9999-12-31"


def tag_source(df: DataFrame, source_system: str) -> DataFrame:
    return df.withColumn("source_system", F.lit(source_system))


def structured_union(term: DataFrame, facility: DataFrame, others: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """All structured loan tables as one, tagged with their source system.

    ``others`` holds the tables of further lending systems by their names.
    """
    union = tag_source(term, schemas.SOURCE_SYSTEMS["term"])
    for system, table in {schemas.SOURCE_SYSTEMS["facility"]: facility, **(others or {})}.items():
        union = union.unionByName(tag_source(table, system), allowMissingColumns=True)
    return union.select("source_system", *schemas.LOAN_COLUMNS)


def loan_day_rows(rows: DataFrame, source_system: str) -> DataFrame:
    """Per (source_system, loan_id, delivery_date): the day's winning record of one feed.

    ``rows`` are conformed feed rows; blank keys are left out. The landing
    columns are kept, so every later newest-wins decision can be made on this
    table instead of on the raw feed, which is then parsed once per run.
    """
    tagged = tag_source(rows, source_system).where(F.col("loan_id").isNotNull())
    carried = [c for c in schemas.LOAN_COLUMNS if c != "loan_id"] + ["landed_at", "source_file", "line_no"]
    return latest_per_key(tagged, ["source_system", "loan_id", "delivery_date"],
                          ["landed_at", "source_file", "line_no"], carried)


def both_day_rows(term_rows: DataFrame, facility_rows: DataFrame) -> DataFrame:
    """Day rows of both loan feeds from their conformed rows."""
    return (loan_day_rows(term_rows, schemas.SOURCE_SYSTEMS["term"])
            .unionByName(loan_day_rows(facility_rows, schemas.SOURCE_SYSTEMS["facility"])))


def loan_versions(day_rows: DataFrame) -> DataFrame:
    """Loan versions: each day's row with ``next_delivery``, the loan's next delivery date.

    A version is current from its delivery date until ``next_delivery`` (null
    while current). The window runs over one row per loan and day, so a
    partition is bounded by the calendar.
    """
    by_date = Window.partitionBy("source_system", "loan_id").orderBy("delivery_date")
    return day_rows.withColumn("next_delivery", F.lead("delivery_date").over(by_date))


def feed_versions(rows: DataFrame, source_system: str) -> DataFrame:
    """The :func:`loan_versions` of one whole feed, with one shuffle and one sort of its records.

    ``rows`` are conformed feed rows. They are dealt by loan, so a loan's records
    of one day and its days lie together. Loans that may hold a large share of the
    feed are first reduced to a row per day, so that none of them fills a task.
    """
    audit = ["batch_date", "ingestion_ts"]
    landing = ["delivery_date", "landed_at", "source_file", "line_no"]
    values = [c for c in schemas.LOAN_COLUMNS if c not in ("loan_id", *audit)]
    records = rows.where(F.col("loan_id").isNotNull()).select("loan_id", *values, *landing)
    frequent = frequent_values(records, "loan_id")
    if frequent:
        large = F.col("loan_id").isin(frequent)
        reduced = latest_per_key(records.where(large), ["loan_id", "delivery_date"], landing[1:])
        records = records.where(~large).unionByName(reduced)
    # Sorted by a hash first: ids begin alike, and comparing long common beginnings is slow.
    dealt = records.repartition("loan_id").withColumn("place", F.xxhash64("loan_id"))
    following = F.lead(F.struct("delivery_date")).over(Window.partitionBy("place", "loan_id").orderBy(*landing, *values))
    last_of_day = F.col("following").isNull() | ~F.col("following.delivery_date").eqNullSafe(F.col("delivery_date"))
    versions = dealt.withColumn("following", following).where(last_of_day).select(
        "loan_id", *values, *landing, F.col("following.delivery_date").alias("next_delivery"))
    return stamped(versions, source_system)


def without_stamps(versions: DataFrame) -> DataFrame:
    """Loan versions of one feed without the columns that :func:`stamped` adds again, to be kept in memory."""
    return versions.drop("source_system", "batch_date", "ingestion_ts")


def stamped(versions: DataFrame, source_system: str) -> DataFrame:
    """Loan versions of one feed with their source system, batch date and ingestion time."""
    return tag_source(versions, source_system).withColumns(
        {"batch_date": F.col("delivery_date"), "ingestion_ts": utc_wall_time("landed_at")})


def versions_through(versions: DataFrame, day: dt.date) -> DataFrame:
    """Loan versions as they were after the run of ``day``, from those of a later run over the same files."""
    return versions.where(F.col("delivery_date") <= F.lit(day)).withColumn(
        "next_delivery", F.when(F.col("next_delivery") <= F.lit(day), F.col("next_delivery")))


def last_run() -> Column:
    """Orders loan versions by the last run on which each was current."""
    return F.coalesce(F.col("next_delivery"), F.lit(OPEN_END).cast("date"))


def accounts_from_versions(versions: DataFrame, mode: str = "upsert") -> DataFrame:
    """The account master after every daily run, from loan versions."""
    owned = versions.where(F.col("account_id").isNotNull())
    cols = ["customer_id", "batch_date", "ingestion_ts"]
    if mode == "upsert":
        master = latest_per_key(owned, ["account_id"], [last_run(), *OWNER_ORDER], cols)
    elif mode == "insert_only":
        master = earliest_per_key(owned, ["account_id"], "batch_date",
                                  list(OWNER_ORDER[1:]), cols)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return master.select(*schemas.TBL_ACCOUNT_COLUMNS)


def touched_versions(before: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Loan versions that decide the owners of accounts whose loans the new day rows change.

    ``before`` holds both structured tables as they stood before the new rows.
    An account is touched if a new row names it, or if a new row's loan was
    stored under it: a loan that moves away leaves its old account to the owner
    of the remaining loans. Other accounts keep their owner.
    """
    columns = ["source_system", "loan_id", "account_id", "customer_id", "origination_date", "batch_date",
               "ingestion_ts"]
    left = before.join(new_rows.select("source_system", "loan_id"), ["source_system", "loan_id"], "left_semi")
    accounts = new_rows.select("account_id").unionByName(left.select("account_id")).distinct()
    rows = before.join(accounts, "account_id", "left_semi").select(*columns).unionByName(new_rows.select(*columns))
    return loan_versions(rows.withColumn("delivery_date", F.col("batch_date")))


def derive_account_owners(loans: DataFrame) -> DataFrame:
    """One day's account owners: per account, the newest current loan row.

    ``loans`` is the union of both structured tables as loaded on that day.
    This is the source of one daily upsert into the account master.
    """
    owned = loans.where(F.col("account_id").isNotNull())
    return latest_per_key(owned, ["account_id"], list(OWNER_ORDER),
                          ["customer_id", "batch_date", "ingestion_ts"]) \
        .select(*schemas.TBL_ACCOUNT_COLUMNS)


def loans_of_system(loans: DataFrame, exposure: str = "loan_amount") -> DataFrame:
    """Curated rows of one further lending system, with the column ``exposure`` as exposure."""
    return loans.withColumn("exposure_amount", F.col(exposure)).select(*schemas.TBL_LOAN_COLUMNS)


def curated_loans(term: DataFrame, facility: DataFrame, exposure_basis: str = "limit") -> DataFrame:
    """Both structured loan tables stacked, with ``exposure_amount``.

    ``exposure_basis='limit'`` takes a facility's credit limit as exposure;
    ``'utilized'`` takes its drawn amount. No deduplication: a loan id present
    in both feeds gives two rows.
    """
    if exposure_basis not in ("limit", "utilized"):
        raise ValueError(f"unknown exposure basis {exposure_basis!r}")
    facility_exposure = "loan_amount" if exposure_basis == "limit" else "utilized_amount"
    a = term.select(
        "loan_id", "origination_date", "loan_product",
        F.col("loan_amount").alias("exposure_amount"),
        F.lit(None).cast(schemas.MONEY).alias("utilized_amount"),
        "interest_rate", "term_months", "batch_date", "ingestion_ts")
    b = facility.select(
        "loan_id", "origination_date", "loan_product",
        F.col(facility_exposure).alias("exposure_amount"),
        "utilized_amount",
        F.lit(None).cast(schemas.RATE).alias("interest_rate"),
        F.lit(None).cast("int").alias("term_months"),
        "batch_date", "ingestion_ts")
    return a.unionByName(b)


def source_tagged_loans(term: DataFrame, facility: DataFrame) -> DataFrame:
    """Curated loan rows with the feed they came from."""
    return (tag_source(term, schemas.SOURCE_SYSTEMS["term"])
            .select("source_system", "loan_id", "loan_product",
                    F.col("loan_amount").alias("exposure_amount"))
            .unionByName(tag_source(facility, schemas.SOURCE_SYSTEMS["facility"])
                         .select("source_system", "loan_id", "loan_product",
                                 F.col("loan_amount").alias("exposure_amount"))))


def latest_customer_records(records: DataFrame) -> DataFrame:
    """Newest delivered record per customer (``records`` carry landing columns)."""
    return latest_per_key(records, ["customer_id"], list(structured.RECORD_ORDER),
                          schemas.CUSTOMER_COLUMNS[1:]).select(*schemas.CUSTOMER_COLUMNS)


def first_customer_records(records: DataFrame) -> DataFrame:
    """Per customer, the winning record of its earliest delivery date."""
    return earliest_per_key(records, ["customer_id"], "batch_date",
                            ["landed_at", "source_file", "line_no"],
                            schemas.CUSTOMER_COLUMNS[1:]).select(*schemas.CUSTOMER_COLUMNS)


def enrich_customers(customers: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """Add state and country names; exact matches, a miss gives null."""
    with_state = lookup_join(customers, states,
                             {"customer_country_cd": "country_cd", "customer_state_cd": "state_cd"},
                             {"state_name": "customer_state_name"})
    with_country = lookup_join(with_state, countries, {"customer_country_cd": "country_cd"},
                               {"country_name": "customer_country_name"})
    return with_country.select(*schemas.TBL_CUSTOMER_COLUMNS)


def curated_customers(records: DataFrame, states: DataFrame, countries: DataFrame,
                      mode: str = "upsert") -> DataFrame:
    """The customer master after every daily run, from delivered records.

    Upsert: a run overwrites all seven non-key columns, so the master holds
    each customer's overall newest record. Insert-only: a customer keeps the
    record of the date it was first delivered.
    """
    if mode == "upsert":
        chosen = latest_customer_records(records)
    elif mode == "insert_only":
        chosen = first_customer_records(records)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return enrich_customers(chosen, states, countries)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The account master is stated from its definition:
# explicit run dates, the versions current on each account's last (or first)
# run, newest row first.

_VERSIONS = f"""
loan_rows AS (
  SELECT 'loan_sys_a' AS source_system, * FROM term_rows WHERE loan_id IS NOT NULL
  UNION ALL
  SELECT 'loan_sys_b' AS source_system, * FROM facility_rows WHERE loan_id IS NOT NULL),
run_dates AS (SELECT DISTINCT delivery_date AS run_date FROM loan_rows),
loan_versions AS (
  SELECT *, lead(delivery_date) OVER (PARTITION BY source_system, loan_id ORDER BY delivery_date) AS next_delivery
  FROM (SELECT * FROM loan_rows
        QUALIFY row_number() OVER (PARTITION BY source_system, loan_id, delivery_date
                                   ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1)),
version_runs AS (
  SELECT v.*,
    (SELECT max(run_date) FROM run_dates r
      WHERE v.next_delivery IS NULL OR r.run_date < v.next_delivery) AS last_run
  FROM loan_versions v WHERE account_id IS NOT NULL),
account_last_run AS (SELECT account_id, max(last_run) AS run FROM version_runs GROUP BY account_id),
account_first_run AS (SELECT account_id, min(delivery_date) AS run FROM version_runs GROUP BY account_id)"""

_OWNER_ORDER_SQL = ("ORDER BY v.batch_date DESC, v.ingestion_ts DESC, v.origination_date DESC NULLS LAST, "
                    "v.loan_id DESC, v.customer_id DESC NULLS LAST")

CURATED_CTES = f"""{structured.STRUCTURED_CTES},
{_VERSIONS},
tbl_account AS (
  SELECT v.account_id, v.customer_id, v.batch_date, v.ingestion_ts
  FROM version_runs v JOIN account_last_run a ON v.account_id = a.account_id
  WHERE v.delivery_date <= a.run AND (v.next_delivery IS NULL OR a.run < v.next_delivery)
  QUALIFY row_number() OVER (PARTITION BY v.account_id {_OWNER_ORDER_SQL}) = 1),
tbl_account_insert_only AS (
  SELECT v.account_id, v.customer_id, v.batch_date, v.ingestion_ts
  FROM version_runs v JOIN account_first_run a ON v.account_id = a.account_id
  WHERE v.delivery_date <= a.run AND (v.next_delivery IS NULL OR a.run < v.next_delivery)
  QUALIFY row_number() OVER (PARTITION BY v.account_id {_OWNER_ORDER_SQL}) = 1),
tbl_loan AS (
  SELECT loan_id, origination_date, loan_product, loan_amount AS exposure_amount,
         CAST(NULL AS DECIMAL(15,2)) AS utilized_amount, interest_rate, term_months, batch_date, ingestion_ts
  FROM sys_a_loan_trans
  UNION ALL
  SELECT loan_id, origination_date, loan_product, loan_amount, utilized_amount,
         interest_rate, term_months, batch_date, ingestion_ts
  FROM sys_b_loan_trans),
tbl_loan_utilized AS (
  SELECT loan_id, origination_date, loan_product, loan_amount AS exposure_amount,
         CAST(NULL AS DECIMAL(15,2)) AS utilized_amount, interest_rate, term_months, batch_date, ingestion_ts
  FROM sys_a_loan_trans
  UNION ALL
  SELECT loan_id, origination_date, loan_product, utilized_amount, utilized_amount,
         interest_rate, term_months, batch_date, ingestion_ts
  FROM sys_b_loan_trans),
tbl_account_loan AS (
  SELECT account_id, loan_id, origination_date, batch_date, ingestion_ts FROM sys_a_loan_trans
  UNION ALL
  SELECT account_id, loan_id, origination_date, batch_date, ingestion_ts FROM sys_b_loan_trans),
latest_customer AS (
  SELECT customer_id, customer_name, customer_industry, customer_country_cd, customer_state_cd,
         batch_date, ingestion_ts
  FROM customer_rows WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date DESC, landed_at DESC,
                                          source_file DESC, line_no DESC) = 1),
first_customer AS (
  SELECT customer_id, customer_name, customer_industry, customer_country_cd, customer_state_cd,
         batch_date, ingestion_ts
  FROM customer_rows WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date ASC, landed_at DESC,
                                          source_file DESC, line_no DESC) = 1),
tbl_customer AS (
  SELECT c.customer_id, c.customer_name, c.customer_industry, c.customer_state_cd,
         (SELECT min(s.state_name) FROM country_state_ref s
           WHERE s.country_cd = c.customer_country_cd AND s.state_cd = c.customer_state_cd) AS customer_state_name,
         c.customer_country_cd,
         (SELECT min(n.country_name) FROM country_ref n WHERE n.country_cd = c.customer_country_cd) AS customer_country_name,
         c.ingestion_ts
  FROM latest_customer c),
tbl_customer_insert_only AS (
  SELECT c.customer_id, c.customer_name, c.customer_industry, c.customer_state_cd,
         (SELECT min(s.state_name) FROM country_state_ref s
           WHERE s.country_cd = c.customer_country_cd AND s.state_cd = c.customer_state_cd) AS customer_state_name,
         c.customer_country_cd,
         (SELECT min(n.country_name) FROM country_ref n WHERE n.country_cd = c.customer_country_cd) AS customer_country_name,
         c.ingestion_ts
  FROM first_customer c)"""

CURATED_LOAN_SQL = f"WITH {CURATED_CTES} SELECT * FROM tbl_loan"
CURATED_LOAN_UTILIZED_SQL = f"WITH {CURATED_CTES} SELECT * FROM tbl_loan_utilized"
ACCOUNT_LOAN_BRIDGE_SQL = f"WITH {CURATED_CTES} SELECT * FROM tbl_account_loan"
ACCOUNT_MASTER_UPSERT_SQL = f"WITH {CURATED_CTES} SELECT * FROM tbl_account"
ACCOUNT_MASTER_INSERT_ONLY_SQL = f"WITH {CURATED_CTES} SELECT * FROM tbl_account_insert_only"
CUSTOMER_MASTER_UPSERT_SQL = f"WITH {CURATED_CTES} SELECT * FROM tbl_customer"
CUSTOMER_MASTER_INSERT_ONLY_SQL = f"WITH {CURATED_CTES} SELECT * FROM tbl_customer_insert_only"
LATEST_CUSTOMER_SQL = f"WITH {CURATED_CTES} SELECT * FROM latest_customer"
SOURCE_TAGGED_LOANS_SQL = f"""WITH {CURATED_CTES}
SELECT 'loan_sys_a' AS source_system, loan_id, loan_product, loan_amount AS exposure_amount FROM sys_a_loan_trans
UNION ALL
SELECT 'loan_sys_b', loan_id, loan_product, loan_amount FROM sys_b_loan_trans"""


def _parity_sql(table: str, key: str, columns: list[str]) -> str:
    text = lambda side, c: f"strftime({side}.{c}, '%Y-%m-%d %H:%M:%S.%f')" if c == "ingestion_ts" else f"CAST({side}.{c} AS VARCHAR)"
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, t.{key} AS key_value, '{c}' AS column_name, {text('t', c)} AS test_value, "
        f"{text('p', c)} AS production_value FROM {table}_insert_only t JOIN {table} p USING ({key}) WHERE t.{c} IS DISTINCT FROM p.{c}"
        for c in columns if c != key)


#: Both modes hold the same keys, as each key's first delivery adds it in both.
MODE_PARITY_SQL = f"""WITH {CURATED_CTES}
{_parity_sql('tbl_account', 'account_id', schemas.TBL_ACCOUNT_COLUMNS)}
UNION ALL {_parity_sql('tbl_customer', 'customer_id', schemas.TBL_CUSTOMER_COLUMNS)}"""
