"""Loads that take every landed file once, late files included, and note what each one changed.

A date mark skips files that land after files of later dates. Here a ledger
lists the files already loaded, so a load takes exactly the others. Files apply
in the order they landed: a file's record replaces the stored one with its key
unless the stored one was delivered for a later date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.operators import latest_per_key
from loanmart.plans import structured
from loanmart.sources import TableStore

LEDGER = "file_ledger"
COUNTS = ["new_keys", "replaced_keys", "outdated_keys"]
#: Per feed: how its records are conformed, their key, and the table they load into.
LOADS = {
    "term_loan_feed": (structured.conform_term_loans, "loan_id", "sys_a_loan_trans", schemas.TERM_COLUMNS),
    "facility_feed": (structured.conform_facilities, "loan_id", "sys_b_loan_trans", schemas.LOAN_COLUMNS),
    "customer_feed": (structured.conform_customers, "customer_id", "latest_customer", schemas.CUSTOMER_COLUMNS),
}


def apply_files(records: DataFrame, stored: DataFrame | None, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The table after the given files, and per ``source_file`` how many keys it added, replaced or left alone.

    ``records`` are conformed records of files not loaded yet, ``stored`` the
    table before them. Of a file's records with one key the last line counts;
    blank keys are not loaded.
    """
    own = ["source_file", "delivery_date", "landed_at"]
    offered = latest_per_key(records.where(F.col(key).isNotNull()), [key, "source_file"], ["line_no"],
                             [*columns, "delivery_date", "landed_at"]).select(*columns, *own)
    if stored is not None:  # what is stored came before all of these files
        offered = offered.unionByName(stored.withColumn("delivery_date", F.col("batch_date")), allowMissingColumns=True)
    after = latest_per_key(offered, [key], ["delivery_date", "landed_at", "source_file"], columns).select(*columns)
    earlier = Window.partitionBy(key).orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    held = F.max("delivery_date").over(earlier)
    effects = offered.select(*own, held.alias("held")).where(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count_if(F.col("held").isNull()).alias(COUNTS[0]), F.count_if(F.col("delivery_date") >= F.col("held")).alias(COUNTS[1]),
        F.count_if(F.col("delivery_date") < F.col("held")).alias(COUNTS[2]))
    return after, effects


def load_new_files(store: TableStore, feeds: dict[str, DataFrame]) -> DataFrame:
    """Load the files of ``feeds`` that the ledger doesn't list; return the whole ledger.

    A feed's table and its ledger lines are committed together, so a file is
    loaded whole or not at all, and loading again changes nothing.
    """
    for feed, rows in feeds.items():
        conform, key, table, columns = LOADS[feed]
        ledger = store.read(LEDGER)
        if ledger is not None:
            rows = rows.join(ledger.select("source_file"), "source_file", "left_anti")
        after, effects = apply_files(conform(rows), store.read(table), key, columns)
        files = rows.groupBy("source_file").agg(F.min("delivery_date").alias("delivery_date"), F.min("landed_at").alias("landed_at"))
        lines = files.join(effects, "source_file", "left").select(
            F.lit(feed).alias("feed"), "source_file", "delivery_date", "landed_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
        if not lines.isEmpty():
            store.commit({table: after, LEDGER: lines if ledger is None else ledger.unionByName(lines)})
    return store.read(LEDGER)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): per file and key, the stored delivery date looked up among the files landed before.

def _effects_sql(feed: str, rows: str, key: str) -> str:
    return f"""
SELECT '{feed}' AS feed, f.source_file, f.delivery_date, f.landed_at,
       count(k) FILTER (before IS NULL) AS new_keys, count(k) FILTER (before <= f.delivery_date) AS replaced_keys,
       count(k) FILTER (before > f.delivery_date) AS outdated_keys
FROM (SELECT DISTINCT source_file, delivery_date, landed_at FROM {feed}) f LEFT JOIN (
  SELECT a.source_file, a.k, max(b.delivery_date) AS before
  FROM (SELECT DISTINCT source_file, landed_at, {key} AS k FROM {rows} WHERE {key} IS NOT NULL) a
  LEFT JOIN {rows} b ON b.{key} = a.k AND (b.landed_at, b.source_file) < (a.landed_at, a.source_file)
  GROUP BY ALL) e USING (source_file)
GROUP BY ALL"""


FILE_LEDGER_SQL = f"WITH {structured.STRUCTURED_CTES}" + "\nUNION ALL".join((
    _effects_sql("term_loan_feed", "term_rows", "loan_id"), _effects_sql("facility_feed", "facility_rows", "loan_id"),
    _effects_sql("customer_feed", "customer_rows", "customer_id")))
