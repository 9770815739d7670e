"""Runs over time: resuming an interrupted load, backfilling, the daily run.

Structured loads commit each batch as a new table version together with its
high-water mark (see :mod:`loanmart.sources.store`). A run that stops before
its commit leaves nothing visible; the next run starts from the last
committed state and mark and reaches the same tables an uninterrupted run
would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart import schemas
from loanmart.operators import checks, replace_by_key
from loanmart.plans import curated, portfolio, report, structured
from loanmart.plans.mart import LoanMart
from loanmart.sources.export import export_layers
from loanmart.sources.store import TableStore

LOAN_TABLES = {
    "sys_a_loan_trans": (structured.conform_term_loans, "term_loan_feed", schemas.TERM_COLUMNS),
    "sys_b_loan_trans": (structured.conform_facilities, "facility_feed", schemas.LOAN_COLUMNS),
}


def structured_loan_state(mart: LoanMart) -> DataFrame:
    """Both structured loan tables of ``mart``, tagged with their source system."""
    return curated.structured_union(mart.sys_a(), mart.sys_b())


def write_uncommitted_batch(mart: LoanMart) -> list[str]:
    """Write the next state of both loan tables without committing it.

    This is what a run leaves behind when it stops between writing a batch
    and committing it: data folders that no reader will ever follow.
    """
    paths = []
    for name, (conform, feed, columns) in LOAN_TABLES.items():
        nxt = structured.load_loan_batches(conform(mart.feed(feed)), mart.store.read(name), columns)
        paths.append(mart.store.write_data(name, nxt))
    return paths


def resume_loads(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Restart the structured loads at ``root``: apply every batch after the stored marks."""
    mart = LoanMart(spark, landing_dir, root)
    state = structured_loan_state(mart)
    mart.release()
    return state


def backfill_loans(spark: SparkSession, landing_dir: str, root: str, from_date: dt.date) -> DataFrame:
    """Rebuild both structured loan tables at ``root`` from ``from_date`` onward.

    The high-water mark is reset to before ``from_date`` by restoring the
    state as it stood after the previous day (recomputed from the delivered
    files, as they may have been corrected); every batch from ``from_date``
    is then applied on top. Both tables are replaced in one atomic commit.
    """
    store = TableStore(spark, root)
    mart = LoanMart(spark, landing_dir, root)
    paths = {}
    for name, (_, _, columns) in LOAN_TABLES.items():
        versions = mart.versions_of(name)
        current = F.col("next_delivery").isNull()
        reset_path = store.write_data(f"{name}_reset", curated.versions_through(
            versions, from_date - dt.timedelta(days=1)).where(current).select(*columns))
        newer = versions.where(current & (F.col("delivery_date") >= F.lit(from_date))).select(*columns)
        paths[name] = store.write_data(name, replace_by_key(spark.read.parquet(reset_path), newer, ["loan_id"]))
    mart.release()
    store.publish(paths)
    return curated.structured_union(store.read("sys_a_loan_trans"), store.read("sys_b_loan_trans"))


RUN_LOG = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def export_relations(mart: LoanMart) -> dict:
    """The ten layer relations, by layer, as builders."""
    return {
        "structured": {
            "sys_a_loan_trans": mart.sys_a,
            "sys_b_loan_trans": mart.sys_b,
            "customer_demographics": mart.customer_demographics,
            "country_ref": mart.country_ref,
            "country_state_ref": mart.country_state_ref,
        },
        "curated": {
            "tbl_loan": mart.tbl_loan,
            "tbl_account_loan": mart.tbl_account_loan,
            "tbl_account": mart.tbl_account,
            "tbl_customer": mart.tbl_customer,
        },
        "view": {"monthly_loan_sales": mart.monthly_loan_sales},
    }


def export_manifest(mart: LoanMart) -> DataFrame:
    """Export the ten relations as CSV under the mart's root and store the manifest."""
    manifest = export_layers(mart.spark, export_relations(mart), f"{mart.root}/export")
    return mart.store.commit({"export_manifest": manifest}, mark_column=None)["export_manifest"]


def daily_run(mart: LoanMart, enforce_gates: bool = True) -> DataFrame:
    """Read, load, gate, master, gate, publish and export; return the run log.

    A closed gate stops the run: nothing after it is built, published or
    exported, and the remaining steps are logged as ``skipped``.
    """
    log: list[tuple] = []

    def record(step, status, df=None):
        log.append((step, status, None if df is None else df.count()))

    for name, build in export_relations(mart)["structured"].items():
        record(f"load:{name}", "done", build())
    structured_gate = checks.gate(mart.structured_dq_report(), "structured").collect()[0]
    record("gate:structured", "open" if structured_gate["open"] else "closed")
    later = ["build:tbl_loan", "build:tbl_account_loan", "build:tbl_account", "build:tbl_customer",
             "gate:curated", "publish:monthly_loan_sales", "export"]
    if enforce_gates and not structured_gate["open"]:
        log.extend((step, "skipped", None) for step in later)
        return mart.spark.createDataFrame(log, RUN_LOG)
    for name, build in export_relations(mart)["curated"].items():
        record(f"build:{name}", "done", build())
    curated_gate = checks.gate(mart.curated_dq_report(), "curated").collect()[0]
    record("gate:curated", "open" if curated_gate["open"] else "closed")
    if enforce_gates and not curated_gate["open"]:
        log.extend((step, "skipped", None) for step in later[-2:])
        return mart.spark.createDataFrame(log, RUN_LOG)
    record("publish:monthly_loan_sales", "done", mart.publish_monthly_loan_sales())
    record("export", "done", export_manifest(mart))
    return mart.spark.createDataFrame(log, RUN_LOG)


def keep_report(spark: SparkSession, landing_dir: str, reports: TableStore, day: dt.date,
                publish: bool = False) -> DataFrame:
    """Store the monthly report as of the run of ``day`` under its own dated name.

    Any session reads it with ``reports.read("monthly_loan_sales_<day>")``. With
    ``publish`` it also becomes ``monthly_loan_sales``, if both gates are open.
    """
    mart = LoanMart(spark, landing_dir, through=day)
    kept = _keep_report(mart, reports, publish)
    mart.release()
    return kept


def _keep_report(mart: LoanMart, reports: TableStore, publish: bool = False) -> DataFrame:
    name = f"monthly_loan_sales_{mart.through:%Y_%m_%d}"
    kept = reports.commit({name: mart.monthly_loan_sales()}, mark_column=None)[name]
    if publish and all(mart.gate(layer).first()["open"] for layer in ("structured", "curated")):
        reports.commit({"monthly_loan_sales": kept}, mark_column=None)
    return kept


def restated_report(spark: SparkSession, landing_dir: str, root: str, old: dt.date, new: dt.date) -> DataFrame:
    """Keep the monthly reports of two days under ``root``, publish the newer, and compare them.

    The loan feeds are read for the newer day; the older day's loans follow from its versions.
    """
    reports = TableStore(spark, root)
    newer = LoanMart(spark, landing_dir, through=new)
    before = _keep_report(LoanMart(spark, landing_dir, through=old, later=newer), reports)
    after = _keep_report(newer, reports, publish=True)
    newer.release()
    return portfolio.restatement(before, after)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): rows of each exported relation.

def _manifest_sql() -> str:
    rels = [("structured", "sys_a_loan_trans"), ("structured", "sys_b_loan_trans"),
            ("structured", "customer_demographics"), ("structured", "country_ref"),
            ("structured", "country_state_ref"), ("curated", "tbl_loan"), ("curated", "tbl_account_loan"),
            ("curated", "tbl_account"), ("curated", "tbl_customer"), ("view", "monthly_loan_sales")]
    body = "\nUNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for layer, name in rels)
    return f"WITH {report.REPORT_CTES}\n{body}"


LAYER_EXPORT_MANIFEST_SQL = _manifest_sql()
