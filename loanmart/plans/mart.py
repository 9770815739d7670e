"""``LoanMart``: the layers of one landing folder, built on demand and stored.

A mart reads the delivered feeds of a landing folder and builds each layer
the first time it is asked for, storing it as a committed table version
under its zone root; later steps read the stored table, so each layer is
computed once per run and lineage is cut at every layer boundary. A mart
pointed at an existing root continues from the stored state: incremental
tables load only batches newer than their high-water mark, masters are
merged into their previous version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.operators import checks, insert_new_keys, merge_upsert, replace_by_key
from loanmart.plans import curated, quality, report, structured
from loanmart.session import new_run_folder
from loanmart.sources import TableStore, read_feed, read_lookup


#: Structured loan tables with the feed and source system each comes from.
LOAN_TABLES = {"sys_a_loan_trans": ("term_loan_feed", schemas.SOURCE_SYSTEMS["term"]),
               "sys_b_loan_trans": ("facility_feed", schemas.SOURCE_SYSTEMS["facility"])}


@dataclass(frozen=True)
class RunParams:
    """Parameters of a run, injected rather than read from the clock."""

    #: Stamped as the report's ``ingestion_ts``.
    report_ts: dt.datetime = dt.datetime(2026, 1, 1, 0, 0, 0)
    #: Country whose customers must carry a state.
    home_country: str = "NR"
    #: Digits of loan, account and customer ids, one number or one per column.
    id_digits: int | Mapping[str, int] = quality.ID_DIGITS


class LoanMart:
    """Structured, curated and report layers over one landing folder."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str | None = None,
                 params: RunParams | None = None, through: dt.date | None = None,
                 systems: Sequence[tuple[schemas.LendingSystem, DataFrame, DataFrame]] = (),
                 later: LoanMart | None = None):
        """``through`` limits the feeds to files delivered up to that date (a run on that day).

        ``later`` is a mart of a later day over the same feeds, not released yet: its loan
        versions, cut off at ``through``, are this mart's.

        ``systems`` adds further lending systems, each followed by its loan feed and its client feed.
        """
        self.spark = spark
        self.landing_dir = landing_dir
        self.through = through
        self._later = later
        self.root = root or new_run_folder(spark, "mart")
        self.store = TableStore(spark, self.root)
        self.params = params or RunParams()
        self._systems = {system.table: system for system, _, _ in systems}
        self._system_feeds = {system.table: (loans, clients) for system, loans, clients in systems}
        #: Structured loan tables with the source system of each.
        self._sources = {name: source for name, (_, source) in LOAN_TABLES.items()}
        self._sources |= {name: system.name for name, system in self._systems.items()}
        self._tables: dict[str, DataFrame] = {}
        #: The structured loan tables as earlier runs left them, and their high-water marks.
        self._before = {name: self.store.read(name) for name in self._sources}
        self._marks = {name: self.store.high_water(name) for name in self._sources}

    # -- feeds ---------------------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        return self._delivered(read_feed(self.spark, self.landing_dir, name))

    def _delivered(self, feed: DataFrame) -> DataFrame:
        return feed if self.through is None else feed.where(F.col("delivery_date") <= F.lit(self.through))

    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.feed(name) for name in schemas.FEEDS}

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.landing_dir, name)

    def term_rows(self) -> DataFrame:
        """Conformed term-loan records, landing columns kept (not stored)."""
        return structured.conform_term_loans(self.feed("term_loan_feed"))

    def facility_rows(self) -> DataFrame:
        return structured.conform_facilities(self.feed("facility_feed"))

    def _customer_rows(self) -> DataFrame:
        """Conformed customer records of the customer feed and of further lending systems."""
        rows = structured.conform_customers(self.feed("customer_feed"))
        for name, system in self._systems.items():
            clients = self._delivered(self._system_feeds[name][1])
            rows = rows.unionByName(structured.conform(clients, system.client_columns, schemas.CUSTOMER_DEMOGRAPHICS))
        return rows

    def customer_records(self) -> DataFrame:
        """Conformed customer records with a key, repeated rows once, landing columns kept."""
        return (self._customer_rows()
                .where(F.col("customer_id").isNotNull())
                .dropDuplicates(["source_file", "line_no"]))

    def _loan_rows(self, name: str, after: dt.date | None = None) -> DataFrame:
        """Conformed records behind one structured loan table, of files delivered after a date.

        The date is a plain value in the filter, so it reaches the scan: a
        daily run reads the new day's records only.
        """
        system = self._systems.get(name)
        rows = self._delivered(self._system_feeds[name][0]) if system else self.feed(LOAN_TABLES[name][0])
        if after is not None:
            rows = rows.where(F.col("delivery_date") > F.lit(after))
        if system:
            return structured.conform(rows, system.loan_columns, schemas.SYS_B)
        return (structured.conform_term_loans if name == "sys_a_loan_trans" else structured.conform_facilities)(rows)

    def versions_of(self, name: str) -> DataFrame:
        """One loan feed parsed and dealt by loan once per run: its loan versions.

        Kept for the run (memory, spilling to disk) rather than written: the
        structured load, the masters and the histories reuse it, and a lost
        block is recomputed from the feed.
        """
        if self._later is not None:
            return curated.versions_through(self._later.versions_of(name), self.through)
        kept = f"loan_versions_{name}"
        if kept not in self._tables:
            versions = curated.feed_versions(self._loan_rows(name), self._sources[name])
            self._tables[kept] = curated.without_stamps(versions).persist(StorageLevel.MEMORY_AND_DISK)
        return curated.stamped(self._tables[kept], self._sources[name])

    def release(self) -> None:
        """Drop what this run keeps in memory; stored tables stay."""
        for name in [name for name in self._tables if name.startswith("loan_versions_")]:
            self._tables.pop(name).unpersist()

    def _new_rows(self, name: str) -> DataFrame:
        """Conformed records of one loan feed that this run loads."""
        return self._loan_rows(name, self._marks[name])

    def _new_day_rows(self, name: str) -> DataFrame:
        """Day rows of the records that this run loads; on a first load all of them."""
        if self._marks[name] is None:
            return self.versions_of(name).drop("next_delivery")
        return curated.loan_day_rows(self._new_rows(name), self._sources[name])

    def _deciding_versions(self) -> DataFrame:
        """Loan versions that the account master follows from: those of loaded records only."""
        if all(table is None for table in self._before.values()):
            return self.loan_versions()
        new = reduce(DataFrame.unionByName, map(self._new_day_rows, self._sources))
        empty = self.spark.createDataFrame([], new.select(*schemas.LOAN_COLUMNS).schema)
        return curated.touched_versions(
            self._union_of({name: empty if t is None else t for name, t in self._before.items()}), new)

    def _union_of(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        others = {system.name: tables[name] for name, system in self._systems.items()}
        return curated.structured_union(tables["sys_a_loan_trans"], tables["sys_b_loan_trans"], others)

    def loan_versions(self) -> DataFrame:
        """Loan versions of all loan feeds."""
        return reduce(DataFrame.unionByName, map(self.versions_of, self._sources))

    def facility_versions(self) -> DataFrame:
        """Versions of the facility feed's loans alone."""
        return self.versions_of("sys_b_loan_trans")

    # -- storage helpers -------------------------------------------------------
    def _build(self, name: str, make: Callable[[DataFrame | None], dict[str, DataFrame]]) -> DataFrame:
        """Build ``name`` once: ``make(previous)`` returns the tables to commit together."""
        if name not in self._tables:
            committed = self.store.commit(make(self.store.read(name)))
            self._tables.update(committed)
        return self._tables[name]

    # -- structured layer ----------------------------------------------------
    def _loan_table(self, name: str, columns: list[str]) -> DataFrame:
        def make(previous):
            if self._marks[name] is None:
                newest = self.versions_of(name).where(F.col("next_delivery").isNull())
                loaded = replace_by_key(previous, newest.select(*columns), ["loan_id"])
            else:
                loaded = structured.apply_loan_batches(self._new_day_rows(name), previous, columns)
            rejects = structured.blank_key_rows(self._new_rows(name))
            earlier = self.store.read(f"{name}_quarantine")
            return {name: loaded,
                    f"{name}_quarantine": rejects if earlier is None else earlier.unionByName(rejects)}
        return self._build(name, make)

    def sys_a(self) -> DataFrame:
        """Structured term loans, one current row per loan."""
        return self._loan_table("sys_a_loan_trans", schemas.TERM_COLUMNS)

    def sys_b(self) -> DataFrame:
        """Structured facilities, one current row per facility."""
        return self._loan_table("sys_b_loan_trans", schemas.LOAN_COLUMNS)

    def system_loans(self) -> dict[str, DataFrame]:
        """Structured loan tables of further lending systems, by table name."""
        return {name: self._loan_table(name, schemas.LOAN_COLUMNS) for name in self._systems}

    def customer_demographics(self) -> DataFrame:
        return self._build("customer_demographics", lambda _prev: {
            "customer_demographics": structured.structured_customers(self._customer_rows())})

    def country_ref(self) -> DataFrame:
        return self._build("country_ref", lambda _prev: {
            "country_ref": structured.structured_countries(self.lookup("country_lookup"))})

    def country_state_ref(self) -> DataFrame:
        return self._build("country_state_ref", lambda _prev: {
            "country_state_ref": structured.structured_states(self.lookup("state_lookup"))})

    def structured_loans(self) -> DataFrame:
        """All structured loan tables tagged with ``source_system``."""
        return self._union_of({"sys_a_loan_trans": self.sys_a(), "sys_b_loan_trans": self.sys_b(), **self.system_loans()})

    # -- curated layer -------------------------------------------------------
    def tbl_loan(self, exposure_basis: str = "limit") -> DataFrame:
        name = "tbl_loan" if exposure_basis == "limit" else f"tbl_loan_{exposure_basis}"

        def make(_previous):
            loans = curated.curated_loans(self.sys_a(), self.sys_b(), exposure_basis)
            for table, rows in self.system_loans().items():
                drawn = exposure_basis == "utilized" and "utilized_amount" in self._systems[table].loan_columns
                loans = loans.unionByName(curated.loans_of_system(rows, "utilized_amount" if drawn else "loan_amount"))
            return {name: loans}
        return self._build(name, make)

    def tbl_account_loan(self) -> DataFrame:
        """The bridge, stored ordered by account and origination date."""
        return self._build("tbl_account_loan", lambda _prev: {
            "tbl_account_loan": self.structured_loans().select(*schemas.TBL_ACCOUNT_LOAN_COLUMNS)
            .orderBy(F.asc_nulls_last("account_id"), F.asc_nulls_last("origination_date"))})

    def tbl_account(self, mode: str = "upsert") -> DataFrame:
        name = "tbl_account" if mode == "upsert" else f"tbl_account_{mode}"

        def make(previous):
            derived = curated.accounts_from_versions(self._deciding_versions(), mode)
            if mode == "upsert":
                nxt = merge_upsert(previous, derived, ["account_id"],
                                   ["customer_id", "batch_date", "ingestion_ts"], unique_source=True)
            else:
                nxt = insert_new_keys(previous, derived, ["account_id"])
            return {name: nxt}
        return self._build(name, make)

    def tbl_customer(self, mode: str = "upsert") -> DataFrame:
        name = "tbl_customer" if mode == "upsert" else f"tbl_customer_{mode}"

        def make(previous):
            chosen = curated.curated_customers(self.customer_records(), self.country_state_ref(),
                                               self.country_ref(), mode)
            if mode == "upsert":
                nxt = merge_upsert(previous, chosen, ["customer_id"],
                                   [c for c in schemas.TBL_CUSTOMER_COLUMNS if c != "customer_id"], unique_source=True)
            else:
                nxt = insert_new_keys(previous, chosen, ["customer_id"])
            return {name: nxt}
        return self._build(name, make)

    # -- report ----------------------------------------------------------------
    def monthly_loan_sales(self, exposure_basis: str = "limit", approximate: bool = False) -> DataFrame:
        """The monthly report, not published: what the curated checks and exports read."""
        return report.monthly_loan_sales(*self.report_inputs(exposure_basis), self.params.report_ts, approximate)

    def publish_monthly_loan_sales(self, exposure_basis: str = "limit", approximate: bool = False,
                                   view_name: str | None = None) -> DataFrame:
        """Publish the monthly report as a view of the session, and return it."""
        df = self.monthly_loan_sales(exposure_basis, approximate)
        name = view_name or ("monthly_loan_sales" if exposure_basis == "limit"
                             else f"monthly_loan_sales_{exposure_basis}")
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def report_inputs(self, exposure_basis: str = "limit") -> tuple[DataFrame, ...]:
        """Loans, bridge, accounts and customers, stored.

        The loan versions behind them are let go as soon as both loan tables and the
        accounts are stored, so that the sorts and joins that follow have the memory.
        """
        loans, accounts = self.tbl_loan(exposure_basis), self.tbl_account()
        self.release()
        return loans, self.tbl_account_loan(), accounts, self.tbl_customer()

    def customer_exposure(self) -> DataFrame:
        """Loans, accounts and exposure per account owner, stored."""
        return self._build("customer_exposure", lambda _prev: {
            "customer_exposure": report.exposure_per_customer(*self.report_inputs())})

    # -- data quality ----------------------------------------------------------
    def structured_tables(self) -> dict[str, DataFrame]:
        return {"sys_a_loan_trans": self.sys_a(), "sys_b_loan_trans": self.sys_b(),
                "customer_demographics": self.customer_demographics()}

    def curated_tables(self) -> dict[str, DataFrame]:
        return {"tbl_loan": self.tbl_loan(), "tbl_account": self.tbl_account(),
                "tbl_customer": self.tbl_customer(), "tbl_account_loan": self.tbl_account_loan(),
                "monthly_loan_sales": self.monthly_loan_sales()}

    def structured_dq_report(self) -> DataFrame:
        """The 43 structured checks, graded and stored as the check report table."""
        return self._build("dq_report_structured", lambda _prev: {
            "dq_report_structured": quality.structured_report(self.structured_tables(), self.params.id_digits)})

    def curated_dq_report(self) -> DataFrame:
        """The 48 curated checks, graded and stored as the check report table."""
        return self._build("dq_report_curated", lambda _prev: {
            "dq_report_curated": quality.curated_report(self.curated_tables())})

    def gate(self, layer: str) -> DataFrame:
        report_df = self.structured_dq_report() if layer == "structured" else self.curated_dq_report()
        return checks.gate(report_df, layer)
