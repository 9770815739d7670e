"""The loan book over time: balances, repayments, borrowers and repeated loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.plans import quality

TOTAL = "decimal(25,2)"
CUSTOMER_DETAILS = ["customer_name", "customer_industry", "customer_country_cd", "customer_state_cd"]


# -- loans booked under several spellings ------------------------------------------
def loan_spellings(loans: DataFrame) -> DataFrame:
    """Loans grouped by their id without punctuation and case, per source system.

    One row per canonical id, with every stored spelling, the newest one and
    the exposure of all and of the newest. Ids without a letter or digit are left out.
    """
    amount = F.coalesce("loan_amount", F.lit(0))
    canonical = F.upper(F.regexp_replace("loan_id", "[^A-Za-z0-9]", ""))
    return (loans.withColumn("canonical_id", canonical).where("canonical_id <> ''")
            .groupBy("source_system", "canonical_id")
            .agg(F.sort_array(F.collect_set("loan_id")).alias("loan_ids"),
                 F.max(F.struct("batch_date", "ingestion_ts", "loan_id", amount.alias("amount"))).alias("newest"),
                 F.sum(amount).cast(TOTAL).alias("total_exposure"))
            .select("source_system", "canonical_id", "loan_ids", F.col("newest.loan_id").alias("current_loan_id"),
                    "total_exposure", (F.col("total_exposure") - F.col("newest.amount")).cast(TOTAL)
                    .alias("excess_exposure")))


def current_ids(spellings: DataFrame) -> DataFrame:
    """From every spelling of a loan id to the one the loan is currently delivered under."""
    return spellings.select("source_system", F.explode("loan_ids").alias("loan_id"), "current_loan_id")


# -- exposure from month to month ----------------------------------------------------
def exposure_roll_forward(loan_history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Opening balance, new loans, increases, decreases and closing balance per system and month.

    ``deliveries`` holds the ``delivery_date`` values whose months the report spans.
    Only months in which a loan got a new version can move its balance, so each
    loan contributes one row per such month, not one per month of its life.
    """
    month_end = (loan_history.groupBy("source_system", "loan_id", F.trunc("valid_from", "month").alias("month"))
                 .agg(F.max_by(F.coalesce("loan_amount", F.lit(0)), "valid_from").alias("amount")))
    before = F.lag("amount").over(Window.partitionBy("source_system", "loan_id").orderBy("month"))
    moved = month_end.withColumn("before", before).withColumn("change", F.col("amount") - F.col("before"))
    sums = moved.groupBy("source_system", "month").agg(
        F.count_if(F.col("before").isNull()).alias("new_loans"),
        F.sum(F.when(F.col("before").isNull(), F.col("amount"))).alias("new_exposure"),
        F.sum(F.when(F.col("change") > 0, F.col("change"))).alias("increases"),
        F.sum(F.when(F.col("change") < 0, -F.col("change"))).alias("decreases"))

    months = deliveries.agg(F.trunc(F.min("delivery_date"), "month").alias("first"),
                            F.trunc(F.max("delivery_date"), "month").alias("last")) \
        .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    systems = F.array(*(F.lit(s) for s in schemas.SOURCE_SYSTEMS.values()))
    filled = months.select("month", F.explode(systems).alias("source_system")) \
        .join(sums, ["source_system", "month"], "left").na.fill(0, ["new_loans"]) \
        .withColumns({c: F.coalesce(c, F.lit(0)).cast(TOTAL) for c in ("new_exposure", "increases", "decreases")})
    change = F.col("new_exposure") + F.col("increases") - F.col("decreases")
    closing = F.sum(change).over(Window.partitionBy("source_system").orderBy("month"))
    return filled.withColumn("closing", closing).select(
        "source_system", "month", (F.col("closing") - change).cast(TOTAL).alias("opening_exposure"), "new_loans",
        "new_exposure", "increases", "decreases", F.col("closing").cast(TOTAL).alias("closing_exposure"))


# -- repayments ahead ------------------------------------------------------------------
def repayment_forecast(term_loans: DataFrame) -> DataFrame:
    """Principal, interest and unpaid balance of the term-loan book per month until the last loan matures.

    Loans are repaid in equal monthly instalments. These are proportional to the
    amount lent, so loans of the same month, rate and term are added up first and
    share one schedule: its length is bounded by the calendar, not by the loans.
    Loans that break a value rule, or lack a value, have no schedule.
    """
    c = F.col
    usable = ((c("origination_date") <= c("batch_date")) & (c("loan_amount") > 0)
              & c("interest_rate").between(quality.RATE_MIN, quality.RATE_MAX) & c("term_months").isin(*quality.TERMS))
    pools = (term_loans.where(usable)
             .groupBy(F.trunc("origination_date", "month").alias("start"), "interest_rate", "term_months")
             .agg(F.sum("loan_amount").cast("double").alias("lent"), F.count("*").alias("loans")))
    schedule = pools.withColumn("k", F.explode(F.sequence(F.lit(0), "term_months"))) \
        .withColumn("growth", 1 + c("interest_rate").cast("double") / 12) \
        .withColumn("full", F.pow("growth", "term_months"))

    def unpaid(k):
        return c("lent") * (c("full") - F.pow("growth", k)) / (c("full") - 1)

    due = c("k") > 0
    rows = schedule.select(
        F.add_months("start", c("k")).alias("month"),
        F.when(~due, c("lent")).alias("new_lending"),
        F.when(due, c("loans")).alias("instalments"),
        F.when(due, unpaid(c("k") - 1) - unpaid(c("k"))).alias("principal_due"),
        F.when(due, unpaid(c("k") - 1) * (c("growth") - 1)).alias("interest_due"),
        unpaid(c("k")).alias("closing_balance"))
    cents = lambda name: F.round(F.coalesce(F.sum(name), F.lit(0.0)), 2).alias(name)
    return rows.groupBy("month").agg(
        cents("new_lending"), F.coalesce(F.sum("instalments"), F.lit(0)).alias("instalments"),
        cents("principal_due"), cents("interest_due"), cents("closing_balance"))


# -- borrowers as known when a loan was booked -------------------------------------------
def _valid_on(days: DataFrame, versions: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """``days`` with the ``values`` of the version of its ``key`` valid on its ``day``.

    Versions follow one another without gaps. Each distinct (key, day) is looked up
    once, next to the key's versions in date order, so a key that many rows share
    costs no more than the calendar has days.
    """
    asked = days.where(F.col(key).isNotNull()).select(key, F.col(day).alias("valid_from")).distinct()
    known = versions.select(key, "valid_from", F.struct(*values).alias("found"))
    in_order = Window.partitionBy(key).orderBy("valid_from")
    answers = (known.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
               .withColumn("found", F.last("found", ignorenulls=True).over(in_order))
               .where("asked").select(key, F.col("valid_from").alias(day), "found.*"))
    return days.join(answers, [key, day], "left")


def borrower_at_booking(loan_history: DataFrame, owner_history: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Each loan as first delivered, with its account's owner and that customer's details on that day."""
    booked = (loan_history.groupBy("source_system", "loan_id")
              .agg(F.min_by(F.struct("valid_from", "account_id", "loan_amount"), "valid_from").alias("v"))
              .select("source_system", "loan_id", F.col("v.valid_from").alias("booking_date"),
                      "v.account_id", "v.loan_amount"))
    owned = _valid_on(booked, owner_history, "account_id", "booking_date", ["customer_id"])
    return _valid_on(owned, customer_history, "customer_id", "booking_date", CUSTOMER_DETAILS).select(
        "source_system", "loan_id", "booking_date", "account_id", "loan_amount", "customer_id", *CUSTOMER_DETAILS)


# -- id formats ---------------------------------------------------------------------------
def id_formats(table: str, loans: DataFrame) -> DataFrame:
    """Per id column of a structured loan table, the number of digits most ids have and how many differ."""
    prefixes = quality.ID_PREFIXES[table]
    columns = loans.sparkSession.createDataFrame(list(prefixes.items()), "column_name string, prefix string")
    digits = [F.when(F.col(c).rlike(rf"^{p}[0-9]+\z"), F.length(c) - len(p)) for c, p in prefixes.items()]
    values = loans.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), d.alias("digits"))
        for c, d in zip(prefixes, digits))))).where("value IS NOT NULL")
    counted = values.groupBy("column_name", "digits").agg(F.count("*").alias("rows"))
    commonest = F.max(F.when(F.col("digits").isNotNull(), F.struct("rows", (-F.col("digits")).alias("less"))))
    found = counted.groupBy("column_name").agg(F.sum("rows").alias("rows"), commonest.alias("best"))
    matching = F.coalesce("best.rows", F.lit(0))
    return columns.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", "prefix", (-F.col("best.less")).alias("digits"),
        matching.alias("matching_rows"), (F.coalesce("rows", F.lit(0)) - matching).alias("violations"))


# -- restated reports -----------------------------------------------------------------------
REPORT_KEYS = ["origination_month", "us_region", "industry", "loan_product"]
REPORT_MEASURES = ["loan_count", "total_exposure", "unique_customers"]


def restatement(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two versions of the monthly report, per group; null keys equal each other."""
    measures = F.struct(*REPORT_MEASURES)
    both = old.select(*REPORT_KEYS, measures.alias("old")).unionByName(
        new.select(*REPORT_KEYS, measures.alias("new")), allowMissingColumns=True)
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("restated"))
    return both.groupBy(*REPORT_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new")).select(
        *REPORT_KEYS, change.alias("change"),
        *(F.col(f"{side}.{m}").alias(f"{side}_{m}") for m in REPORT_MEASURES for side in ("old", "new")))
