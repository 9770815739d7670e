"""Landing-zone audits: files, late arrivals, missing days, rejects, load statistics.

A *record* is one delivered line, identified by (``source_file``,
``line_no``); rows equal in both are copies of one record. A *file* is one
``source_file`` with one delivery date and one landing time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.functions import clean_text, unparsable_clean
from loanmart.plans import structured
from loanmart.plans import sql_text as q

AUDIT_COLUMNS = ["feed", "source_file", "delivery_date", "landed_at", "row_count",
                 "distinct_records", "repeated_rows", "malformed_records"]


def _malformed(spec: schemas.FeedSpec):
    """Whether a cleaned record has a typed value that does not parse."""
    flag = F.lit(False)
    for column, kind in spec.typed.items():
        flag = flag | unparsable_clean(column, kind)
    return flag


def _cleaned(feed_name: str, feed: DataFrame) -> DataFrame:
    return clean_text(feed, schemas.FEEDS[feed_name].value_columns)


def file_audit(feed_name: str, feed: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct records, repeated rows and malformed records.

    Two partial aggregates (per record, then per file) keep a large file from
    being gathered in one task before its counts are combined.
    """
    spec = schemas.FEEDS[feed_name]
    per_record = _cleaned(feed_name, feed).groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(_malformed(spec)).alias("bad"),
        F.max("delivery_date").alias("delivery_date"),
        F.max("landed_at").alias("landed_at"),
    )
    per_file = per_record.groupBy("source_file").agg(
        F.max("delivery_date").alias("delivery_date"),
        F.max("landed_at").alias("landed_at"),
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if("bad").alias("malformed_records"),
    )
    return per_file.select(
        F.lit(feed_name).alias("feed"), "source_file", "delivery_date", "landed_at",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_records").cast("bigint").alias("distinct_records"),
        (F.col("row_count") - F.col("distinct_records")).cast("bigint").alias("repeated_rows"),
        F.col("malformed_records").cast("bigint").alias("malformed_records"),
    )


def landing_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    parts = [file_audit(name, df) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def files_of(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per delivered file: feed, source_file, delivery_date, landed_at, row_count."""
    parts = [df.groupBy("source_file").agg(
        F.max("delivery_date").alias("delivery_date"), F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count")).withColumn("feed", F.lit(name))
        for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "source_file", "delivery_date", "landed_at", "row_count")


def first_landings(files: DataFrame) -> DataFrame:
    """Per (feed, delivery_date): when its first file landed. Bounded by the calendar."""
    return files.groupBy("feed", "delivery_date").agg(F.min("landed_at").alias("first_landed"))


def late_files(files: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Files that landed after a file of a later delivery date of the same feed.

    ``overtaken_by`` is the newest delivery date among same-feed files that
    landed strictly earlier. It depends only on the earliest landing of each
    (feed, delivery date) — ``first``, computed from ``files`` unless given
    (a stream passes what has landed so far), a table bounded by the
    calendar. That table is summarised per landing day as a running maximum
    over a per-feed calendar (bounded windows), and each file joins it twice
    by (feed, landing day): once for every earlier day, once for earlier
    landings on its own day.
    """
    first = (first if first is not None else first_landings(files)) \
        .withColumn("land_day", F.to_date("first_landed"))
    files = files.withColumn("land_day", F.to_date("landed_at"))

    days = first.select("feed", "land_day").unionByName(files.select("feed", "land_day"))
    span = days.groupBy("feed").agg(F.min("land_day").alias("lo"), F.max("land_day").alias("hi"))
    calendar = span.select("feed", F.explode(F.sequence("lo", "hi")).alias("land_day"))
    day_max = first.groupBy("feed", "land_day").agg(F.max("delivery_date").alias("day_max"))
    by_day = Window.partitionBy("feed").orderBy("land_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = (calendar.join(day_max, ["feed", "land_day"], "left")
             .select("feed", "land_day", F.max("day_max").over(by_day).alias("prior_max")))

    same_day = (files.select("feed", "source_file", "land_day", "landed_at")
                .join(first.select("feed", "land_day", "first_landed",
                                   F.col("delivery_date").alias("other_date")),
                      ["feed", "land_day"])
                .where(F.col("first_landed") < F.col("landed_at"))
                .groupBy("source_file").agg(F.max("other_date").alias("same_day_max")))

    scored = (files.join(prior, ["feed", "land_day"], "left")
              .join(same_day, "source_file", "left")
              .withColumn("overtaken_by", F.greatest("prior_max", "same_day_max")))
    return (scored.where(F.col("overtaken_by") > F.col("delivery_date"))
            .select("feed", "source_file", "delivery_date", "landed_at",
                    F.col("row_count").cast("bigint").alias("row_count"), "overtaken_by"))


def missing_deliveries(spark: SparkSession, feeds: Mapping[str, DataFrame],
                       start: dt.date, end: dt.date) -> DataFrame:
    """Per feed, the calendar days of ``[start, end]`` without any delivered file."""
    parts = []
    for name, df in feeds.items():
        days = spark.range(1).select(
            F.lit(name).alias("feed"),
            F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
        delivered = df.select(F.col("delivery_date").alias("day")).distinct()
        parts.append(days.join(delivered, "day", "left_anti").select("feed", "day"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_reasons(feed_name: str, feed: DataFrame) -> DataFrame:
    """Per delivered record: its feed, trimmed key and sorted reasons for rejection."""
    spec = schemas.FEEDS[feed_name]
    entries = [F.when(F.col(f"__clean_{spec.key_column}").isNull(), F.lit("blank_key"))]
    entries += [F.when(unparsable_clean(f"__clean_{c}", kind), F.lit(f"unparsable:{c}"))
                for c, kind in spec.typed.items()]
    checked = [spec.key_column, *spec.typed]
    cleaned = clean_text(feed.select(*feed.columns, *[F.col(c).alias(f"__clean_{c}") for c in checked]),
                         [f"__clean_{c}" for c in checked])
    return cleaned.select(
        F.lit(feed_name).alias("feed"), "source_file", "line_no",
        F.col(f"__clean_{spec.key_column}").alias("record_key"),
        F.array_sort(F.array_compact(F.array(*entries))).alias("reasons"),
        *[c for c in feed.columns if c not in ("source_file", "line_no")],
    )


def quarantine(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected records (blank key or unparsable typed value), one row per record."""
    parts = [record_reasons(name, df).where(F.size("reasons") > 0)
             .select("feed", "source_file", "line_no", "record_key", "reasons")
             .dropDuplicates(["source_file", "line_no"])
             for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loadable_records(feed_name: str, feed: DataFrame) -> DataFrame:
    """Delivered rows of a feed that no quarantine reason rejects, in the feed's schema."""
    spec = schemas.FEEDS[feed_name]
    return record_reasons(feed_name, feed).where(F.size("reasons") == 0).select(*spec.schema.names)


def schema_conformance(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed value column: records whose value is unparsable or too long."""
    parts = []
    for name, df in feeds.items():
        spec = schemas.FEEDS[name]
        records = _cleaned(name, df.dropDuplicates(["source_file", "line_no"]))
        aggs = []
        for c in spec.value_columns:
            bad = F.lit(False)
            if c in spec.typed:
                bad = bad | unparsable_clean(c, spec.typed[c])
            if c in spec.lengths:
                bad = bad | (F.length(c) > spec.lengths[c])
            aggs.append(F.count_if(bad).alias(c))
        counts = records.agg(*aggs)
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("feed"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("violations"))
            for c in spec.value_columns]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table column: rows, nulls and the null share (null for an empty table)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("__rows").cast("bigint").alias("rows"),
                     F.col(c).cast("bigint").alias("nulls"),
                     F.try_divide(F.col(c).cast("double"), F.col("__rows").cast("double")).alias("null_share"))
            for c in df.columns]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_load_stats(conformed: Mapping[str, DataFrame]) -> DataFrame:
    """Per loan feed and delivery date: records, rejects, and keys inserted or replaced.

    ``conformed`` maps a source system to its conformed feed rows. A key is
    new on the first date it is delivered with a non-blank id; on later dates
    it replaces the stored row.
    """
    parts = []
    for source, rows in conformed.items():
        records = rows.select("delivery_date", "source_file", "line_no", "loan_id") \
            .dropDuplicates(["source_file", "line_no"])
        per_date = records.groupBy("delivery_date").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("loan_id").isNull()).alias("rejected"))
        keys = records.where(F.col("loan_id").isNotNull()).select("loan_id", "delivery_date").distinct()
        loaded = keys.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("loaded_keys"))
        new = (keys.groupBy("loan_id").agg(F.min("delivery_date").alias("delivery_date"))
               .groupBy("delivery_date").agg(F.count(F.lit(1)).alias("new_keys")))
        stats = per_date.join(loaded, "delivery_date", "left").join(new, "delivery_date", "left")
        parts.append(stats.select(
            F.lit(source).alias("source_system"),
            F.col("delivery_date").alias("batch_date"),
            F.col("records").cast("bigint").alias("records"),
            F.col("rejected").cast("bigint").alias("rejected"),
            F.coalesce("loaded_keys", F.lit(0)).cast("bigint").alias("loaded_keys"),
            F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
            (F.coalesce("loaded_keys", F.lit(0)) - F.coalesce("new_keys", F.lit(0)))
            .cast("bigint").alias("replaced_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _audit_sql(feed: str) -> str:
    spec = schemas.FEEDS[feed]
    bad = " OR ".join([q.unparsable(c, k) for c, k in spec.typed.items()]) or "false"
    return f"""
SELECT '{feed}' AS feed, source_file, max(delivery_date) AS delivery_date, max(landed_at) AS landed_at,
       sum(n) AS row_count, count(*) AS distinct_records, sum(n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE bad) AS malformed_records
FROM (SELECT source_file, line_no, count(*) AS n, bool_or({bad}) AS bad,
             max(delivery_date) AS delivery_date, max(landed_at) AS landed_at
      FROM {feed} GROUP BY source_file, line_no)
GROUP BY source_file"""


LANDING_AUDIT_SQL = "\nUNION ALL ".join(_audit_sql(f) for f in schemas.FEEDS)

_FILES_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS feed, source_file, max(delivery_date) AS delivery_date, max(landed_at) AS landed_at, "
    f"count(*) AS row_count FROM {f} GROUP BY source_file" for f in schemas.FEEDS)

LATE_FILE_DETECTION_SQL = f"""WITH files AS ({_FILES_SQL})
SELECT f.feed, f.source_file, f.delivery_date, f.landed_at, f.row_count,
       (SELECT max(g.delivery_date) FROM files g WHERE g.feed = f.feed AND g.landed_at < f.landed_at) AS overtaken_by
FROM files f
WHERE EXISTS (SELECT 1 FROM files g WHERE g.feed = f.feed AND g.delivery_date > f.delivery_date
              AND g.landed_at < f.landed_at)"""

MISSING_DELIVERIES_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS feed, CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d) "
    f"WHERE CAST(d AS DATE) NOT IN (SELECT delivery_date FROM {f})" for f in schemas.FEEDS)


def _quarantine_sql(feed: str) -> str:
    spec = schemas.FEEDS[feed]
    reasons = [f"CASE WHEN {q.blank(spec.key_column)} IS NULL THEN 'blank_key' END"]
    reasons += [f"CASE WHEN {q.unparsable(c, k)} THEN 'unparsable:{c}' END" for c, k in spec.typed.items()]
    return f"""
SELECT * FROM (
  SELECT DISTINCT '{feed}' AS feed, source_file, line_no, {q.blank(spec.key_column)} AS record_key,
         list_sort(list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL)) AS reasons
  FROM {feed}) WHERE len(reasons) > 0"""


FEED_QUARANTINE_SQL = "\nUNION ALL ".join(_quarantine_sql(f) for f in schemas.FEEDS)


def _conformance_sql(feed: str) -> str:
    spec = schemas.FEEDS[feed]
    parts = []
    for c in spec.value_columns:
        conds = []
        if c in spec.typed:
            conds.append(q.unparsable(c, spec.typed[c]))
        if c in spec.lengths:
            conds.append(f"({q.blank(c)} IS NOT NULL AND length(trim({c}, {q.WS})) > {spec.lengths[c]})")
        parts.append(f"SELECT '{feed}' AS feed, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {' OR '.join(conds) or 'false'}) AS violations FROM r_{feed}")
    return "\nUNION ALL ".join(parts)


SCHEMA_CONFORMANCE_VIOLATIONS_SQL = "WITH " + ", ".join(
    f"r_{f} AS (SELECT DISTINCT * FROM {f})" for f in schemas.FEEDS) + "\n" + \
    "\nUNION ALL ".join(_conformance_sql(f) for f in schemas.FEEDS)


def _null_profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM {table}"
        for c in columns)


NULL_PROFILE_SQL = f"""WITH {structured.STRUCTURED_CTES}
{_null_profile_sql('sys_a_loan_trans', schemas.TERM_COLUMNS)}
UNION ALL {_null_profile_sql('sys_b_loan_trans', schemas.LOAN_COLUMNS)}
UNION ALL {_null_profile_sql('customer_demographics', schemas.CUSTOMER_COLUMNS)}"""


def _stats_sql(source: str, rows: str) -> str:
    return f"""
SELECT '{source}' AS source_system, r.delivery_date AS batch_date, count(*) AS records,
       count(*) FILTER (WHERE r.loan_id IS NULL) AS rejected,
       count(DISTINCT r.loan_id) AS loaded_keys,
       count(DISTINCT r.loan_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM {rows} e WHERE e.loan_id = r.loan_id AND e.delivery_date < r.delivery_date)) AS new_keys,
       count(DISTINCT r.loan_id) FILTER (WHERE EXISTS (
           SELECT 1 FROM {rows} e WHERE e.loan_id = r.loan_id AND e.delivery_date < r.delivery_date)) AS replaced_keys
FROM {rows} r GROUP BY r.delivery_date"""


BATCH_LOAD_STATS_SQL = f"""WITH {structured.STRUCTURED_CTES}
{_stats_sql('loan_sys_a', 'term_rows')}
UNION ALL {_stats_sql('loan_sys_b', 'facility_rows')}"""

HIGH_WATER_MARKS_SQL = f"""WITH {structured.STRUCTURED_CTES}
SELECT 'sys_a_loan_trans' AS table_name, max(batch_date) AS high_water, count(*) AS row_count FROM sys_a_loan_trans
UNION ALL
SELECT 'sys_b_loan_trans', max(batch_date), count(*) FROM sys_b_loan_trans"""
