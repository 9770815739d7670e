"""The loan history in two times: when values were valid, and when that was known.

A file that lands late changes what had been known about earlier days. Keeping both
times lets a past report be reproduced with exactly what was known that day.

A landing that only adds a newer delivery date to a loan leaves all its earlier
versions alone, except that the open one may end. So a loan's history is worked out
anew only when a late or corrected delivery lands; between two such landings (a
*stretch*) one pass over the loan's rows tells from which day on each version was
known, and from which day on its end was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators import latest_per_key
from loanmart.plans import curated
from loanmart.plans.history import LOAN_TRACKED

LOAN = ["source_system", "loan_id"]
#: Loans sort by a hash first: ids begin alike, and comparing long common beginnings is slow.
PLACED = ["place", *LOAN]
#: Landed rows that one task works on, so that its memory doesn't grow with the feeds.
ROWS_PER_TASK = 250_000


def landed_rows(rows: DataFrame, source_system: str) -> DataFrame:
    """Per loan, delivery date and UTC landing day: the record that counts from that day on."""
    tagged = curated.tag_source(rows, source_system).where(F.col("loan_id").isNotNull())
    return latest_per_key(tagged.withColumn("landed_on", F.to_date("ingestion_ts")),
                          [*LOAN, "delivery_date", "landed_on"], ["landed_at", "source_file", "line_no"], LOAN_TRACKED)


def _in_stretches(landed: DataFrame) -> DataFrame:
    """Landed rows once per stretch that they are known in, with the days ``[begins, ends)`` of the stretch.

    A stretch is a span of landing days in which each landing only adds newer delivery dates to the loan.
    """
    by_day = Window.partitionBy(*PLACED).orderBy(F.unix_date("landed_on"))
    newest_before = F.max("delivery_date").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    first = F.min("delivery_date").over(by_day.rangeBetween(Window.currentRow, Window.currentRow))
    late = landed.withColumns({"newest_before": newest_before, "first": first}).withColumn(
        "late", F.when(F.col("newest_before").isNull() | (F.col("first") <= F.col("newest_before")), F.struct("landed_on")))
    days = late.withColumn("days", F.sort_array(F.collect_set("late").over(Window.partitionBy(*PLACED))))
    span = lambda day, i: F.struct(day["landed_on"].alias("begins"), F.get("days", i + 1)["landed_on"].alias("ends"))
    return days.select(*PLACED, "delivery_date", "landed_on", *LOAN_TRACKED, F.inline(F.transform("days", span))).where(
        F.col("ends").isNull() | (F.col("landed_on") < F.col("ends")))


def loan_history_as_known(landed: DataFrame) -> DataFrame:
    """Every row of every day's known loan history, with the days ``[known_from, known_to)`` it was in it.

    ``landed`` are the :func:`landed_rows` of both feeds, stored, as they are counted
    first. Rows with a null ``known_to`` are the history known today. A row that a late
    file takes out of the history and a later one brings back gives two rows.
    """
    tasks = max(landed.sparkSession.sparkContext.defaultParallelism, 1 + landed.count() // ROWS_PER_TASK)
    dealt = landed.repartition(tasks, *LOAN).withColumn("place", F.xxhash64(*LOAN))
    stretch = [*PLACED, "begins", "ends"]
    landings = Window.partitionBy(*stretch).orderBy("delivery_date", "landed_on")
    rows = _in_stretches(dealt).withColumn("following", F.lead(F.struct("delivery_date")).over(landings)).where(
        F.col("following").isNull() | ~F.col("following.delivery_date").eqNullSafe(F.col("delivery_date"))) \
        .withColumn("known", F.greatest("landed_on", "begins"))
    by_date = Window.partitionBy(*stretch).orderBy("delivery_date")
    values = F.struct(*LOAN_TRACKED)
    starts = rows.withColumn("before", F.lag(values).over(by_date)).where(
        F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    ended = starts.withColumns({"next_start": F.lead("delivery_date").over(by_date), "end_known": F.lead("known").over(by_date)})
    span = lambda valid_to, since, until: F.struct(valid_to.alias("valid_to"), since.alias("known_from"), until.alias("known_to"))
    spans = F.array(span(F.lit(None).cast("date"), F.col("known"), F.coalesce("end_known", "ends")),
                    span(F.col("next_start"), F.col("end_known"), F.col("ends")))
    pieces = ended.select(*PLACED, *LOAN_TRACKED, F.col("delivery_date").alias("valid_from"), F.explode(spans).alias("span")) \
        .select(*PLACED, *LOAN_TRACKED, "valid_from", "span.*") \
        .where(F.col("known_from").isNotNull() & (F.col("known_to").isNull() | (F.col("known_from") < F.col("known_to"))))
    return _joined_up(pieces)


def _joined_up(pieces: DataFrame) -> DataFrame:
    """Equal rows of stretches that follow each other as one row.

    A day's history has at most one row per loan and ``valid_from``, so the row to
    continue is the one before.
    """
    by_day = Window.partitionBy(*PLACED, "valid_from").orderBy("known_from")
    row = F.struct(*LOAN_TRACKED, "valid_to")
    marked = pieces.withColumns({
        "goes_on": F.lag(row).over(by_day).eqNullSafe(row) & F.lag("known_to").over(by_day).eqNullSafe(F.col("known_from")),
        "before": F.lag("known_to").over(by_day),
        "last": F.last("known_to").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    series = marked.where(~F.col("goes_on")).withColumn("next", F.lead(F.struct("before")).over(by_day))
    return series.select(*LOAN, *LOAN_TRACKED, "valid_from", "valid_to", "known_from",
                         F.when(F.col("next").isNull(), F.col("last")).otherwise(F.col("next.before")).alias("known_to"))


def known_on(history: DataFrame, day) -> DataFrame:
    """The loan history as it was known at the end of ``day``."""
    return history.where((F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(day)))) \
        .drop("known_from", "known_to")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the whole history of a loan once per landing day.

_TRACKED = ", ".join(LOAN_TRACKED)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in LOAN_TRACKED)

LOAN_HISTORY_AS_KNOWN_SQL = f"""WITH {curated.CURATED_CTES},
landings AS (
  SELECT *, lead(k) OVER (PARTITION BY source_system, loan_id ORDER BY k) AS next_k,
         row_number() OVER (PARTITION BY source_system, loan_id ORDER BY k) AS nth
  FROM (SELECT DISTINCT source_system, loan_id, CAST(ingestion_ts AS DATE) AS k FROM loan_rows)),
known AS (
  SELECT l.k, l.next_k, l.nth, r.* FROM landings l JOIN loan_rows r USING (source_system, loan_id)
  WHERE CAST(r.ingestion_ts AS DATE) <= l.k
  QUALIFY row_number() OVER (PARTITION BY source_system, loan_id, l.k, delivery_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {_CHANGED} AS is_start
  FROM known WINDOW w AS (PARTITION BY source_system, loan_id, k ORDER BY delivery_date)),
histories AS (
  SELECT source_system, loan_id, {_TRACKED}, delivery_date AS valid_from,
         lead(delivery_date) OVER (PARTITION BY source_system, loan_id, k ORDER BY delivery_date) AS valid_to, k, next_k, nth
  FROM marked WHERE is_start),
series AS (
  SELECT *, nth - row_number() OVER (PARTITION BY source_system, loan_id, {_TRACKED}, valid_from, valid_to ORDER BY k) AS run
  FROM histories)
SELECT source_system, loan_id, {_TRACKED}, valid_from, valid_to, min(k) AS known_from,
       CASE WHEN bool_or(next_k IS NULL) THEN NULL ELSE max(next_k) END AS known_to
FROM series GROUP BY source_system, loan_id, {_TRACKED}, valid_from, valid_to, run"""
