"""Delivered CSV files landed as feed tables, stored by delivery date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.sources import read_delivered_csv, read_feed
from loanmart.sources.feeds import table_path


def land_csv(spark: SparkSession, root: str, folders: Mapping[str, str], log: DataFrame, landing_dir: str) -> None:
    """Land the logged CSV files of each feed in ``{feed: folder below root}`` as tables in ``landing_dir``.

    Each delivery date has its own partition and replaces what was landed for it
    before, so landing the same files again changes nothing.
    """
    for feed, folder in folders.items():
        (read_delivered_csv(spark, root, feed, folder, log)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delivery_date").parquet(table_path(landing_dir, feed)))


def landed_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed record of all feeds, with its values as text in the feed's column order."""
    found = None
    for feed, spec in schemas.FEEDS.items():
        rows = read_feed(spark, landing_dir, feed).select(
            F.lit(feed).alias("feed"), "source_file", "line_no", "delivery_date", "landed_at",
            F.array(*spec.value_columns).alias("fields"))
        found = rows if found is None else found.unionByName(rows)
    return found


def _records_sql(feed: str) -> str:
    values = schemas.FEEDS[feed].value_columns
    return f"""
SELECT '{feed}' AS feed, source_file,
       CAST(1 + row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS INTEGER) AS line_no,
       delivery_date, landed_at, [{", ".join(f"nullif({c}, '')" for c in values)}] AS fields
FROM (SELECT DISTINCT * FROM {feed})"""


#: Reference SQL (DuckDB): the landed records, from the feed tables that the files were made of.
LANDED_RECORDS_SQL = "\nUNION ALL".join(map(_records_sql, schemas.FEEDS))
