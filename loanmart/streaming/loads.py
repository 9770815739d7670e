"""Continuous ingestion of landed files with Structured Streaming.

Each stream reads a feed's landing folder as a file stream with the declared
schema and hands every micro-batch to a ``foreachBatch`` handler:

* upserts are a streaming aggregate: Spark's state store keeps one record per
  key, the newest by (delivery_date, landed_at, source_file, line_no), so the
  result does not depend on arrival order and equals the batch load. A
  micro-batch writes only the keys that it changed; readers take each key's last
  write. Sessions that keep many millions of keys should set
  ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider;
* audits and alerts are written per micro-batch into a folder named by the
  batch id, overwritten if the batch is replayed.

Progress is kept in a checkpoint under the store root; a restart resumes from
it. A micro-batch replayed after a failure overwrites its own output, so every
file takes effect exactly once. Runs use ``availableNow`` triggers: process what
has landed, then stop; a scheduler (or a continuous trigger) starts the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.operators import latest_per_key
from loanmart.plans import curated, landing, structured
from loanmart.sources.store import TableStore

ORDER = list(structured.RECORD_ORDER)


def read_feed_stream(spark: SparkSession, folder: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's landing folder as a file stream with the declared schema."""
    reader = spark.readStream.schema(schemas.FEEDS[feed].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(handler).outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _keep_newest(records: DataFrame, key: str, columns: list[str], root: str, table: str,
                 finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Keep each key's newest record in the state store; write the keys that a micro-batch changed.

    A run that changed something ends by committing the table to the store at ``root``.
    """
    newest = latest_per_key(records.where(F.col(key).isNotNull()), [key], ORDER, columns)

    written: list[str] = []

    def write(changed: DataFrame, batch_id: int) -> None:
        rows = finish(changed)
        written[:] = rows.columns
        rows.write.mode("overwrite").parquet(_batch_folder(root, _updates(table), batch_id))

    _run(newest, write, f"{root}/_checkpoints/{table}", "update")
    if written:
        spark = records.sparkSession
        TableStore(spark, root).commit({table: upsert_state(spark, root, table, key, written)})


def _updates(table: str) -> str:
    return f"{table}_updates"


def run_loan_upsert_stream(spark: SparkSession, folder: str, feed: str, root: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Ingest landed term-loan or facility files into the structured table at ``root``."""
    conform, table, columns = {
        "term_loan_feed": (structured.conform_term_loans, "sys_a_loan_trans", schemas.TERM_COLUMNS),
        "facility_feed": (structured.conform_facilities, "sys_b_loan_trans", schemas.LOAN_COLUMNS),
    }[feed]
    _keep_newest(conform(read_feed_stream(spark, folder, feed, max_files_per_trigger)), "loan_id", columns, root, table)


def run_customer_upsert_stream(spark: SparkSession, folder: str, root: str,
                               states: DataFrame, countries: DataFrame,
                               max_files_per_trigger: int | None = None) -> None:
    """Upsert landed customer records, enriched from static lookups, into the master."""
    records = structured.conform_customers(read_feed_stream(spark, folder, "customer_feed", max_files_per_trigger))
    _keep_newest(records, "customer_id", schemas.CUSTOMER_COLUMNS, root, "tbl_customer",
                 lambda changed: curated.enrich_customers(changed, states, countries))


def _batch_folder(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id}"


def run_landing_audit_stream(spark: SparkSession, folder: str, feed: str, root: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Append one audit row per landed file, as its micro-batch arrives."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (landing.file_audit(feed, batch).write.mode("overwrite")
         .parquet(_batch_folder(root, f"landing_audit_stream/feed={feed}", batch_id)))
    _run(read_feed_stream(spark, folder, feed, max_files_per_trigger), handle,
         f"{root}/_checkpoints/landing_audit_{feed}")


def run_late_file_alerts(spark: SparkSession, folder: str, feed: str, root: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Alert on each landed file overtaken by an earlier-landed later delivery date.

    State: per delivery date of the feed, when its first file landed — bounded
    by the calendar — stored as a table version per micro-batch.
    """
    store = TableStore(spark, root)
    state_name = f"late_file_state_{feed}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = landing.files_of({feed: batch})
        seen = landing.first_landings(files)
        previous = store.read(state_name)
        if previous is not None:
            seen = previous.unionByName(seen).groupBy("feed", "delivery_date") \
                .agg(F.min("first_landed").alias("first_landed"))
        state = store.commit({state_name: seen}, mark_column=None)[state_name]
        (landing.late_files(files, state).write.mode("overwrite")
         .parquet(_batch_folder(root, f"late_file_alerts/feed={feed}", batch_id)))
    _run(read_feed_stream(spark, folder, feed, max_files_per_trigger), handle,
         f"{root}/_checkpoints/late_file_alerts_{feed}")


def upsert_state(spark: SparkSession, root: str, table: str, key: str,
                 columns: list[str]) -> DataFrame:
    """The current table of a stream upsert: what the last micro-batch that changed a key wrote for it."""
    return latest_per_key(stream_output(spark, root, _updates(table), [*columns, "batch"]), [key], ["batch"], columns) \
        .select(*columns)


def stream_output(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """What an audit or alert stream has produced so far: its per-batch output folder."""
    try:
        return spark.read.parquet(f"{root}/{name}").select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)).select(*columns)
