"""Versioned table storage with an atomic commit log.

Plain Parquet has no ``MERGE`` and overwriting a path that the same plan
reads destroys the input, so every state change writes a *new* folder and
then appends a row to the commit log naming it. Readers only follow the
log: a batch whose data was written but whose commit row was not is never
visible, and a restart resumes from the last committed version and its
high-water mark. Several tables committed together share one log file, so a
reader sees all of them switch at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("high_water", T.DateType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


class TableStore:
    """Tables under one root folder, each a chain of committed versions.

    One store instance is the single writer of its root for as long as it is
    used; it reads the commit log once and keeps its own commits in memory.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_commits"
        self._entries: list | None = None
        self._written: dict[str, tuple] = {}

    # -- reading -----------------------------------------------------------
    def log(self) -> DataFrame:
        """Every commit row so far (empty before the first commit)."""
        try:
            return self.spark.read.schema(COMMIT_LOG).parquet(self.log_dir)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_LOG)

    def _log_entries(self) -> list:
        """The newest entry of each table, and this store's own later ones."""
        if self._entries is None:
            newest = F.max_by(F.struct(*COMMIT_LOG.names), "version").alias("entry")
            self._entries = [tuple(r.entry) for r in self.log().groupBy("table_name").agg(newest).collect()]
        return self._entries

    def _latest(self, name: str):
        mine = [e for e in self._log_entries() if e[0] == name]
        if not mine:
            return None
        latest = max(mine, key=lambda e: e[1])
        return dict(zip(COMMIT_LOG.names, latest))

    def exists(self, name: str) -> bool:
        return self._latest(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The last committed version of ``name``, or None if never committed."""
        latest = self._latest(name)
        if latest is None:
            return None
        return self.spark.read.parquet(latest["path"])

    def high_water(self, name: str) -> dt.date | None:
        """The stored high-water mark (newest ``batch_date``) of ``name``."""
        latest = self._latest(name)
        return None if latest is None else latest["high_water"]

    # -- writing -----------------------------------------------------------
    def write_data(self, name: str, df: DataFrame, mark_column: str | None = "batch_date") -> str:
        """Write ``df`` to a fresh folder for ``name`` and return the folder.

        The row count and the newest ``mark_column`` value are observed while
        writing. Nothing is visible to readers until :meth:`publish` names the
        folder.
        """
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        seen = Observation()
        stats = [F.count(F.lit(1)).alias("rows")]
        if mark_column and mark_column in df.columns:
            stats.append(F.max(mark_column).alias("mark"))
        df.observe(seen, *stats).write.mode("errorifexists").parquet(path)
        self._written[path] = (seen.get.get("mark"), seen.get["rows"])
        return path

    def publish(self, paths: Mapping[str, str]) -> None:
        """Atomically make the written folders the current versions."""
        next_version = max((e[1] for e in self._log_entries()), default=0) + 1
        now = dt.datetime.now(dt.timezone.utc)
        entries = []
        for name, path in paths.items():
            if path not in self._written:
                raise ValueError(f"{path} was not written by this store")
            mark, count = self._written[path]
            entries.append((name, next_version, path, mark, count, now))
        (self.spark.createDataFrame(entries, COMMIT_LOG)
         .coalesce(1).write.mode("append").parquet(self.log_dir))
        self._log_entries().extend(entries)

    def commit(self, tables: Mapping[str, DataFrame],
               mark_column: str | None = "batch_date") -> dict[str, DataFrame]:
        """Write and publish several tables as one atomic change; return them re-read."""
        paths = {name: self.write_data(name, df, mark_column) for name, df in tables.items()}
        self.publish(paths)
        return {name: self.spark.read.parquet(path) for name, path in paths.items()}
