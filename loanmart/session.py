"""Spark session helpers and the shared storage folder.

Stored tables, stream checkpoints and exports live under the folder the
cluster names in ``spark.checkpoint.dir``. A local session without that
setting (a laptop, a test) gets a fresh folder of its own; a cluster session
without it is refused, because a machine-local folder does not survive the
loss of an executor or the driver host.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that every loanmart session wants. AQE re-plans joins at run time
#: (broadcast when a side turns out small, splitting skewed partitions) and
#: the UTC session zone makes timestamps agree across drivers.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "loanmart") -> SparkSession:
    """A local session with loanmart's settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored state, read from ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a new private folder is
    made and registered as the checkpoint folder, so later calls agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)"
        )
    folder = tempfile.mkdtemp(prefix="loanmart-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh, unique folder name under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/loanmart/{prefix}-{uuid.uuid4().hex[:12]}"
