"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanmart.session import new_run_folder


def stored(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, or below ``root``, and read back.

    Later steps then read the files instead of computing ``df`` again, also
    after an executor is lost.
    """
    path = f"{root}/{name}-{uuid.uuid4().hex}" if root else new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_before(spark: SparkSession, name: str, root: str) -> DataFrame | None:
    """What an earlier run stored completely below ``root`` under ``name``, if anything."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return spark.read.parquet(found[0].getPath().getParent().toString()) if found else None


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
