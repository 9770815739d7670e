"""Reading delivered feeds and lookups with their declared schemas.

A landing folder holds one table per feed (``<feed>.parquet``) whose rows
carry the raw text of each delivered CSV field plus the landing columns; the
same readers accept a folder of delivered CSV files for each feed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanmart import schemas


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """A delivered feed table, read with its declared schema (no inference)."""
    spec = schemas.FEEDS[feed]
    return spark.read.schema(spec.schema).parquet(table_path(landing_dir, feed))


def read_lookup(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    schema = {"country_lookup": schemas.COUNTRY_LOOKUP,
              "state_lookup": schemas.STATE_LOOKUP}[name]
    return spark.read.schema(schema).parquet(table_path(landing_dir, name))


#: Columns that a delivered file may have besides the declared ones, in any place.
FURTHER_COLUMNS = 16


def read_delivered_csv(spark: SparkSession, root: str, feed: str, folder: str = "", log: DataFrame | None = None,
                       path_glob: str = "*.csv") -> DataFrame:
    """Delivered CSV files of one feed below ``root/folder``, as a feed table.

    Values are bound by each file's own header, so files may order their columns
    differently; a file that lacks a declared column stops the load. Values stay
    as delivered, except that empty text is null and that line breaks inside values
    of a file with CRLF line ends become LF. ``source_file`` is the path
    below ``root``, and ``line_no`` counts a file's records from 2, whatever line
    breaks their values hold.

    ``log`` says when each ``source_file`` was delivered (``delivery_date``,
    ``landed_at``); files that it doesn't list yet are left alone. Without a log,
    the date is the ``yyyy-mm-dd`` folder that the file lies in, and the landing
    time the time it was written.
    """
    spec = schemas.FEEDS[feed]
    places = [f"c{k}" for k in range(len(spec.value_columns) + FURTHER_COLUMNS)]
    root = root.rstrip("/")
    name = F.try_url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    below_root = re.sub("^[a-z0-9]+:/+", "/", root) + "/"
    rows = (spark.read.schema(", ".join(f"{c} string" for c in places))
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .option("pathGlobFilter", path_glob)
            .option("recursiveFileLookup", True)
            .csv(f"{root}/{folder}")
            .select(
                F.array(*places).alias("values"),
                # A multi-line file is read by one task, in order, so these numbers rise along it.
                F.monotonically_increasing_id().alias("place"),
                F.substring_index(name, below_root, -1).alias("source_file"),
                F.col("_metadata.file_modification_time").alias("landed_at")))
    if log is None:
        day = F.regexp_extract(F.concat(F.lit("/"), "source_file"), "/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
        rows = rows.withColumn("delivery_date", F.to_date(F.nullif(day, F.lit(""))))
    else:
        rows = rows.drop("landed_at").join(log.select("source_file", "delivery_date", "landed_at").distinct(), "source_file")
    # One exchange serves the numbering within files and a later write by delivery date.
    in_file = Window.partitionBy("delivery_date", "source_file").orderBy("place")
    numbered = rows.repartition("delivery_date").withColumn("line_no", F.row_number().over(in_file))
    # Looked up in the header line alone: where each declared column stands, 0 if nowhere.
    header = F.transform("values", lambda c: F.btrim(c, F.lit("\ufeff \t\r\n")))
    found = F.struct(*[F.coalesce(F.array_position(header, F.lit(c)), F.lit(0)).cast("int").alias(c) for c in spec.value_columns])
    bound = numbered.withColumn("at", F.when(F.col("line_no") == 1, found)).withColumn("at", F.first("at").over(in_file))

    def value(column: str) -> Column:
        missing = F.concat("source_file", F.lit(f" has no column {column}"))
        place = F.col(f"at.{column}")
        return F.when(place > 0, F.nullif(F.get("values", place - 1), F.lit(""))).otherwise(
            F.raise_error(missing).cast("string")).alias(column)

    return bound.where("line_no > 1").select(*map(value, spec.value_columns), *schemas.LANDING_COLUMNS)
