"""Declarative data-quality checks and the report that grades them.

A check counts failures on one column of one table:

* ``not_null``: rows where the column is null;
* ``unique``: distinct non-null values occurring more than once;
* ``accepted_values``: distinct non-null values outside the list;
* ``relationships``: child rows whose non-null value is absent from the parent;
* ``expression``: rows where the predicate is false (null passes).

All ``not_null`` and ``expression`` checks of a table are folded into a
single aggregate, so a table is scanned once for them however many there
are; the other kinds are one aggregate each. The report is one DataFrame,
one row per check, graded ``pass`` or the check's severity.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "severity", "failures", "status"]


@dataclass(frozen=True)
class Check:
    kind: str
    column: str
    severity: str = "error"
    values: tuple = ()
    predicate: Callable[[], Column] | None = field(default=None, compare=False)
    parent: str | None = None
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


def not_null(column: str, severity: str = "error") -> Check:
    return Check("not_null", column, severity)


def unique(column: str, severity: str = "error") -> Check:
    return Check("unique", column, severity)


def accepted_values(column: str, values: Sequence, severity: str = "error") -> Check:
    return Check("accepted_values", column, severity, values=tuple(values))


def relationships(column: str, parent: str, parent_column: str, severity: str = "error") -> Check:
    return Check("relationships", column, severity, parent=parent, parent_column=parent_column)


def expression(column: str, predicate: Callable[[], Column], severity: str = "error") -> Check:
    return Check("expression", column, severity, predicate=predicate)


def _rows(table: str, checks: Sequence[Check], counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of ``__f{i}`` failure counts into one row per check."""
    entries = [
        F.struct(F.lit(table).alias("table_name"), F.lit(c.name).alias("check_name"),
                 F.lit(c.severity).alias("severity"),
                 F.col(f"__f{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*entries)))


def failures_of(table: str, df: DataFrame, checks: Sequence[Check],
                tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """One small frame per aggregate needed to count ``checks`` on ``df``."""
    parts: list[DataFrame] = []
    rowwise = [c for c in checks if c.kind in ("not_null", "expression")]
    if rowwise:
        aggs = []
        for i, c in enumerate(rowwise):
            if c.kind == "not_null":
                aggs.append(F.count_if(F.col(c.column).isNull()).alias(f"__f{i}"))
            else:
                aggs.append(F.count_if(~c.predicate()).alias(f"__f{i}"))
        parts.append(_rows(table, rowwise, df.agg(*aggs)))
    for c in checks:
        col = F.col(c.column)
        if c.kind == "unique":
            counts = (df.where(col.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("__f0")))
        elif c.kind == "accepted_values":
            counts = (df.where(col.isNotNull() & ~col.isin(*c.values))
                      .agg(F.count_distinct(col).alias("__f0")))
        elif c.kind == "relationships":
            parent = tables[c.parent].select(F.col(c.parent_column).alias("__p"))
            child = df.where(col.isNotNull())
            counts = (child.join(parent, child[c.column] == parent["__p"], "left_anti")
                      .agg(F.count(F.lit(1)).alias("__f0")))
        else:
            continue
        parts.append(_rows(table, [c], counts))
    return parts


def run_checks(tables: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Check]]) -> DataFrame:
    """Grade every check of ``suite`` on ``tables``: the data-quality report."""
    parts: list[DataFrame] = []
    for table, checks in suite.items():
        parts.extend(failures_of(table, tables[table], checks, tables))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    ).select(*REPORT_COLUMNS)


def gate(report: DataFrame, layer: str) -> DataFrame:
    """A layer's verdict: error, warning and pass counts, open when no error failed."""
    return report.agg(
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "warn").alias("warnings"),
        F.count_if(F.col("status") == "pass").alias("passed"),
    ).select(F.lit(layer).alias("layer"), "errors", "warnings", "passed",
             (F.col("errors") == 0).alias("open"))
