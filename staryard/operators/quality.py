"""Declarative data checks and a fused report.

Each check is a query for violations and passes when it finds none:

* ``not_null``: rows with NULL in the column;
* ``unique``: distinct non-NULL values found in more than one row;
* ``relationships``: child rows whose non-NULL value is absent from the parent column;
* ``accepted_values``: distinct non-NULL values outside the list.

``run_checks`` evaluates a whole list in one Spark job and returns one report row per
check: ``table_name, column_name, check_name, failures, passed``. All ``not_null``
checks of a table share one aggregation pass. Uniqueness and relationships aggregate the
column first (map-side partial counts), so a value that fills a third of a table is one
row per task by the time it reaches the shuffle or the anti-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staryard.operators.lookups import shuffled_if_large

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


@dataclass(frozen=True)
class Check:
    """One declared check on one column of a named table."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = ()


def not_null(table: str, column: str) -> Check:
    return Check(table, column, NOT_NULL)


def unique(table: str, column: str) -> Check:
    return Check(table, column, UNIQUE)


def relationships(table: str, column: str, parent: str, parent_column: str) -> Check:
    return Check(table, column, RELATIONSHIPS, parent, parent_column)


def accepted_values(table: str, column: str, values: Sequence) -> Check:
    return Check(table, column, ACCEPTED_VALUES, values=tuple(values))


# ------------------------------------------------------------ violation queries
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row with NULL in ``column``."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Every repeated non-NULL value with its row count."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Every child row whose non-NULL ``column`` has no parent row."""
    keys = parent.select(F.col(parent_column).alias("__parent_key"))
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Every distinct non-NULL value outside ``values`` with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).count())


# ------------------------------------------------------------ fused report
def _report_row(check: Check, failures: Column) -> list[Column]:
    return [F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_name"), F.coalesce(failures.cast("bigint"), F.lit(0)).alias("failures")]


def _not_null_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"__n{i}") for i, c in enumerate(checks)])
    rows = [F.struct(*_report_row(c, F.col(f"__n{i}"))) for i, c in enumerate(checks)]
    return counts.select(F.inline(F.array(*rows)))


def _unique_row(df: DataFrame, check: Check) -> DataFrame:
    repeated = check_unique(df.select(check.column), check.column)
    return repeated.agg(*_report_row(check, F.count(F.lit(1))))


def _relationship_row(child: DataFrame, parent: DataFrame, check: Check) -> DataFrame:
    per_value = (child.select(check.column).where(F.col(check.column).isNotNull())
                 .groupBy(check.column).agg(F.count(F.lit(1)).alias("__rows")))
    orphans = check_relationships(per_value, check.column, shuffled_if_large(parent), check.parent_column)
    return orphans.agg(*_report_row(check, F.sum("__rows")))


def _accepted_row(df: DataFrame, check: Check) -> DataFrame:
    outside = check_accepted_values(df.select(check.column), check.column, check.values)
    return outside.agg(*_report_row(check, F.count(F.lit(1))))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` against ``tables`` (name -> DataFrame) as one report DataFrame."""
    parts: list[DataFrame] = []
    done_not_null: set[str] = set()
    for check in checks:
        df = tables[check.table]
        if check.kind == NOT_NULL:
            if check.table in done_not_null:
                continue
            done_not_null.add(check.table)
            group = [c for c in checks if c.table == check.table and c.kind == NOT_NULL]
            parts.append(_not_null_rows(df, group))
        elif check.kind == UNIQUE:
            parts.append(_unique_row(df, check))
        elif check.kind == RELATIONSHIPS:
            parts.append(_relationship_row(df, tables[check.parent], check))
        elif check.kind == ACCEPTED_VALUES:
            parts.append(_accepted_row(df, check))
        else:
            raise ValueError(f"unknown check kind {check.kind!r}")
    report = reduce(DataFrame.unionByName, parts)
    return report.select(*REPORT_COLUMNS[:-1], (F.col("failures") == 0).alias("passed"))


class DataQualityError(RuntimeError):
    """Raised after the report is written when any check failed."""


def enforce(report_rows: Sequence) -> None:
    """Raise ``DataQualityError`` naming every failed check in collected report rows."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']} ({r['failures']})"
                          for r in failed)
        raise DataQualityError(f"{len(failed)} data check(s) failed: {names}")
