"""Reading and appending database tables over JDBC, in parallel on the executors.

``db_table_scan`` splits a table into key ranges and lets every executor read its own
range, so no rows pass through the Spark driver. The ranges are explicit predicates:
half-open intervals that cover the whole key span exactly once, plus one partition for
NULL keys, so no row is lost or read twice at a boundary and repeated rows stay
repeated. The key bounds come from one small ``min``/``max`` query run by the database.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Rows a database sends at a time; without it some drivers hold a whole key range in memory.
FETCH_ROWS = "10000"


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses that split ``[lower, upper]`` into ``partitions`` disjoint ranges of equal width."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    span = upper - lower + 1
    step = max(1, -(-span // partitions))
    return cut_predicates(column, [lower + i * step for i in range(1, partitions) if lower + i * step <= upper])


def cut_predicates(column: str, cuts: Sequence[int]) -> list[str]:
    """WHERE clauses of the ranges between ascending ``cuts``.

    The first range is open below and the last open above, so keys outside the bounds
    (rows added after the bounds were read) still land in exactly one range; the last
    clause selects NULL keys.
    """
    q = f'"{column}"' if not column.startswith('"') else column
    if not cuts:
        preds = [f"{q} IS NOT NULL"]
    else:
        preds = [f"{q} < {cuts[0]}"]
        preds += [f"{q} >= {a} AND {q} < {b}" for a, b in zip(cuts, cuts[1:])]
        preds.append(f"{q} >= {cuts[-1]}")
    preds.append(f"{q} IS NULL")
    return preds


def balanced_cuts(rows: DataFrame, column: str, ranges: int) -> list[int]:
    """Ascending keys that cut ``rows`` into at most ``ranges`` ranges of about equally many rows.

    Equal widths fail where keys come in clumps, such as ids with a gap between years. A
    range holds at most its share of the rows plus those of its own first key. Take the
    rows of an earlier copy of the table, and pass the cuts to ``db_table_scan``.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    shares = [i / ranges for i in range(1, ranges)]
    return sorted({int(key) for key in rows.approxQuantile(column, shares, 0.001)}) if shares else []


def rows_per_range(rows: DataFrame, column: str, cuts: Sequence[int]) -> DataFrame:
    """Read each range between ``cuts`` on its own and count its rows; NULL keys belong to the first.

    Columns: ``range_no`` from 1, ``lower_bound`` (included), ``upper_bound`` (excluded), ``rows``.
    """
    key, edges = F.col(column), [None, *cuts, None]
    parts = []
    for number, (low, high) in enumerate(zip(edges, edges[1:]), 1):
        inside = F.lit(True) if high is None else key < high
        inside = inside & (key >= low) if low is not None else inside | key.isNull()
        parts.append(rows.where(inside).agg(
            F.lit(number).alias("range_no"), F.lit(low).cast("bigint").alias("lower_bound"),
            F.lit(high).cast("bigint").alias("upper_bound"), F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def db_table_scan(spark: SparkSession, url: str, table: str, partition_column: str, partitions: int,
                  properties: Mapping[str, str] | None = None, schema: T.StructType | None = None,
                  cuts: Sequence[int] | None = None) -> DataFrame:
    """Read every row of ``table`` once, in ``partitions`` parallel key ranges.

    ``partition_column`` must be an integer column. ``cuts`` (see ``balanced_cuts``) sets the
    ranges instead of equal widths; the database is then not asked for its bounds. ``schema``, when given, casts the
    result to the declared column types and order.
    """
    props = {"fetchsize": FETCH_ROWS, **(properties or {})}
    if cuts is not None:
        preds = cut_predicates(partition_column, cuts)
    else:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f'SELECT MIN("{partition_column}") AS lo, MAX("{partition_column}") AS hi FROM {table}')
                  .options(**props).load().first())
        if bounds is None or bounds[0] is None:
            preds = ["1 = 1"]
        else:
            preds = range_predicates(partition_column, int(bounds[0]), int(bounds[1]), partitions)
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def table_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table, creating it when absent."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def table_truncate(df_schema_source: DataFrame, url: str, table: str,
                   properties: Mapping[str, str] | None = None) -> None:
    """Empty a database table and keep its definition (``TRUNCATE`` instead of drop)."""
    (df_schema_source.limit(0).write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=dict(properties or {})))
