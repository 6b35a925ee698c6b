"""Inputs shared by the analytical queries and a distributed global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.session import tasks_for
from staryard.sources.raw import read_parquet_table


def distinct_rows(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table with exact repeats removed (a repeated row counts once).

    Few rows repeat, so they are dealt over many tasks first: removing repeats in the tasks that
    read the table would hold nearly all of its rows in memory and save no shuffling.
    """
    rows = read_parquet_table(spark, source_dir, table)
    return rows.repartition(tasks_for(rows), *rows.columns).distinct()


def year_of(c: str) -> Column:
    return F.year(c).cast("int")


def month_of(c: str) -> Column:
    return F.month(c).cast("int")


def double_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is zero."""
    n, d = num.cast("double"), den.cast("double")
    return F.when(d != 0, n / d)


def _bucket_of(value: Column, bounds: list) -> Column:
    """Index of the first bound above ``value`` (0..len(bounds)), as a balanced CASE tree."""

    def pick(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), pick(lo, mid)).otherwise(pick(mid + 1, hi))

    return pick(0, len(bounds))


def global_rank(df: DataFrame, order: Column, desc: bool = True, name: str = "rank",
                buckets: int = 256) -> DataFrame:
    """SQL ``rank()`` over the whole frame, computed without a single-task window.

    rank(v) = 1 + the number of rows ranked before v. Rows are first counted per distinct
    value (partial aggregation, so a value shared by a third of all rows is one row per
    task). The distinct values are cut into buckets at approximate quantiles (a short
    list of bounds fetched to the driver); each bucket sums the counts before each of its
    values, a table of per-bucket totals supplies the bucket offsets, and the ranks are
    joined back on the value. NULLs rank last.
    """
    value = "__rank_value"
    counted = df.groupBy(order.alias(value)).agg(F.count(F.lit(1)).alias("__n"))
    numeric = counted.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias(value))
    bounds = sorted(set(numeric.approxQuantile(value, [i / buckets for i in range(1, buckets)], 0.001)))
    # Bucket 0 holds the highest values when ranking descending, NULLs a bucket of their own last.
    raw_bucket = _bucket_of(F.col(value).cast("double"), bounds)
    bucket = (F.lit(len(bounds)) - raw_bucket) if desc else raw_bucket
    bucketed = counted.withColumn("__b", F.when(F.col(value).isNull(), F.lit(len(bounds) + 1)).otherwise(bucket))
    sort_key = F.col(value).desc_nulls_last() if desc else F.col(value).asc_nulls_last()
    # One row per bucket, so a single-task window over it is tiny.
    offsets = (bucketed.groupBy("__b").agg(F.sum("__n").alias("__total"))
               .select("__b", F.coalesce(F.sum("__total").over(Window.orderBy("__b")
                                                               .rowsBetween(Window.unboundedPreceding, -1)),
                                         F.lit(0)).alias("__offset")))
    within = F.coalesce(F.sum("__n").over(Window.partitionBy("__b").orderBy(sort_key)
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = (bucketed.withColumn("__before", within).join(F.broadcast(offsets), "__b")
             .select(F.col(value), (F.col("__offset") + F.col("__before") + 1).cast("int").alias(name)))
    return df.join(ranks, order.eqNullSafe(F.col(value))).drop(value)
