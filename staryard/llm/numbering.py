"""Places of rows within their groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staryard.llm.scratch import staged

_ROW_BITS = 33  # of monotonically_increasing_id: the row's number within its partition


def group_key(value: Column) -> Column:
    """A key that is never NULL and sorts like the text of ``value``, NULL first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("-"))


def number_rows(frame: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's ``place`` (from 0) in its group by ``order``, and the group's ``size``.

    Rows are sorted over all partitions; each then adds the rows that its group has in earlier
    partitions. A group is thus never sorted in one task. ``group`` must not hold NULL.
    """
    run = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    runs = staged(frame.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .select("*", F.spark_partition_id().alias("part"), run.alias("at")), "sorted")
    parts = runs.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    window = Window.partitionBy(group)
    before = F.coalesce(F.sum("rows").over(window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(window).alias("size"))
    return (runs.join(parts, [group, "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .select(*frame.columns, "place", "size"))
