"""Stored totals that are kept current from what changed, without counting everything again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that only one of two snapshots holds, with ``sign`` 1 if they came and -1 if they went.

    Rows are compared on all columns, NULL equal to NULL; repeats count once.
    """
    columns = after.columns
    both = after.withColumn("is", F.lit(True)).unionByName(before.select(*columns).withColumn("is", F.lit(False)))
    return (both.groupBy(*columns).agg(F.bool_and("is").alias("came"), F.bool_or("is").alias("is"))
            .where("came or not is").select(*columns, F.when(F.col("came"), 1).otherwise(-1).alias("sign")))


def signed_totals(changes: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """What ``changes`` add to each group: ``rows``, ``valued`` (rows with an amount) and ``total``."""
    valued = F.when(F.col(amount).isNotNull(), F.col("sign")).otherwise(0)
    return changes.dropna(subset=list(keys)).groupBy(*keys).agg(
        F.sum("sign").alias("rows"), F.sum(valued).alias("valued"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col(amount)).otherwise(-F.col(amount))), F.lit(0)).alias("total"))


def updated_totals(stored: DataFrame, changes: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Stored totals (as of ``signed_totals``) after ``changes``; groups without rows go.

    ``touched`` tells the groups that a row came to or left. All others are taken over as stored.
    """
    added = signed_totals(changes, keys, amount).select(*keys, *[F.col(c).alias(f"new_{c}") for c in ("rows", "valued", "total")],
                                                        F.lit(True).alias("touched"))
    sums = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"new_{c}", F.lit(0))).cast(stored.schema[c].dataType).alias(c)
            for c in ("rows", "valued", "total")]
    return (stored.select(*keys, "rows", "valued", "total").join(added, list(keys), "full")
            .select(*keys, *sums, F.coalesce("touched", F.lit(False)).alias("touched")).where("rows > 0"))
