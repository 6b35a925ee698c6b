"""Keep one whole row per key.

``dedup_by_key`` numbers the rows of each key group and keeps the first. The survivor is
made deterministic: rows are ordered by the given columns (by default every other
column, in the frame's order), ascending with NULLs last, so the result does not depend
on input order or partitioning. NULL keys form one group of their own.

Spark plans ``row_number() ... = 1`` as a window group limit: each task keeps only the
first row of every group before the shuffle, so even a key holding a third of all rows
sends one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__staryard_rn"


def default_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Every non-key column in frame order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(keys)]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct ``keys`` tuple (NULL counting as a value)."""
    keys = list(keys)
    order = list(order_by) if order_by is not None else default_order(df, keys)
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
