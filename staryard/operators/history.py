"""Every version of a row with the period it held, kept from daily snapshots.

A version is known by its key and its first day. A snapshot can hold several different rows for
one key; a version then has all of these forms, and later keeps those that are still there. It
ends on the first day that has rows for its key but none of its forms.

The history is plain Parquet, written by Spark::

    root/open/as_of=<day>/       versions that hold on that day
    root/closed/valid_to=<day>/  versions that ended on it

A day is always worked out from the day before it and replaces its own two folders. Taking in
a day twice, or again after a stop, thus gives the same history. Only the newest ``as_of``
folder is read; earlier ones serve to take in a day again and can be deleted when that is no
longer wanted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.operators.dedup import dedup_by_key

_DATE = T.DateType()


def next_versions(held: DataFrame, snapshot: DataFrame, key: str, day: dt.date) -> DataFrame:
    """The forms of all open versions after ``snapshot``, with ``valid_to`` set on those that it ends.

    ``held`` has the columns of ``snapshot`` and ``valid_from``. Rows are equal when all columns are,
    NULL to NULL. Keys that the snapshot lacks stay open; rows without a key are left out.
    """
    columns, first = snapshot.columns, F.lit(None).cast("date")
    both = (held.select(*columns, F.lit(True).alias("known"), "valid_from")
            .unionByName(snapshot.where(F.col(key).isNotNull()).select(*columns, F.lit(False).alias("known"), first.alias("valid_from"))))
    forms = both.groupBy(*columns).agg(F.bool_or("known").alias("known"), F.bool_or(~F.col("known")).alias("seen"),
                                       F.max("valid_from").alias("valid_from"))
    keys = forms.groupBy(key).agg(F.bool_or(F.col("known") & F.col("seen")).alias("goes_on"), F.bool_or("seen").alias("present"))
    today = F.lit(day)
    joined = forms.join(keys, key)
    stays = joined.where((F.col("goes_on") & F.col("known") & F.col("seen")) | ~F.col("present")).withColumn("valid_to", first)
    replaced = joined.where("present and not goes_on")
    # A version that began on this very day and is replaced by the day's corrected snapshot never held.
    ended = replaced.where(F.col("known") & ~F.col("valid_from").eqNullSafe(today)).withColumn("valid_to", today)
    new = replaced.where("seen").withColumn("valid_from", today).withColumn("valid_to", first)
    return stays.unionByName(ended).unionByName(new).select(*columns, "valid_from", "valid_to")


class VersionHistory:
    """The stored history of one table under ``root``, by its ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str) -> None:
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def _read(self, kind: str, part: str) -> DataFrame:
        fields = self.schema.fields + [T.StructField("valid_from", _DATE), T.StructField(part, _DATE)]
        return self.spark.read.schema(T.StructType(fields)).parquet(f"{self.root}/{kind}")

    def _write(self, versions: DataFrame, day: dt.date) -> None:
        versions.where("valid_to is null").drop("valid_to").write.mode("overwrite").parquet(f"{self.root}/open/as_of={day}")
        versions.where("valid_to is not null").drop("valid_to").write.mode("overwrite").parquet(f"{self.root}/closed/valid_to={day}")

    def _open(self, before: dt.date | None = None) -> DataFrame:
        """The open versions of the newest day, or of the newest one before a day."""
        held = self._read("open", "as_of")
        held = held if before is None else held.where(F.col("as_of") < F.lit(before))
        newest = held.agg(F.max("as_of")).first()[0]
        if newest is None:
            raise ValueError(f"{self.root} holds no versions from before {before}")
        return held.where(F.col("as_of") == F.lit(newest)).drop("as_of")

    def start(self, snapshot: DataFrame, day: dt.date) -> None:
        """Store the first snapshot. When its versions began isn't known: ``valid_from`` is NULL."""
        nothing = F.lit(None).cast("date")
        rows = snapshot.select(*self.schema.names).where(F.col(self.key).isNotNull()).distinct()
        self._write(rows.withColumns({"valid_from": nothing, "valid_to": nothing}), day)

    def extend(self, snapshot: DataFrame, day: dt.date) -> None:
        """Take in the snapshot of a later day."""
        versions = next_versions(self._open(before=day), snapshot.select(*self.schema.names), self.key, day)
        self._write(versions, day)

    def versions(self) -> DataFrame:
        """One row for each version: its smallest form, ``valid_from`` and ``valid_to`` (NULL: no limit)."""
        held = self._open().withColumn("valid_to", F.lit(None).cast("date"))
        return dedup_by_key(held.unionByName(self._read("closed", "valid_to")), [self.key, "valid_from"])


def count_in_period(versions: DataFrame, events: DataFrame, key: str, date: str, name: str) -> DataFrame:
    """Add the number of ``events`` that fall in each version's period, looked up by key and date.

    Events are counted by key and day first, so a key with very many of them is a few rows in the join.
    """
    days = (events.where(F.col(date).isNotNull()).groupBy(F.col(key).alias("event_key"), F.col(date).alias("event_day"))
            .agg(F.count("*").alias("events")))
    inside = ((F.col(key) == F.col("event_key")) & (F.col("valid_from").isNull() | (F.col("event_day") >= F.col("valid_from")))
              & (F.col("valid_to").isNull() | (F.col("event_day") < F.col("valid_to"))))
    return versions.join(days, inside, "left").groupBy(*versions.columns).agg(F.coalesce(F.sum("events"), F.lit(0)).alias(name))
