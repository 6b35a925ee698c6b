"""Incremental refresh of a stored fact: watermark, lookback delta and keyed merge.

A refresh reads the latest business date stored in the target, steps back a lookback
(late rows of the last few days get another chance), rebuilds only source rows on or
after that watermark, and merges them into the target by surrogate key:

* a delta row whose key is stored replaces that row in every column;
* other delta rows are added;
* nothing is deleted, so a stored row keeps living under an old key after a change
  of a hashed column, until a full refresh rebuilds the table.

When the model gains a column it is appended to the stored table and left NULL in rows
the refresh does not touch. A column the model no longer produces keeps its stored
values.

The stored table is a month-partitioned ``StoredTable``. Because the business date is
part of every fact key, a row never changes month, so only months on or after the
watermark's month are read, merged and rewritten; older months are not touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.operators.lookups import shuffled_if_large
from staryard.session import tasks_for
from staryard.sources.store import NULL_PART, PART_COLUMN, Manifest, StagedWrite, StoredTable

# Watermark used when the target holds no dated row yet: every row is newer.
FLOOR_DATE = dt.date(1900, 1, 1)

DEFAULT_LOOKBACK_DAYS = 3

_IN_DELTA = "__staryard_in_delta"
_D = "__staryard_d_"


def high_watermark(latest: dt.date | None, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                   floor: dt.date = FLOOR_DATE) -> dt.date:
    """Latest stored business date less the lookback, or ``floor`` when there is none."""
    if latest is None:
        return floor
    return latest - dt.timedelta(days=lookback_days)


def watermark_frame(target: DataFrame, date_col: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                    floor: dt.date = FLOOR_DATE) -> DataFrame:
    """One row: the target's latest ``date_col`` (NULLs ignored) and the next watermark."""
    latest = F.max(date_col)
    return target.agg(
        latest.alias("max_business_date"),
        F.coalesce(F.date_sub(latest, lookback_days), F.lit(floor)).alias("watermark"),
    )


def merged_schema(stored: T.StructType, delta: T.StructType) -> T.StructType:
    """Stored columns in their order, then columns only the delta has (appended)."""
    names = set(stored.fieldNames())
    return T.StructType(list(stored.fields) + [f for f in delta.fields if f.name not in names])


def merge_upsert(stored: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Upsert ``delta`` into ``stored`` by ``key`` (both unique on it), in one pass.

    A full outer join on the key decides each output row: the delta's values where the
    delta has the key, else the stored values. Delta-only columns are NULL in untouched
    rows; stored-only columns keep their values in replaced rows.
    """
    schema = merged_schema(stored.schema, delta.schema)
    d = delta.select(*[F.col(c).alias(_D + c) for c in delta.columns], F.lit(True).alias(_IN_DELTA))
    joined = stored.join(d, stored[key] == d[_D + key], "full_outer")
    in_delta = F.col(_IN_DELTA).isNotNull()
    out = []
    for f in schema.fields:
        c = f.name
        if c in delta.columns and c in stored.columns:
            out.append(F.when(in_delta, F.col(_D + c)).otherwise(F.col(c)).alias(c))
        elif c in delta.columns:
            out.append(F.when(in_delta, F.col(_D + c)).alias(c))
        else:
            out.append(F.col(c).alias(c))
    return joined.select(*out)


def touched_parts(manifest: Manifest, since: dt.date) -> list[str]:
    """Stored month partitions a delta dated on or after ``since`` can touch."""
    first = f"{since:%Y-%m}"
    return [p for p in manifest.parts if p != NULL_PART and p >= first]


def assert_unique(df: DataFrame, key: str) -> None:
    """Reject rows that hold a key twice.

    Equal keys have equal hashes, so whole keys are compared only if a hash occurs twice.
    """
    hashes = df.select(F.xxhash64(key).alias("hash")).repartition(tasks_for(df), "hash")
    if not hashes.groupBy("hash").count().where(F.col("count") > 1).limit(1).collect():
        return
    dup = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"key {dup[0][key]!r} occurs more than once")


def stage_merge(table: StoredTable, delta: DataFrame, key: str, since: dt.date, base: Manifest) -> StagedWrite:
    """Write the months that a lookback delta touches, merged with it, and publish nothing.

    The delta is written as it comes. The stored rows that it doesn't replace are then written
    beside it, so only they and the keys are shuffled, and no row of the delta is.
    """
    stored = table.read(touched_parts(base, since), base)
    if not set(stored.columns) <= set(delta.columns):  # replaced rows keep some of their stored values
        return table.stage(merge_upsert(stored, delta.drop(PART_COLUMN), key))
    new = table.stage(delta)
    keys = table.read(manifest=Manifest(0, new.schema, new.parts)).select(key)
    kept = table.stage(stored.join(shuffled_if_large(keys), key, "left_anti"))
    parts = {part: new.parts.get(part, []) + kept.parts.get(part, []) for part in {**new.parts, **kept.parts}}
    return StagedWrite(parts, merged_schema(base.schema, new.schema))


def merge_into(table: StoredTable, delta: DataFrame, key: str, since: dt.date,
               base: Manifest | None = None) -> Manifest:
    """Merge a lookback delta into a stored, month-partitioned table and publish it.

    Only months on or after ``since`` are read and rewritten; the new version keeps
    every other month's folders as they are. A key that occurs twice in what was written
    (because the delta or the table repeats it) stops the merge before it publishes.
    """
    base = base or table.current()
    if base is None:
        raise FileNotFoundError(f"no stored table at {table.path}")
    staged = stage_merge(table, delta, key, since, base)
    assert_unique(table.read(manifest=Manifest(0, staged.schema, staged.parts)), key)
    return table.publish(staged, base)


def incremental_refresh(table: StoredTable, build: Callable[[dt.date | None], DataFrame], key: str,
                        lookback_days: int = DEFAULT_LOOKBACK_DAYS, full_refresh: bool = False,
                        floor: dt.date = FLOOR_DATE) -> Manifest:
    """Build a stored fact in full when absent (or on request), else merge a lookback delta.

    ``build(since)`` returns the model's rows dated on or after ``since``, or all rows
    for ``None``.
    """
    base = table.current()
    if base is None or full_refresh:
        return table.publish(table.stage(build(None)), base, replace_all=True)
    since = high_watermark(table.latest_date(base), lookback_days, floor)
    return merge_into(table, build(since), key, since, base)
