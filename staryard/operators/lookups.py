"""Fact-to-dimension lookups: single-column left outer equi-joins.

Every lookup keeps each fact row exactly once (dimensions are unique on their key) and
gives NULL where the fact's key is NULL or has no dimension row; there is no "unknown"
member.

Join strategy: the calendars are generated with a known row count, so they are always
broadcast. Dimensions derived from data are left to the optimizer, which broadcasts them
when their measured or estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks this at run time with the real shuffle sizes) and falls
back to a sort-merge join otherwise; adaptive skew handling then splits the partitions of
hot keys on the fact side. The optimizer goes by the size of files, and in memory a compressed
table takes many times that, so tables that grow with the business pass ``shuffled_if_large``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_K = "__staryard_lookup_key"

# Rows of a lookup table that every task may hold in memory, at up to 200 bytes each.
HELD_ROWS = 100_000


def shuffled_if_large(table: DataFrame) -> DataFrame:
    """A table to be joined, dealt over the tasks by its key unless it is small enough for each to hold it whole.

    Only the shares of this table are then held in memory; the rows that look it up stream past, unsorted.
    """
    return table.hint("shuffle_hash") if table.count() > HELD_ROWS else table


def dim_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
               fetch: Mapping[str, str], broadcast: bool = False) -> DataFrame:
    """Add ``fetch`` columns (dimension column -> output name) matched on one key.

    The dimension is reduced to its key and the fetched columns before the join.
    """
    right = dim.select(F.col(dim_key).alias(_K), *[F.col(src).alias(out) for src, out in fetch.items()])
    if broadcast:
        right = F.broadcast(right)
    return fact.join(right, fact[fact_key] == right[_K], "left").drop(_K)


def role_playing_lookup(fact: DataFrame, dim: DataFrame, dim_key: str, roles: Mapping[str, tuple[str, str]],
                        broadcast: bool = False) -> DataFrame:
    """Resolve one dimension under several roles.

    ``roles`` maps each fact column to ``(dimension column, output name)``; the
    dimension is joined once per role, each time under fresh column names.
    """
    out = fact
    for fact_key, (src, name) in roles.items():
        out = dim_lookup(out, dim, fact_key, dim_key, {src: name}, broadcast=broadcast)
    return out


def calendar_lookup(fact: DataFrame, dates: DataFrame, fact_date: str, fetch: Mapping[str, str]) -> DataFrame:
    """Look up calendar attributes of a date column (broadcast: the calendar is bounded)."""
    return dim_lookup(fact, dates, fact_date, "date_actual", fetch, broadcast=True)


def time_lookup(fact: DataFrame, times: DataFrame, fact_time: str, fetch: Mapping[str, str]) -> DataFrame:
    """Look up the minute dimension by exact ``HH:MM:SS`` text: non-zero seconds give NULL."""
    return dim_lookup(fact, times, fact_time, "time_actual", fetch, broadcast=True)
