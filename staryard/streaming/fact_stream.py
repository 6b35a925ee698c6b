"""Keep a stored fact current from a continuous feed of source rows.

Each micro-batch is turned into fact rows with the same builder as the batch job. Grains
that the stored fact lacks are appended; rows of a grain it has change nothing, so what a
batch writes grows with the batch and not with the table. Once every row has arrived, the
fact holds the same grains as a full rebuild, each with one of its source rows. No row is
dropped for arriving late: there is no watermark on business dates.

Exactly once: Structured Streaming records source offsets in the checkpoint location,
and the fact's manifest records the last batch id it published for this stream. A batch
replayed after a restart finds its id already published and is skipped, so rows are
neither lost nor applied twice. The manifest and the data folders are published
together by one atomic rename (see ``staryard.sources.store``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staryard.functions.clock import RunClock
from staryard.operators.dedup import dedup_by_key
from staryard.plans.bookings.facts import FactSpec
from staryard.sources.store import PART_COLUMN, StoredTable, month_part

FactBuilder = Callable[..., DataFrame]
Models = tuple[dict[str, DataFrame], dict[str, DataFrame]]


def append_unseen(table: StoredTable, rows: DataFrame, spec: FactSpec, progress_key: str, batch_id: int,
                  build: Callable[[DataFrame | None], DataFrame] | None = None) -> bool:
    """Append the grains of a batch that ``table`` doesn't hold yet; False if already applied.

    A stored row stays as it is, so the writes of a batch grow with the batch. Of the
    stored rows, only the key columns of the months in the batch are read. ``rows`` are fact
    rows, or source rows if ``build`` is given: it gets the stored grains and returns the fact
    rows of all others, which saves shuffling finished rows.
    """
    base = table.current()
    if base is not None and base.progress.get(progress_key, -1) >= batch_id:
        return False
    known = None
    if base is not None:
        months = rows.select(month_part(F.col(spec.business_date).cast("date"))).distinct().collect()
        known = table.read([r[0] for r in months], base).select(*spec.grain)
    fresh = build(known) if build else _unseen(rows, spec, known)
    table.append(fresh, {**(base.progress if base else {}), progress_key: batch_id})
    return True


def _unseen(rows: DataFrame, spec: FactSpec, known: DataFrame | None) -> DataFrame:
    """One fact row of each grain that is not in ``known``."""
    fresh = dedup_by_key(rows, spec.grain, spec.order_by() + [F.col("created_at").asc_nulls_last()])
    if known is not None:
        stored = known.toDF(*[f"stored_{c}" for c in spec.grain])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in spec.grain])
        fresh = fresh.join(stored, same, "left_anti")
    return fresh.select(*spec.columns)


def start_fact_stream(source: DataFrame, table: StoredTable, spec: FactSpec, builder: FactBuilder,
                      models: Callable[[], Models], checkpoint_location: str,
                      clock: Callable[[], RunClock] = RunClock, available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming query that keeps one row in ``table`` for each grain of all rows seen.

    ``source`` is a streaming DataFrame of staged source rows. ``models`` returns the
    current dimensions and calendars and ``clock`` the time of a run; both are called for
    every batch, so customers added later are found and rows carry their batch's time.
    ``available_now`` processes everything available and stops; otherwise the query runs on
    ``processing_time``.
    """
    progress_key = checkpoint_location.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            append_unseen(table, rows, spec, progress_key, batch_id, lambda known: builder(
                rows, *models(), clock(), columns=(*spec.columns, PART_COLUMN), known=known))
        finally:
            rows.unpersist()

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
