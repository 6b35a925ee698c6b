"""A general Type 1 dimension builder.

A dimension has one row per natural key, a surrogate key hashed over a chosen list of
columns, and audit timestamps. It is rebuilt in full on every run (and
replaces the stored table). The builder knows nothing about any particular domain; the
booking warehouse configures it once per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staryard.functions.clock import RunClock
from staryard.functions.keys import surrogate_key
from staryard.operators.dedup import dedup_by_key


@dataclass(frozen=True)
class DimensionSpec:
    """How to build one dimension.

    ``columns`` maps output names to source columns, in output order, and must include the
    natural key. ``hashed`` lists output columns fed to the surrogate key, in hash order.
    ``extra`` adds computed columns after the audit timestamps: output name mapped to a
    function of the run clock that returns the column.
    """

    name: str
    natural_key: str
    surrogate: str
    columns: Mapping[str, str]
    hashed: Sequence[str]
    extra: Mapping[str, Callable[[RunClock], Column]] = field(default_factory=dict)


def project_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select source columns under new names, in the mapping's order."""
    return df.select(*[F.col(src).alias(out) for out, src in columns.items()])


def literal_column(value) -> Column:
    """A constant column, such as a record-source tag."""
    return F.lit(value)


def build_dimension(df: DataFrame, spec: DimensionSpec, clock: RunClock,
                    order_by: Sequence[Column] | None = None) -> DataFrame:
    """Dedup on the natural key, rename, hash the key and stamp the audit columns."""
    source_key = spec.columns[spec.natural_key]
    kept = dedup_by_key(df, [source_key], order_by)
    renamed = project_rename(kept, spec.columns)
    now = clock.local_now()
    out = renamed.select(
        surrogate_key(renamed, spec.hashed).alias(spec.surrogate),
        *[F.col(c) for c in spec.columns],
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return out.select("*", *[make(clock).alias(name) for name, make in spec.extra.items()])
