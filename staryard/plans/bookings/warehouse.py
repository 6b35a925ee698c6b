"""The booking warehouse: where each layer lives and how a run builds it.

A warehouse is a root folder on a file system every executor can reach::

    root/raw/<table>            raw copies of the seven source tables (stored tables)
    root/marts/<dim or fact>    dimensions, calendars and facts (stored tables)

Facts are partitioned by the month of their business date. Staging views are catalog
views over the raw tables. ``SourceModels`` builds the same models lazily straight from
a folder of source Parquet files, for jobs that need no stored state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from staryard.functions.clock import RunClock
from staryard.operators.incremental import DEFAULT_LOOKBACK_DAYS, incremental_refresh
from staryard.plans.bookings.dimensions import (CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY, DIMENSIONS,
                                                build_booking_dimensions, build_calendars)
from staryard.plans.bookings.facts import FACT_BUILDERS, FACTS
from staryard.plans.bookings.staging import STAGING, materialize_view, staging_frames
from staryard.session import new_scratch_dir, run_concurrently
from staryard.sources.raw import TABLES, read_source_tables
from staryard.sources.store import PART_COLUMN, Manifest, StoredTable

CALENDARS = ("dim_date", "dim_time")


@dataclass
class SourceModels:
    """Staging views, dimensions and calendars of one run, built lazily from source tables."""

    spark: SparkSession
    raw: dict[str, DataFrame]
    clock: RunClock = field(default_factory=RunClock)
    first_day: dt.date = CALENDAR_FIRST_DAY
    last_day: dt.date = CALENDAR_LAST_DAY

    @staticmethod
    def from_parquet(spark: SparkSession, source_dir: str, clock: RunClock | None = None) -> SourceModels:
        return SourceModels(spark, read_source_tables(spark, source_dir), clock or RunClock())

    @property
    def staging(self) -> dict[str, DataFrame]:
        return staging_frames(self.raw)

    @property
    def dims(self) -> dict[str, DataFrame]:
        return build_booking_dimensions(self.staging, self.clock)

    @property
    def calendars(self) -> dict[str, DataFrame]:
        return build_calendars(self.spark, self.first_day, self.last_day)

    def fact(self, name: str, since: dt.date | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Rows of a fact built from these models, optionally from ``since`` on."""
        builder, view = FACT_BUILDERS[name]
        kwargs = {} if columns is None else {"columns": columns}
        return builder(self.staging[view], self.dims, self.calendars, self.clock, since, **kwargs)


class BookingWarehouse:
    """Stored layers of the booking warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def scratch(spark: SparkSession, label: str) -> BookingWarehouse:
        """A fresh warehouse under the session's shared checkpoint folder."""
        return BookingWarehouse(spark, new_scratch_dir(spark, label))

    # ------------------------------------------------------------------ layout
    def raw_table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/raw/{name}")

    def mart(self, name: str) -> StoredTable:
        partition_by = FACTS[name].business_date if name in FACTS else None
        return StoredTable(self.spark, f"{self.root}/marts/{name}", partition_by)

    def read_mart(self, name: str) -> DataFrame:
        return self.mart(name).read()

    def read_raw(self) -> dict[str, DataFrame]:
        return {name: self.raw_table(name).read() for name in TABLES}

    def seed(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/seeds/{name}")

    # ------------------------------------------------------------------ steps
    def publish_raw_views(self) -> None:
        """Point the catalog views ``raw_<table>`` at the raw tables' current versions.

        Loads call this after publishing, so views defined over these names (the
        staging views) always read the latest load.
        """
        for table in TABLES:
            stored = self.raw_table(table)
            m = stored.current()
            if m is None:
                raise FileNotFoundError(f"raw table {table} has not been loaded")
            if not m.parts:
                nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in m.schema)
                materialize_view(self.spark, f"raw_{table}", f"SELECT {nothing} WHERE false")
                continue
            # One path pattern reads the folders of all appended loads in one scan.
            loads = ",".join(folder.removeprefix("data/") for folder in m.folders())
            materialize_view(self.spark, f"raw_{table}", f"SELECT * FROM parquet.`{stored.path}/data/{{{loads}}}`")

    def publish_staging(self) -> dict[str, DataFrame]:
        """Publish the seven staging views by name over the ``raw_<table>`` views."""
        self.publish_raw_views()
        return {view: materialize_view(self.spark, view, f"SELECT {', '.join(cols)} FROM raw_{table}")
                for view, (table, cols) in STAGING.items()}

    def rebuild_dimensions(self, staging: dict[str, DataFrame], clock: RunClock,
                           first_day: dt.date = CALENDAR_FIRST_DAY, last_day: dt.date = CALENDAR_LAST_DAY
                           ) -> dict[str, Manifest]:
        """Replace the five dimensions and two calendars."""
        built = build_booking_dimensions(staging, clock)
        built.update(build_calendars(self.spark, first_day, last_day))
        return run_concurrently({name: (lambda name=name, df=df: self.mart(name).overwrite(df))
                                 for name, df in built.items()})

    def published(self) -> dict[str, DataFrame]:
        """Every model by name, as it stands: views over the raw tables, dimensions, calendars and facts."""
        marts = {name: self.read_mart(name) for name in (*DIMENSIONS, *CALENDARS, *FACTS)}
        return {**self.publish_staging(), **marts}

    def run_models(self, clock: RunClock, full_refresh: bool = False) -> dict[str, DataFrame]:
        """Publish the staging views, replace the dimensions and refresh both facts from the loaded raw tables."""
        staging = self.publish_staging()
        self.rebuild_dimensions(staging, clock)
        dims, calendars = self.stored_models()
        run_concurrently({name: (lambda name=name: self.refresh_fact(
            name, staging[FACT_BUILDERS[name][1]], clock, full_refresh=full_refresh, dims=dims, calendars=calendars))
            for name in FACTS})
        return {**staging, **dims, **calendars, **{name: self.read_mart(name) for name in FACTS}}

    def drop_superseded(self, keep: int = 2) -> None:
        """Delete this process's folders of all but the last ``keep`` versions of every stored table."""
        for table in [*map(self.raw_table, TABLES), *map(self.mart, (*DIMENSIONS, *CALENDARS, *FACTS))]:
            table.drop_superseded(keep)

    def stored_models(self) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        """Dimensions and calendars as stored (read back, so joins see real sizes)."""
        dims = {name: self.read_mart(name) for name in DIMENSIONS}
        cals = {name: self.read_mart(name) for name in CALENDARS}
        return dims, cals

    def refresh_fact(self, name: str, staging: DataFrame, clock: RunClock,
                     lookback_days: int = DEFAULT_LOOKBACK_DAYS, full_refresh: bool = False,
                     columns: tuple[str, ...] | None = None,
                     dims: dict[str, DataFrame] | None = None,
                     calendars: dict[str, DataFrame] | None = None) -> Manifest:
        """Build a fact in full when absent (or on request), else merge a lookback delta."""
        builder, _ = FACT_BUILDERS[name]
        if dims is None or calendars is None:
            dims, calendars = self.stored_models()
        columns = columns or FACTS[name].columns

        def build(since):
            # Rows are written as they are dealt over the tasks.
            return builder(staging, dims, calendars, clock, since, columns=(*columns, PART_COLUMN))

        return incremental_refresh(self.mart(name), build, FACTS[name].surrogate, lookback_days, full_refresh)
