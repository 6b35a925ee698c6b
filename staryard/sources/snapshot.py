"""Extract and load: source tables to CSV interchange files, CSV files to raw tables.

Both steps run the tables as concurrent Spark jobs on the executors (reads and writes
are distributed; no rows pass through the driver) and fail as a whole on any error:
nothing is printed and skipped. Each step replaces its own outputs, so running it again after a
failure leaves the same result as one clean run.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.session import run_concurrently
from staryard.sources.csv import csv_scan, csv_sink
from staryard.sources.store import StoredTable


def _counts(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def extract_snapshot(spark: SparkSession, sources: Mapping[str, DataFrame], out_dir: str,
                     schemas: Mapping[str, T.StructType], compression: str = "none") -> DataFrame:
    """Write each source table whole as headed CSV under ``out_dir/<table>``, compressed if asked.

    Returns ``table_name, rows``: the data rows written, counted from the written files.
    """
    run_concurrently({name: (lambda df=df, name=name: csv_sink(df, f"{out_dir.rstrip('/')}/{name}", compression=compression))
                      for name, df in sources.items()})
    written = {name: csv_scan(spark, f"{out_dir.rstrip('/')}/{name}", schemas[name]) for name in sources}
    return _counts(spark, written)


def load_snapshot(spark: SparkSession, csv_dir: str, tables: Mapping[str, StoredTable],
                  schemas: Mapping[str, T.StructType], mode: str = "replace") -> DataFrame:
    """Read each extracted CSV with its declared schema into its raw table.

    ``mode`` is ``replace`` (publish exactly the snapshot) or ``append`` (add the
    snapshot to what is stored, creating the table on first load). Returns
    ``table_name, rows`` counted from the raw tables afterwards.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")

    def load_one(name: str, table: StoredTable):
        df = csv_scan(spark, f"{csv_dir.rstrip('/')}/{name}", schemas[name])
        return table.overwrite(df) if mode == "replace" else table.append(df)

    run_concurrently({name: (lambda name=name, table=table: load_one(name, table)) for name, table in tables.items()})
    return _counts(spark, {name: table.read() for name, table in tables.items()})


def truncate_tables(spark: SparkSession, tables: Mapping[str, StoredTable]) -> DataFrame:
    """Empty each raw table, keeping its schema; returns ``table_name, rows`` (all 0)."""
    for table in tables.values():
        table.truncate()
    return _counts(spark, {name: table.read() for name, table in tables.items()})


def seed_load(spark: SparkSession, path: str, schema: T.StructType, table: StoredTable) -> DataFrame:
    """Load a static headed CSV file with a declared schema and replace ``table`` with it."""
    table.overwrite(csv_scan(spark, path, schema))
    return table.read()
