"""Extract and load jobs of the booking warehouse.

Each job reads the seven source tables from a folder of Parquet files (in production the
same DataFrames come from ``db_table_scan``), writes its outputs under a warehouse root
(a fresh one under the session's shared checkpoint folder when none is given), and
returns a small report DataFrame computed from what it wrote.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.plans.bookings.warehouse import BookingWarehouse
from staryard.session import run_concurrently, tasks_for
from staryard.sources.csv import csv_scan, csv_sink
from staryard.sources.jdbc import balanced_cuts, db_table_scan, rows_per_range
from staryard.sources.raw import SCHEMAS, TABLES, column_schema, read_parquet_table, read_source_tables
from staryard.sources.snapshot import extract_snapshot as extract_tables
from staryard.sources.snapshot import load_snapshot as load_tables
from staryard.sources.snapshot import seed_load, truncate_tables


def _warehouse(spark: SparkSession, warehouse_dir: str | None, label: str) -> BookingWarehouse:
    return BookingWarehouse(spark, warehouse_dir) if warehouse_dir else BookingWarehouse.scratch(spark, label)


def extract_dir(wh: BookingWarehouse) -> str:
    return f"{wh.root}/extract"


def run_extract(spark: SparkSession, source: str | Mapping[str, DataFrame], wh: BookingWarehouse,
                compression: str = "none") -> DataFrame:
    """Extract the seven source tables into the warehouse's CSV folder.

    ``source`` is a folder of Parquet tables, or the tables themselves by name.
    The files are written during the call; the returned row-count report is lazy.
    ``compression="gzip"`` suits files that only ``run_load`` reads.
    """
    tables = read_source_tables(spark, source) if isinstance(source, str) else {name: source[name] for name in TABLES}
    return extract_tables(spark, tables, extract_dir(wh), SCHEMAS, compression)


def database_tables(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                    partitions: int = 16) -> dict[str, DataFrame]:
    """The seven source tables of a database; those with whole-number keys are read in parallel key ranges."""
    keys = {"customers": "customer_id", "hotel": "hotel_id", "flight_bookings": "trip_id", "hotel_bookings": "trip_id"}
    return {name: db_table_scan(spark, url, name, keys[name], partitions, properties, SCHEMAS[name]) if name in keys
            else spark.read.jdbc(url, name, properties=dict(properties or {})).select(*SCHEMAS[name].names)
            for name in TABLES}


def flight_key_ranges(spark: SparkSession, source_dir: str, ranges: int = 8) -> DataFrame:
    """Key ranges for a parallel database read of the flight bookings, tried on a stored copy."""
    flights = read_parquet_table(spark, source_dir, "flight_bookings")
    return rows_per_range(flights, "trip_id", balanced_cuts(flights, "trip_id", ranges))


def run_load(spark: SparkSession, wh: BookingWarehouse, mode: str = "replace") -> DataFrame:
    """Load the extracted CSV files into the warehouse's raw tables.

    The raw tables are published during the call; the returned row-count report is lazy.
    """
    report = load_tables(spark, extract_dir(wh), {t: wh.raw_table(t) for t in TABLES}, SCHEMAS, mode)
    wh.publish_raw_views()
    return report


def extract_snapshot(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Copy every row of the seven tables into one headed CSV output each."""
    return run_extract(spark, source_dir, _warehouse(spark, warehouse_dir, "extract"))


def load_snapshot(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Extract, then publish the CSV outputs as raw tables, replacing earlier contents."""
    wh = _warehouse(spark, warehouse_dir, "load")
    run_extract(spark, source_dir, wh)
    return run_load(spark, wh, "replace")


def raw_truncate(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the raw tables, then empty them while keeping their schemas."""
    wh = _warehouse(spark, warehouse_dir, "truncate")
    run_extract(spark, source_dir, wh)
    run_load(spark, wh, "replace")
    report = truncate_tables(spark, {t: wh.raw_table(t) for t in TABLES})
    wh.publish_raw_views()
    return report


def csv_round_trip(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write each table as CSV, read it back with its schema and count changed rows.

    ``rows_changed`` counts rows read back with no equal row in the source, as
    multisets, NULL equal only to NULL.
    """
    wh = _warehouse(spark, warehouse_dir, "roundtrip")
    sources = read_source_tables(spark, source_dir)
    run_concurrently({name: (lambda name=name, src=src: csv_sink(src, f"{wh.root}/csv/{name}"))
                      for name, src in sources.items()})
    parts = []
    for name, src in sources.items():
        back = csv_scan(spark, f"{wh.root}/csv/{name}", SCHEMAS[name])
        sides = back.withColumn("__back", F.lit(1)).unionByName(src.withColumn("__back", F.lit(0)))
        # Nearly every row is met just twice, so equal rows are brought together before they are counted.
        counted = (sides.repartition(tasks_for(src), *src.columns).groupBy(*src.columns)
                   .agg(F.sum("__back").alias("__out"), F.sum(1 - F.col("__back")).alias("__in")))
        changed = F.greatest(F.col("__out") - F.col("__in"), F.lit(0))
        parts.append(counted.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(total) for n, total in (
            (F.col("__in"), "rows_in"), (F.col("__out"), "rows_out"), (changed, "rows_changed"))])
            .select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "rows_changed"))
    return reduce(DataFrame.unionByName, parts)


def _per_table_sql(expr: str) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, {expr.format(t=t)} FROM {t}" for t in TABLES)


# Reference SQL: what each extract or load reports, from the source tables alone.
EXTRACT_SNAPSHOT_SQL = _per_table_sql("count(*) AS rows")
LOAD_SNAPSHOT_SQL = EXTRACT_SNAPSHOT_SQL
RAW_TRUNCATE_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS rows" for t in TABLES)
CSV_ROUND_TRIP_SQL = _per_table_sql("count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS rows_changed")


def main(argv: list[str] | None = None) -> int:
    """One loading step on its own: python -m staryard.plans.bookings.loading extract ..."""
    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(description="Extract source tables to CSV, load the CSV into raw tables, or load a seed file.")
    parser.add_argument("step", choices=["extract", "load", "append", "seed"])
    parser.add_argument("--source", help="folder with the seven source tables as Parquet (extract)")
    parser.add_argument("--jdbc-url", help="database with the seven source tables (extract, instead of --source)")
    parser.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE",
                        help="connection option such as user=reader; may repeat")
    parser.add_argument("--seed-file", help="headed CSV file with static rows (seed)")
    parser.add_argument("--seed-name", help="name of the seed table (seed)")
    parser.add_argument("--seed-columns", help="its columns, such as 'code string, rate double' (seed)")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    wh = BookingWarehouse(spark, args.warehouse)
    if args.step == "extract":
        if not (args.source or args.jdbc_url):
            parser.error("extract needs --source or --jdbc-url")
        options = dict(option.split("=", 1) for option in args.jdbc_option)
        report = run_extract(spark, args.source or database_tables(spark, args.jdbc_url, options), wh)
    elif args.step == "seed":
        if not (args.seed_file and args.seed_name and args.seed_columns):
            parser.error("seed needs --seed-file, --seed-name and --seed-columns")
        report = seed_load(spark, args.seed_file, column_schema(args.seed_columns), wh.seed(args.seed_name))
    else:
        report = run_load(spark, wh, "replace" if args.step == "load" else "append")
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
