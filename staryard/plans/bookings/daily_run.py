"""One daily refresh of the whole booking warehouse.

extract -> load (raw tables replaced) -> staging views -> dimensions and calendars
(replaced) -> both facts (built in full when absent, else refreshed incrementally) ->
the 71 data checks, whose report is stored with the marts. Checks run after everything
is published, so a failure rolls nothing back; the run then reports the failure.

Run it from the command line::

    python -m staryard.plans.bookings.daily_run --source DIR --warehouse DIR
    python -m staryard.plans.bookings.daily_run --warehouse DIR --only models
    python -m staryard.plans.bookings.daily_run --warehouse DIR --only checks

where ``DIR`` may be any Hadoop file system path. ``--only models`` starts from the raw
tables as loaded; ``--only checks`` changes nothing but the report. The command exits with
status 1 when a check fails.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.functions.clock import RunClock
from staryard.operators.quality import DataQualityError, enforce
from staryard.plans.bookings.checks import check_warehouse, store_report
from staryard.plans.bookings.dimensions import DIMENSIONS
from staryard.plans.bookings.facts import FACTS
from staryard.plans.bookings.loading import run_extract, run_load
from staryard.plans.bookings.warehouse import CALENDARS, BookingWarehouse
from staryard.session import build_session

PUBLISHED = list(DIMENSIONS) + list(CALENDARS) + list(FACTS)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``rows`` of each table."""
    return reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                                          for name, df in tables.items()])


def published_rows(wh: BookingWarehouse) -> DataFrame:
    """The row counts of the published dimensions, calendars and facts."""
    return row_counts({name: wh.read_mart(name) for name in PUBLISHED})


def run_daily(spark: SparkSession, source: str | Mapping[str, DataFrame], wh: BookingWarehouse,
              clock: RunClock | None = None, full_refresh: bool = False, keep_versions: int = 2) -> DataFrame:
    """Refresh the warehouse once from the source tables and check it; returns the published row counts.

    ``source`` is a folder of Parquet tables, or the seven tables themselves. Of the table
    versions that this process wrote, the last ``keep_versions`` stay. If a check fails,
    DataQualityError is raised once everything is published and the report is stored.
    """
    run_extract(spark, source, wh, compression="gzip")
    run_load(spark, wh, "replace")
    report = store_report(wh, wh.run_models(clock or RunClock(), full_refresh))
    wh.drop_superseded(keep_versions)
    enforce(report.collect())
    return published_rows(wh)


def transform_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run only the models on the raw tables of a warehouse; returns the rows of the 14 models.

    Raises FileNotFoundError if a raw table has not been loaded.
    """
    tables = BookingWarehouse(spark, warehouse_dir).run_models(RunClock())
    return row_counts({name: df for name, df in tables.items() if name not in CALENDARS})


def elt_daily_run(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the daily refresh into a warehouse and return the published row counts; see ``run_daily``."""
    wh = BookingWarehouse(spark, warehouse_dir) if warehouse_dir else BookingWarehouse.scratch(spark, "daily")
    return run_daily(spark, source_dir, wh)


# Reference SQL of the published row counts: distinct ids per dimension, the calendar
# sizes, and distinct grains per fact (NULL counting as a value).
ELT_DAILY_RUN_SQL = """
SELECT 'dim_customers' AS table_name, count(DISTINCT customer_id) AS rows FROM customers
UNION ALL SELECT 'dim_airlines', count(DISTINCT airline_id) FROM airlines
UNION ALL SELECT 'dim_aircrafts', count(DISTINCT aircraft_id) FROM aircrafts
UNION ALL SELECT 'dim_airports', count(DISTINCT airport_id) FROM airports
UNION ALL SELECT 'dim_hotels', count(DISTINCT hotel_id) FROM hotel
UNION ALL SELECT 'dim_date', CAST(4018 AS BIGINT)
UNION ALL SELECT 'dim_time', CAST(1440 AS BIGINT)
UNION ALL SELECT 'fct_flight_bookings', count(*)
  FROM (SELECT DISTINCT trip_id, departure_date, departure_time FROM flight_bookings)
UNION ALL SELECT 'fct_hotel_bookings', count(*) FROM (SELECT DISTINCT trip_id, check_in_date FROM hotel_bookings)
"""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--source", help="folder with the seven source tables as Parquet (only for a whole run)")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--only", choices=["models", "checks"],
                        help="run the models on the loaded raw tables, or the checks on the warehouse as it stands")
    parser.add_argument("--full-refresh", action="store_true", help="rebuild both facts from all rows")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.only is None and not args.source:
        parser.error("--source is needed unless --only is given")
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    wh = BookingWarehouse(spark, args.warehouse)
    if args.only == "models":
        row_counts(wh.run_models(RunClock(), args.full_refresh)).show(50, truncate=False)
        return 0
    failed = False
    try:
        if args.only == "checks":
            check_warehouse(wh)
        else:
            run_daily(spark, args.source, wh, full_refresh=args.full_refresh)
    except DataQualityError as failure:
        print(failure, file=sys.stderr)
        failed = True
    published_rows(wh).show(truncate=False)
    return int(failed)


if __name__ == "__main__":
    sys.exit(main())
