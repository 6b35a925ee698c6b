"""Calendars kept as CSV files: load them as tables and see how far they cover the bookings.

Some teams maintain their calendars by hand, with local holidays or fiscal weeks. A booking
outside such a calendar gets no calendar key, so the coverage is worth a look after each load.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.plans.bookings.warehouse import BookingWarehouse
from staryard.sources.raw import column_schema, read_parquet_table
from staryard.sources.snapshot import seed_load

SEED_SCHEMAS = {
    "dim_date": column_schema(
        "date_id int, date_actual date, day_of_week int, day_name string, week_of_year int, month_actual int, "
        "month_name string, month_name_abbreviated string, quarter_actual int, year_actual int, weekend_indr boolean"),
    "dim_time": column_schema("time_id int, time_actual string, hour int, minute int, day_night string"),
}

# Seed table, its column, and the booking column that it should cover.
COVERAGE = [
    ("dim_date", "date_actual", "flight_bookings", "departure_date"),
    ("dim_date", "date_actual", "hotel_bookings", "check_in_date"),
    ("dim_date", "date_actual", "hotel_bookings", "check_out_date"),
    ("dim_time", "time_actual", "flight_bookings", "departure_time"),
]


def load_calendar_seeds(spark: SparkSession, seed_dir: str, wh: BookingWarehouse) -> dict[str, DataFrame]:
    """Replace both calendar tables with the headed CSV files ``seed_dir/<table>``."""
    return {name: seed_load(spark, f"{seed_dir.rstrip('/')}/{name}", schema, wh.seed(name))
            for name, schema in SEED_SCHEMAS.items()}


def calendar_coverage(seeds: Mapping[str, DataFrame], bookings: Mapping[str, DataFrame]) -> DataFrame:
    """Booking rows whose date or time is in the calendar, and those whose isn't; NULLs count in neither.

    Bookings are counted per value first, so only distinct dates and times meet the calendar.
    """
    sizes = {name: table.count() for name, table in seeds.items()}

    def covered(seed: str, actual: str, table: str, column: str) -> DataFrame:
        values = bookings[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        known = seeds[seed].select(F.col(actual).alias("value"), F.lit(True).alias("known")).distinct()
        found = F.col("known").isNotNull()
        return values.join(known, "value", "left").agg(
            F.lit(seed).alias("seed_table"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(sizes[seed]).cast("bigint").alias("seed_rows"),
            F.coalesce(F.sum(F.when(found, F.col("n"))), F.lit(0)).alias("matched_rows"),
            F.coalesce(F.sum(F.when(~found, F.col("n"))), F.lit(0)).alias("unmatched_rows"))
    return reduce(DataFrame.unionByName, [covered(*entry) for entry in COVERAGE])


def load_and_compare(spark: SparkSession, seed_dir: str, source_dir: str, wh: BookingWarehouse) -> DataFrame:
    """Load the calendar files and report how far they cover the bookings of ``source_dir``."""
    bookings = {name: read_parquet_table(spark, source_dir, name) for name in ("flight_bookings", "hotel_bookings")}
    return calendar_coverage(load_calendar_seeds(spark, seed_dir, wh), bookings)
