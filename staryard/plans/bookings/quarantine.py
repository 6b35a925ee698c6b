"""Screen bookings before they enter the warehouse, and set aside those that its facts could not use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.plans.bookings.dimensions import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from staryard.session import new_scratch_dir, tasks_for
from staryard.sources.raw import read_parquet_table

# For each booking table: the columns that must name a row of another table, the dates that
# must be in the calendar, the columns that must only be filled, and the business date.
RULES = {
    "flight_bookings": ({"customer_id": ("customers", "customer_id"), "airline_id": ("airlines", "airline_id"),
                         "airport_src": ("airports", "airport_id"), "airport_dst": ("airports", "airport_id")},
                        ["departure_date"], ["price"], "departure_date"),
    "hotel_bookings": ({"customer_id": ("customers", "customer_id"), "hotel_id": ("hotel", "hotel_id")},
                       ["check_in_date"], ["price", "check_out_date"], "check_in_date"),
}


def with_reasons(rows: DataFrame, references: dict[str, DataFrame], calendar_dates: list[str], filled: list[str]) -> DataFrame:
    """Add ``reasons``: the columns at fault in each row, in alphabetical order; none for a sound row.

    ``references`` gives for a column the frame whose only column holds the values allowed. Values are
    compared exactly, and NULL is always at fault.
    """
    faults = {name: F.col(name).isNull() for name in filled}
    faults |= {name: ~F.coalesce(F.col(name).between(F.lit(CALENDAR_FIRST_DAY), F.lit(CALENDAR_LAST_DAY)), F.lit(False))
               for name in calendar_dates}
    found = rows
    for name, keys in references.items():
        known = keys.toDF(f"known_{name}").dropna().distinct()
        found = found.join(known, F.col(name) == F.col(f"known_{name}"), "left")
        faults[name] = F.col(f"known_{name}").isNull()
    listed = F.array_compact(F.array(*[F.when(faults[name], name) for name in sorted(faults)]))
    return found.select(*[F.col(name) for name in rows.columns], listed.alias("reasons"))


def screen_bookings(spark: SparkSession, source_dir: str, folder: str) -> None:
    """Write each booking table to ``folder/<table>`` as two partitions, ``accepted=true`` and ``accepted=false``.

    Both hold all columns and ``reasons``. Together they are exactly the rows of the table.
    """
    for table, (references, dates, filled, _) in RULES.items():
        keys = {name: read_parquet_table(spark, source_dir, other).select(key) for name, (other, key) in references.items()}
        rows = read_parquet_table(spark, source_dir, table)
        # Writing two partitions sorts each task's rows, so every task gets a small share.
        screened = with_reasons(rows, keys, dates, filled).repartition(tasks_for(rows), *rows.columns)
        screened.withColumn("accepted", F.size("reasons") == 0).write.mode("overwrite").partitionBy("accepted").parquet(f"{folder}/{table}")


def booking_quarantine(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Screen both booking tables and return the rejected rows with their reasons."""
    folder = folder or new_scratch_dir(spark, "screened")
    screen_bookings(spark, source_dir, folder)
    parts = [spark.read.parquet(f"{folder}/{table}").where("not accepted").select(
        F.lit(table).alias("table_name"), "trip_id", F.col(date).alias("business_date"), "customer_id", "price", "reasons")
        for table, (_, _, _, date) in RULES.items()]
    return parts[0].unionByName(parts[1])


BOOKING_QUARANTINE_SQL = """
WITH judged AS (
  SELECT 'flight_bookings' AS table_name, trip_id, departure_date AS business_date, customer_id, price,
         [CASE WHEN airline_id IS NULL OR airline_id NOT IN (SELECT airline_id FROM airlines) THEN 'airline_id' END,
          CASE WHEN airport_dst IS NULL OR airport_dst NOT IN (SELECT airport_id FROM airports) THEN 'airport_dst' END,
          CASE WHEN airport_src IS NULL OR airport_src NOT IN (SELECT airport_id FROM airports) THEN 'airport_src' END,
          CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'customer_id' END,
          CASE WHEN departure_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN NULL ELSE 'departure_date' END,
          CASE WHEN price IS NULL THEN 'price' END] AS columns
  FROM flight_bookings
  UNION ALL
  SELECT 'hotel_bookings', trip_id, check_in_date, customer_id, price,
         [CASE WHEN check_in_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN NULL ELSE 'check_in_date' END,
          CASE WHEN check_out_date IS NULL THEN 'check_out_date' END,
          CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'customer_id' END,
          CASE WHEN hotel_id IS NULL OR hotel_id NOT IN (SELECT hotel_id FROM hotel) THEN 'hotel_id' END,
          CASE WHEN price IS NULL THEN 'price' END]
  FROM hotel_bookings)
SELECT table_name, trip_id, business_date, customer_id, price, list_filter(columns, lambda c: c IS NOT NULL) AS reasons
FROM judged WHERE len(list_filter(columns, lambda c: c IS NOT NULL)) > 0
"""
