"""Totals at every level of detail, and distinct customers over any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.plans.bookings.analytics.common import distinct_rows, year_of
from staryard.session import new_scratch_dir
from staryard.sources.raw import read_parquet_table

# Base-2 logarithm of a sketch's registers: estimates are within 0.8 % in two cases of three, and within 5 % in all but a billionth.
SKETCH_BITS = 14


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight bookings and revenue by year, class and customer country, for each of their eight combinations.

    ``all_years``, ``all_classes`` and ``all_countries`` tell a total, whose column is NULL, from the group of
    unknown values. A customer whose rows disagree on the country has an unknown one.
    """
    customers = read_parquet_table(spark, source_dir, "customers").groupBy("customer_id").agg(
        F.min("customer_country").alias("country"),
        (F.count_if(F.col("customer_country").isNull()) + F.count_distinct("customer_country")).alias("answers"))
    home = customers.where("answers = 1 and country is not null").select("customer_id", "country")
    rows = distinct_rows(spark, source_dir, "flight_bookings").join(home, "customer_id", "left").select(
        year_of("departure_date").alias("year"), "travel_class", "country", "price")
    return rows.cube("year", "travel_class", "country").agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in
          (("year", "all_years"), ("travel_class", "all_classes"), ("country", "all_countries"))],
        F.count("*").alias("bookings"), F.sum("price").cast("decimal(22,2)").alias("revenue"))


REVENUE_CUBE_SQL = """
WITH home AS (SELECT customer_id, min(customer_country) AS country FROM customers GROUP BY customer_id
              HAVING count(DISTINCT customer_country) = 1 AND count(*) = count(customer_country)),
f AS (SELECT year(departure_date) AS year, travel_class, country, price
      FROM (SELECT DISTINCT * FROM flight_bookings) LEFT JOIN home USING (customer_id))
SELECT CAST(year AS INTEGER) AS year, travel_class, country, grouping(year) = 1 AS all_years, grouping(travel_class) = 1 AS all_classes,
       grouping(country) = 1 AS all_countries, count(*) AS bookings, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue
FROM f GROUP BY CUBE (year, travel_class, country)
"""


def store_monthly_customers(flights: DataFrame, folder: str) -> None:
    """Store one sketch of the flying customers of each month; bookings without a date or customer don't count."""
    known = flights.where("customer_id is not null and departure_date is not null")
    known.groupBy(F.trunc("departure_date", "month").alias("month")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")).write.mode("overwrite").parquet(folder)


def customers_between_months(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers for every pair of months, all months between them included.

    Only stored sketches are read. From each first month on, they are merged one after the other.
    """
    later = sketches.select(F.col("month").alias("last_month"), "customers")
    pairs = sketches.select(F.col("month").alias("first_month")).join(later, F.col("first_month") <= F.col("last_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return pairs.select("first_month", "last_month",
                        F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double").alias("customers_estimate"))


def customers_any_period(spark: SparkSession, source_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Distinct flying customers over any range of months, from monthly sketches stored in ``sketch_dir``."""
    folder = sketch_dir or new_scratch_dir(spark, "monthly-customers")
    store_monthly_customers(read_parquet_table(spark, source_dir, "flight_bookings"), folder)
    return customers_between_months(spark.read.parquet(folder))


# Exact counts, to compare the estimates with.
CUSTOMERS_ANY_PERIOD_SQL = """
WITH b AS (SELECT DISTINCT CAST(date_trunc('month', departure_date) AS DATE) AS month, customer_id FROM flight_bookings
           WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL),
m AS (SELECT DISTINCT month FROM b)
SELECT f.month AS first_month, l.month AS last_month, CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers_estimate
FROM m f JOIN m l ON f.month <= l.month JOIN b ON b.month BETWEEN f.month AND l.month
GROUP BY ALL
"""
