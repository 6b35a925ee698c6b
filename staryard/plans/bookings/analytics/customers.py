"""Customer and trip analytics: value ranking, cohorts, packages, monthly KPIs, countries.

Bookings are aggregated per customer (or trip) before any join, so the corporate account
that books a tenth of all flights is a single pre-aggregated row by the time it meets
another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.plans.bookings.analytics.common import distinct_rows, global_rank, month_of, year_of
from staryard.session import new_scratch_dir
from staryard.sources.raw import read_parquet_table


def _zero():
    return F.lit(0).cast("decimal(22,2)")


def customer_value_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight and hotel bookings and spend per customer, ranked by total spend (ties share)."""
    fb = distinct_rows(spark, source_dir, "flight_bookings").where(F.col("customer_id").isNotNull())
    hb = distinct_rows(spark, source_dir, "hotel_bookings").where(F.col("customer_id").isNotNull())
    f = fb.groupBy("customer_id").agg(F.count(F.lit(1)).alias("flight_rows"), F.sum("price").alias("flight_spend"))
    h = hb.groupBy("customer_id").agg(F.count(F.lit(1)).alias("hotel_rows"), F.sum("price").alias("hotel_spend"))
    both = f.join(h, "customer_id", "full_outer").select(
        "customer_id",
        F.coalesce("flight_rows", F.lit(0)).cast("bigint").alias("flight_rows"),
        F.coalesce("hotel_rows", F.lit(0)).cast("bigint").alias("hotel_rows"),
        F.coalesce("flight_spend", _zero()).alias("flight_spend"),
        F.coalesce("hotel_spend", _zero()).alias("hotel_spend"))
    totals = both.withColumn("total_spend", F.col("flight_spend") + F.col("hotel_spend"))
    # Ranking reads the totals three times (quantiles, value counts, join back); writing them
    # once to the shared folder keeps the bookings from being scanned three times.
    path = new_scratch_dir(spark, "customer-totals")
    totals.write.parquet(path)
    ranked = global_rank(spark.read.parquet(path), F.col("total_spend"), desc=True, name="spend_rank")
    return ranked.select("customer_id", "flight_rows", "hotel_rows", "flight_spend", "hotel_spend",
                         "total_spend", "spend_rank")


CUSTOMER_VALUE_RANK_SQL = """
WITH f AS (SELECT customer_id, count(*) AS n, sum(price) AS s FROM (SELECT DISTINCT * FROM flight_bookings)
           WHERE customer_id IS NOT NULL GROUP BY 1),
h AS (SELECT customer_id, count(*) AS n, sum(price) AS s FROM (SELECT DISTINCT * FROM hotel_bookings)
      WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT coalesce(f.customer_id, h.customer_id) AS customer_id, coalesce(f.n, 0) AS flight_rows,
             coalesce(h.n, 0) AS hotel_rows, coalesce(f.s, 0) AS flight_spend, coalesce(h.s, 0) AS hotel_spend
      FROM f FULL OUTER JOIN h ON f.customer_id = h.customer_id)
SELECT *, flight_spend + hotel_spend AS total_spend,
       CAST(rank() OVER (ORDER BY flight_spend + hotel_spend DESC) AS INTEGER) AS spend_rank
FROM b
"""


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-flight month who fly again k calendar months later."""
    fb = read_parquet_table(spark, source_dir, "flight_bookings").where(
        F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
    active = fb.select("customer_id", F.trunc("departure_date", "month").alias("m")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    joined = active.join(cohorts, "customer_id")
    offset = F.months_between(F.col("m"), F.col("cohort")).cast("int")
    return joined.groupBy(year_of("cohort").alias("cohort_year"), month_of("cohort").alias("cohort_month"),
                          offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("customers"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', departure_date) AS m FROM flight_bookings
           WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY 1)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CAST(datediff('month', cohort, m) AS INTEGER) AS month_offset, count(*) AS customers
FROM a JOIN c USING (customer_id) GROUP BY ALL
"""


def package_trips_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with both a flight and a stay, with their revenue, by first departure month."""
    fb = distinct_rows(spark, source_dir, "flight_bookings")
    hb = distinct_rows(spark, source_dir, "hotel_bookings")
    f = fb.groupBy("trip_id").agg(F.min("departure_date").alias("first_departure"),
                                  F.sum("price").alias("flight_revenue"))
    h = hb.groupBy("trip_id").agg(F.sum("price").alias("hotel_revenue"))
    trips = f.join(h, "trip_id").where(F.col("first_departure").isNotNull())
    return trips.groupBy(year_of("first_departure").alias("year"), month_of("first_departure").alias("month")).agg(
        F.count(F.lit(1)).alias("package_trips"), F.sum("flight_revenue").cast("decimal(22,2)").alias("flight_revenue"),
        F.sum("hotel_revenue").cast("decimal(22,2)").alias("hotel_revenue"))


PACKAGE_TRIPS_MONTHLY_SQL = """
WITH f AS (SELECT trip_id, min(departure_date) AS d, sum(price) AS r FROM (SELECT DISTINCT * FROM flight_bookings)
           GROUP BY 1),
h AS (SELECT trip_id, sum(price) AS r FROM (SELECT DISTINCT * FROM hotel_bookings) GROUP BY 1)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS package_trips,
       sum(f.r) AS flight_revenue, sum(h.r) AS hotel_revenue
FROM f JOIN h USING (trip_id) WHERE d IS NOT NULL GROUP BY ALL
"""


def _dated_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct flight and hotel rows in one frame: period, customer, kind, price."""
    fb = distinct_rows(spark, source_dir, "flight_bookings").where(F.col("departure_date").isNotNull())
    hb = distinct_rows(spark, source_dir, "hotel_bookings").where(F.col("check_in_date").isNotNull())
    return fb.select(F.col("departure_date").alias("d"), "customer_id", F.lit(True).alias("is_flight"), "price") \
        .unionByName(hb.select(F.col("check_in_date").alias("d"), "customer_id", F.lit(False).alias("is_flight"),
                               "price"))


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight and hotel bookings, revenue and active customers per month."""
    rows = _dated_bookings(spark, source_dir)
    flight, hotel = F.col("is_flight"), ~F.col("is_flight")
    return rows.groupBy(year_of("d").alias("year"), month_of("d").alias("month")).agg(
        F.count_if(flight).alias("flight_bookings"),
        F.sum(F.when(flight, F.col("price"))).alias("flight_revenue"),
        F.count_if(hotel).alias("hotel_stays"),
        F.sum(F.when(hotel, F.col("price"))).alias("hotel_revenue"),
        F.countDistinct("customer_id").alias("customers"))


MONTHLY_KPIS_SQL = """
WITH r AS (SELECT departure_date AS d, customer_id, true AS f, price FROM (SELECT DISTINCT * FROM flight_bookings)
           WHERE departure_date IS NOT NULL
           UNION ALL
           SELECT check_in_date, customer_id, false, price FROM (SELECT DISTINCT * FROM hotel_bookings)
           WHERE check_in_date IS NOT NULL)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) FILTER (WHERE f) AS flight_bookings, sum(price) FILTER (WHERE f) AS flight_revenue,
       count(*) FILTER (WHERE NOT f) AS hotel_stays, sum(price) FILTER (WHERE NOT f) AS hotel_revenue,
       count(DISTINCT customer_id) AS customers
FROM r GROUP BY ALL
"""


def trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per trip: flight rows, legs, departure span, spend and first check-in."""
    fb = distinct_rows(spark, source_dir, "flight_bookings")
    hb = distinct_rows(spark, source_dir, "hotel_bookings")
    f = fb.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("flight_rows"),
        F.countDistinct("departure_date", "departure_time").alias("legs"),
        F.min("departure_date").alias("first_departure"), F.max("departure_date").alias("last_departure"),
        F.sum("price").alias("flight_spend"))
    h = hb.groupBy("trip_id").agg(F.count(F.lit(1)).alias("hotel_rows"), F.sum("price").alias("hotel_spend"),
                                  F.min("check_in_date").alias("first_check_in"))
    return f.join(h, "trip_id", "full_outer").select(
        "trip_id", "flight_rows", "hotel_rows", "legs", "first_departure", "last_departure", "flight_spend",
        "hotel_spend", "first_check_in")


TRIP_SUMMARY_SQL = """
WITH f AS (SELECT trip_id, count(*) AS flight_rows,
                  count(DISTINCT (departure_date, departure_time))
                    FILTER (WHERE departure_date IS NOT NULL AND departure_time IS NOT NULL) AS legs,
                  min(departure_date) AS first_departure, max(departure_date) AS last_departure,
                  sum(price) AS flight_spend
           FROM (SELECT DISTINCT * FROM flight_bookings) GROUP BY 1),
h AS (SELECT trip_id, count(*) AS hotel_rows, sum(price) AS hotel_spend, min(check_in_date) AS first_check_in
      FROM (SELECT DISTINCT * FROM hotel_bookings) GROUP BY 1)
SELECT coalesce(f.trip_id, h.trip_id) AS trip_id, flight_rows, hotel_rows, legs, first_departure, last_departure,
       flight_spend, hotel_spend, first_check_in
FROM f FULL OUTER JOIN h ON f.trip_id = h.trip_id
"""


def customer_countries(customers: DataFrame) -> DataFrame:
    """Country per customer id: the value all its rows agree on, else NULL."""
    g = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("customer_country").alias("n_country"),
        F.min("customer_country").alias("lo"), F.max("customer_country").alias("hi"))
    agree = (F.col("n") == F.col("n_country")) & (F.col("lo") == F.col("hi"))
    return g.select("customer_id", F.when(agree, F.col("lo")).alias("country"))


def revenue_by_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, bookings and flight and hotel revenue per home country and year."""
    rows = _dated_bookings(spark, source_dir)
    per_customer = rows.groupBy("customer_id", year_of("d").alias("year")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.when(F.col("is_flight"), F.col("price"))).alias("flight_revenue"),
        F.sum(F.when(~F.col("is_flight"), F.col("price"))).alias("hotel_revenue"))
    countries = customer_countries(read_parquet_table(spark, source_dir, "customers"))
    joined = per_customer.join(countries, "customer_id", "left")
    return joined.groupBy("country", "year").agg(
        F.count("customer_id").alias("customers"),
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("flight_revenue").cast("decimal(22,2)").alias("flight_revenue"),
        F.sum("hotel_revenue").cast("decimal(22,2)").alias("hotel_revenue"))


REVENUE_BY_CUSTOMER_COUNTRY_SQL = """
WITH c AS (SELECT customer_id, CASE WHEN count(*) = count(customer_country)
                                     AND min(customer_country) = max(customer_country)
                                    THEN min(customer_country) END AS country
           FROM customers GROUP BY 1),
r AS (SELECT departure_date AS d, customer_id, true AS f, price FROM (SELECT DISTINCT * FROM flight_bookings)
      WHERE departure_date IS NOT NULL
      UNION ALL
      SELECT check_in_date, customer_id, false, price FROM (SELECT DISTINCT * FROM hotel_bookings)
      WHERE check_in_date IS NOT NULL)
SELECT c.country, CAST(year(d) AS INTEGER) AS year, count(DISTINCT r.customer_id) AS customers, count(*) AS bookings,
       sum(price) FILTER (WHERE f) AS flight_revenue, sum(price) FILTER (WHERE NOT f) AS hotel_revenue
FROM r LEFT JOIN c ON r.customer_id = c.customer_id GROUP BY ALL
"""
