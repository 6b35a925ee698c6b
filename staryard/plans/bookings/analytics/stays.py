"""Hotel analytics: occupancy by night and month, stay lengths, breakfast uptake and rates by city.

A stay occupies each night from check-in up to the day before check-out. Monthly room
nights are computed per (stay, month) overlap, so a stay spanning years adds one row per
month rather than one per night; daily occupancy is inherently one row per night.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.functions.times import days_between
from staryard.plans.bookings.analytics.common import distinct_rows, double_ratio, month_of, year_of
from staryard.sources.raw import read_parquet_table


def _stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_rows(spark, source_dir, "hotel_bookings")


def _occupying(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stays with a hotel, both dates and at least one night."""
    hb = _stays(spark, source_dir)
    return hb.where(F.col("hotel_id").isNotNull() & F.col("check_in_date").isNotNull()
                    & F.col("check_out_date").isNotNull() & (F.col("check_out_date") > F.col("check_in_date")))


def hotel_monthly_room_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Room-nights and arrivals per hotel and calendar month, stays split at month ends."""
    hb = _occupying(spark, source_dir).select("hotel_id", "check_in_date", "check_out_date")
    last_night = F.date_sub("check_out_date", 1)
    months = hb.select(
        "hotel_id", "check_in_date", "check_out_date",
        F.explode(F.sequence(F.trunc("check_in_date", "month"), F.trunc(last_night, "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    start = F.greatest(F.col("check_in_date"), F.col("month_start"))
    end = F.least(F.col("check_out_date"), F.add_months(F.col("month_start"), 1))
    pieces = months.select(
        "hotel_id", year_of("month_start").alias("year"), month_of("month_start").alias("month"),
        days_between(start, end).alias("nights"),
        (F.trunc("check_in_date", "month") == F.col("month_start")).cast("int").alias("arrival"))
    return pieces.groupBy("hotel_id", "year", "month").agg(
        F.sum("nights").cast("bigint").alias("room_nights"), F.sum("arrival").cast("bigint").alias("arrivals"))


HOTEL_MONTHLY_ROOM_NIGHTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM hotel_bookings
           WHERE hotel_id IS NOT NULL AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
             AND check_out_date > check_in_date),
n AS (SELECT hotel_id, check_in_date, CAST(unnest(generate_series(check_in_date, check_out_date - 1,
             INTERVAL 1 DAY)) AS DATE) AS night FROM s)
SELECT hotel_id, CAST(year(night) AS INTEGER) AS year, CAST(month(night) AS INTEGER) AS month,
       count(*) AS room_nights,
       count(*) FILTER (WHERE night = check_in_date) AS arrivals
FROM n GROUP BY ALL
"""


def hotel_daily_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooms occupied in each hotel on each night (the check-out day is not occupied)."""
    hb = _occupying(spark, source_dir)
    nights = hb.select("hotel_id", F.explode(F.sequence(F.col("check_in_date"), F.date_sub("check_out_date", 1)))
                       .alias("night"))
    return nights.groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("rooms"))


HOTEL_DAILY_OCCUPANCY_SQL = """
SELECT hotel_id, night, count(*) AS rooms FROM (
  SELECT hotel_id, CAST(unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM (SELECT DISTINCT * FROM hotel_bookings)
  WHERE hotel_id IS NOT NULL AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
    AND check_out_date > check_in_date)
GROUP BY ALL
"""


def stay_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays and mean price per number of nights, zero, negative and NULL included."""
    hb = _stays(spark, source_dir)
    return hb.groupBy(days_between(F.col("check_in_date"), F.col("check_out_date")).alias("nights")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg(F.col("price").cast("double")).alias("avg_price"))


STAY_LENGTH_DISTRIBUTION_SQL = """
SELECT CAST(check_out_date - check_in_date AS INTEGER) AS nights, count(*) AS stays,
       avg(CAST(price AS DOUBLE)) AS avg_price
FROM (SELECT DISTINCT * FROM hotel_bookings) GROUP BY ALL
"""


def breakfast_uptake_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stays with breakfast per check-in month; unknown values counted apart."""
    hb = _stays(spark, source_dir).where(F.col("check_in_date").isNotNull())
    agg = hb.groupBy(year_of("check_in_date").alias("year"), month_of("check_in_date").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("breakfast_included")).alias("with_breakfast"),
        F.count_if(F.col("breakfast_included").isNull()).alias("unknown"),
        F.count("breakfast_included").alias("__known"))
    return agg.select("year", "month", "stays", "with_breakfast", "unknown",
                      double_ratio(F.col("with_breakfast"), F.col("__known")).alias("breakfast_share"))


BREAKFAST_UPTAKE_MONTHLY_SQL = """
SELECT CAST(year(check_in_date) AS INTEGER) AS year, CAST(month(check_in_date) AS INTEGER) AS month,
       count(*) AS stays, count(*) FILTER (WHERE breakfast_included) AS with_breakfast,
       count(*) FILTER (WHERE breakfast_included IS NULL) AS unknown,
       CASE WHEN count(breakfast_included) > 0
            THEN CAST(count(*) FILTER (WHERE breakfast_included) AS DOUBLE) / count(breakfast_included) END
         AS breakfast_share
FROM (SELECT DISTINCT * FROM hotel_bookings) WHERE check_in_date IS NOT NULL GROUP BY ALL
"""


def _hotel_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and country of each hotel; NULL where its rows disagree or one lacks the value."""

    def agreed(c: str) -> Column:
        same = (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
        return F.when(same, F.min(c)).alias(c)
    return (read_parquet_table(spark, source_dir, "hotel").where("hotel_id is not null")
            .groupBy("hotel_id").agg(agreed("country"), agreed("city")))


def hotel_city_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays, room-nights and average nightly rate per hotel city and check-in month.

    Stays are summed per hotel and month before the cities are looked up, so the join
    carries no single bookings.
    """
    stays = _stays(spark, source_dir).where("price is not null and check_out_date > check_in_date")
    monthly = stays.groupBy("hotel_id", year_of("check_in_date").alias("year"), month_of("check_in_date").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum("price").alias("revenue"),
        F.sum(days_between(F.col("check_in_date"), F.col("check_out_date"))).alias("room_nights"))
    return (monthly.join(_hotel_places(spark, source_dir), "hotel_id", "left")
            .groupBy("country", "city", "year", "month").agg(
                F.sum("stays").alias("stays"), F.count("hotel_id").alias("hotels"), F.sum("room_nights").alias("room_nights"),
                F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .withColumn("avg_nightly_rate", double_ratio(F.col("revenue"), F.col("room_nights"))))


HOTEL_CITY_RATES_SQL = """
WITH s AS (SELECT DISTINCT * FROM hotel_bookings WHERE price IS NOT NULL AND check_out_date > check_in_date),
h AS (SELECT hotel_id,
             CASE WHEN count(*) = count(city) AND count(DISTINCT city) = 1 THEN any_value(city) END AS city,
             CASE WHEN count(*) = count(country) AND count(DISTINCT country) = 1 THEN any_value(country) END AS country
      FROM hotel WHERE hotel_id IS NOT NULL GROUP BY hotel_id)
SELECT country, city, CAST(year(check_in_date) AS INTEGER) AS year, CAST(month(check_in_date) AS INTEGER) AS month,
       count(*) AS stays, count(DISTINCT s.hotel_id) AS hotels,
       CAST(sum(check_out_date - check_in_date) AS BIGINT) AS room_nights, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / sum(check_out_date - check_in_date) AS avg_nightly_rate
FROM s LEFT JOIN h ON s.hotel_id = h.hotel_id GROUP BY ALL
"""
