"""Fares of single bookings: those far off their route, changes between two days, and what a seat should cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.plans.bookings.analytics.common import distinct_rows
from staryard.session import new_scratch_dir
from staryard.sources.raw import SCHEMAS

FARE_GROUP = ["airport_src", "airport_dst", "travel_class"]
SEAT = ["trip_id", "departure_date", "departure_time", "seat_number"]


def _middle_sums(fares: DataFrame) -> DataFrame:
    """The sum of each group's two middle prices (twice the middle one for an odd number), exactly.

    Prices are counted first, so the window sorts a group's distinct prices, not its
    bookings: a route with a third of all rows costs as much as its price list is long.
    """
    counted = fares.groupBy(*FARE_GROUP, "price").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*FARE_GROUP)
    upto, total = F.col("upto"), F.col("total")
    placed = counted.select("*", F.sum("n").over(group.orderBy("price")).alias("upto"), F.sum("n").over(group).alias("total"))

    def holds(position: Column) -> Column:
        return ((position > upto - F.col("n")) & (position <= upto)).cast("int")
    middles = holds(F.floor((total + 1) / 2)) + holds(F.floor(total / 2) + 1)
    return (placed.withColumn("middles", middles).where("middles > 0")
            .groupBy(*FARE_GROUP).agg(F.sum(F.col("price") * F.col("middles")).alias("middle_sum")))


def fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings priced below a tenth or above ten times the median of their route and class.

    Prices in another currency stand out this way. Repeated rows count once. Comparisons
    use whole cents, so a price of exactly a tenth is no outlier.
    """
    known = F.col("price").isNotNull()
    for c in FARE_GROUP:
        known = known & F.col(c).isNotNull()
    fares = distinct_rows(spark, source_dir, "flight_bookings").where(known)
    price, middle_sum = F.col("price"), F.col("middle_sum")
    far = (price * 20 < middle_sum) | (price > middle_sum * 5)
    return (fares.join(_middle_sums(fares).where("middle_sum > 0"), FARE_GROUP).where(far)
            .select("trip_id", "flight_number", "seat_number", "departure_date", "departure_time", *FARE_GROUP, "price",
                    (middle_sum.cast("double") / 2).alias("median_price")))


FARE_OUTLIERS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flight_bookings
           WHERE price IS NOT NULL AND airport_src IS NOT NULL AND airport_dst IS NOT NULL AND travel_class IS NOT NULL),
m AS (SELECT airport_src, airport_dst, travel_class,
             quantile_disc(price, 0.5 ORDER BY price) + quantile_disc(price, 0.5 ORDER BY price DESC) AS two
      FROM f GROUP BY ALL)
SELECT trip_id, flight_number, seat_number, departure_date, departure_time, airport_src, airport_dst, travel_class,
       price, CAST(two AS DOUBLE) / 2 AS median_price
FROM f JOIN m USING (airport_src, airport_dst, travel_class)
WHERE two > 0 AND (price * 20 < two OR price > two * 5)
"""


def seat_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Seats whose distinct booking rows differ between two snapshots, with their revenue in each.

    ``change`` is ``added``, ``removed`` or ``changed``. A moved departure is one seat removed
    and one added. NULLs are equal to each other.
    """
    columns = SCHEMAS["flight_bookings"].names
    both = before.select(*columns, F.lit(True).alias("old")).unionByName(after.select(*columns, F.lit(False).alias("old")))
    rows = both.groupBy(*columns).agg(F.bool_or("old").alias("was"), F.bool_or(~F.col("old")).alias("is"))
    seats = rows.groupBy(*SEAT).agg(
        F.bool_or("was").alias("was"), F.bool_or("is").alias("is"), F.bool_or(F.col("was") != F.col("is")).alias("differs"),
        F.sum(F.when(F.col("was"), F.col("price"))).alias("revenue_before"),
        F.sum(F.when(F.col("is"), F.col("price"))).alias("revenue_after"))
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").otherwise("changed")
    return seats.where("differs").select(*SEAT, change.alias("change"), "revenue_before", "revenue_after")


def booking_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats added, removed or changed between the flight snapshots of two days."""
    day1, day2 = (spark.read.schema(SCHEMAS["flight_bookings"]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
                  for name in ("flights_day1", "flights_day2"))
    return seat_changes(day1, day2)


BOOKING_CHANGES_SQL = """
WITH d1 AS (SELECT DISTINCT * FROM flights_day1), d2 AS (SELECT DISTINCT * FROM flights_day2),
differing AS ((SELECT * FROM d1 EXCEPT SELECT * FROM d2) UNION ALL (SELECT * FROM d2 EXCEPT SELECT * FROM d1)),
seats AS (SELECT DISTINCT trip_id, departure_date, departure_time, seat_number FROM differing),
s1 AS (SELECT trip_id, departure_date, departure_time, seat_number, sum(price) AS revenue FROM d1 GROUP BY ALL),
s2 AS (SELECT trip_id, departure_date, departure_time, seat_number, sum(price) AS revenue FROM d2 GROUP BY ALL)
SELECT s.trip_id, s.departure_date, s.departure_time, s.seat_number,
       CASE WHEN s1.trip_id IS NULL THEN 'added' WHEN s2.trip_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(s1.revenue AS DECIMAL(22, 2)) AS revenue_before, CAST(s2.revenue AS DECIMAL(22, 2)) AS revenue_after
FROM seats s
LEFT JOIN s1 ON s.trip_id = s1.trip_id AND s.departure_date IS NOT DISTINCT FROM s1.departure_date
     AND s.departure_time IS NOT DISTINCT FROM s1.departure_time AND s.seat_number IS NOT DISTINCT FROM s1.seat_number
LEFT JOIN s2 ON s.trip_id = s2.trip_id AND s.departure_date IS NOT DISTINCT FROM s2.departure_date
     AND s.departure_time IS NOT DISTINCT FROM s2.departure_time AND s.seat_number IS NOT DISTINCT FROM s2.seat_number
"""


# Past fares are those before this day. A group needs LEAST_FARES of them to have a usual fare of its own.
QUOTES_FROM = dt.date(2025, 1, 1)
LEAST_FARES = 10
BAND_MINUTES = 30
# What a fare depends on, from the broadest to the finest group.
FARE_KEYS = ("class", "band", "month")


def _with_fare_keys(flights: DataFrame) -> DataFrame:
    """Add the travel class in one spelling, the band of durations and the month; unknown values are a group of their own."""
    name = F.trim(F.regexp_replace(F.lower("travel_class"), " class *$", ""))
    return flights.withColumns({"class": F.coalesce(name, F.lit("")), "month": F.month("departure_date"),
                                "band": F.coalesce(F.floor(F.col("flight_duration") / BAND_MINUTES), F.lit(-1))})


def learn_fares(past: DataFrame) -> DataFrame:
    """The median fare of every group of FARE_KEYS, and of the broader groups above it.

    ``level`` is the number of keys that a row goes by; the others are NULL. The median keeps fares in another
    currency from counting for more than their number; fares that aren't above 0 are left out.
    """
    level = sum((1 - F.grouping(key).cast("int") for key in FARE_KEYS), F.lit(0))
    return (_with_fare_keys(past.where("price > 0")).rollup(*FARE_KEYS)
            .agg(level.alias("level"), F.count("*").alias("fares"), F.percentile_approx("price", 0.5, 1000).cast("double").alias("fare"))
            .where((F.col("fares") >= LEAST_FARES) | (F.col("level") == 0)))


def quote_fares(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_fare``: the fare of the finest group that a flight belongs to and the model knows.

    It doesn't depend on the flight's own price. A model without any fares quotes 1.
    """
    found = _with_fare_keys(flights)
    for level in range(1, len(FARE_KEYS) + 1):
        keys = FARE_KEYS[:level]
        found = found.join(model.where(F.col("level") == level).select(*keys, F.col("fare").alias(f"fare_{level}")), list(keys), "left")
    overall = model.where("level = 0").agg(F.max("fare")).first()[0] or 1.0
    fare = F.coalesce(*[f"fare_{level}" for level in range(len(FARE_KEYS), 0, -1)], F.lit(overall))
    return found.select(*flights.columns, fare.alias("expected_fare"))


def expected_fares(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every seat from QUOTES_FROM on with the price paid and the fare expected from earlier bookings.

    The learned fares are stored in ``model_dir``, by default a new scratch folder, for later quotes.
    """
    folder = model_dir or new_scratch_dir(spark, "fares")
    flights = distinct_rows(spark, source_dir, "flight_bookings")
    learn_fares(flights.where(F.col("departure_date") < F.lit(QUOTES_FROM))).write.mode("overwrite").parquet(folder)
    quoted = quote_fares(flights.where(F.col("departure_date") >= F.lit(QUOTES_FROM)), spark.read.parquet(folder))
    return quoted.select("trip_id", "flight_number", "seat_number", "departure_date", "departure_time", "airport_src", "airport_dst",
                         "travel_class", "price", "expected_fare")
