"""Flight analytics: routes, airlines, classes, airports, fleet and top customers.

Every query reads the distinct rows of ``flight_bookings`` (an exact repeat counts once)
and aggregates with Spark's partial aggregation, so hot groups (the hub airport, the
largest carrier) are combined map-side before the shuffle. Top-k queries rank with
``row_number() <= k``, which Spark plans as a window group limit that keeps only k rows
per group in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.functions.times import time_of_day
from staryard.plans.bookings.analytics.common import distinct_rows, double_ratio, month_of, year_of
from staryard.sources.raw import read_parquet_table

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_rows(spark, source_dir, "flight_bookings")


def route_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, trips and revenue per directed airport pair and departure month."""
    fb = _flights(spark, source_dir).where(
        F.col("departure_date").isNotNull() & F.col("airport_src").isNotNull() & F.col("airport_dst").isNotNull())
    return fb.groupBy("airport_src", "airport_dst", year_of("departure_date").alias("year"),
                      month_of("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("trip_id").alias("trips"),
        F.sum("price").alias("revenue"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


ROUTE_MONTHLY_REVENUE_SQL = """
SELECT airport_src, airport_dst, CAST(year(departure_date) AS INTEGER) AS year,
       CAST(month(departure_date) AS INTEGER) AS month, count(*) AS bookings,
       count(DISTINCT trip_id) AS trips, sum(price) AS revenue, avg(CAST(price AS DOUBLE)) AS avg_price
FROM (SELECT DISTINCT * FROM flight_bookings)
WHERE departure_date IS NOT NULL AND airport_src IS NOT NULL AND airport_dst IS NOT NULL
GROUP BY ALL
"""


def top_routes_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` directed routes with the most revenue in each departure year."""
    fb = _flights(spark, source_dir).where(
        F.col("departure_date").isNotNull() & F.col("airport_src").isNotNull()
        & F.col("airport_dst").isNotNull() & F.col("price").isNotNull())
    routes = fb.groupBy(year_of("departure_date").alias("year"), "airport_src", "airport_dst").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("airport_src").asc(),
                                           F.col("airport_dst").asc())
    return (routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "airport_src", "airport_dst", "revenue", "bookings"))


TOP_ROUTES_BY_REVENUE_SQL = """
SELECT year, CAST(rank AS INTEGER) AS rank, airport_src, airport_dst, revenue, bookings FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, airport_src, airport_dst) AS rank
  FROM (SELECT CAST(year(departure_date) AS INTEGER) AS year, airport_src, airport_dst,
               sum(price) AS revenue, count(*) AS bookings
        FROM (SELECT DISTINCT * FROM flight_bookings)
        WHERE departure_date IS NOT NULL AND airport_src IS NOT NULL AND airport_dst IS NOT NULL
          AND price IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 10
"""


def airline_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airline's bookings, revenue and share of its month's revenue."""
    fb = _flights(spark, source_dir).where(F.col("departure_date").isNotNull())
    per = fb.groupBy("airline_id", year_of("departure_date").alias("year"),
                     month_of("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("price").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per.select("airline_id", "year", "month", "bookings", "revenue",
                      double_ratio(F.col("revenue"), total).alias("revenue_share"))


AIRLINE_MONTHLY_SHARE_SQL = """
SELECT airline_id, year, month, bookings, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year, month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE) END
         AS revenue_share
FROM (SELECT airline_id, CAST(year(departure_date) AS INTEGER) AS year,
             CAST(month(departure_date) AS INTEGER) AS month, count(*) AS bookings, sum(price) AS revenue
      FROM (SELECT DISTINCT * FROM flight_bookings) WHERE departure_date IS NOT NULL GROUP BY ALL)
"""


def class_yield_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per flight minute for each travel class (as stored) and month."""
    fb = _flights(spark, source_dir).where(F.col("departure_date").isNotNull())
    priced = F.col("price").isNotNull() & (F.col("flight_duration") > 0)
    agg = fb.groupBy("travel_class", year_of("departure_date").alias("year"),
                     month_of("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("price").alias("revenue"),
        F.sum(F.when(priced, F.col("flight_duration"))).cast("bigint").alias("minutes"),
        F.sum(F.when(priced, F.col("price"))).alias("__priced_revenue"),
    )
    return agg.select("travel_class", "year", "month", "bookings", "revenue", "minutes",
                      double_ratio(F.col("__priced_revenue"), F.col("minutes")).alias("yield_per_minute"))


CLASS_YIELD_MONTHLY_SQL = """
SELECT travel_class, CAST(year(departure_date) AS INTEGER) AS year, CAST(month(departure_date) AS INTEGER) AS month,
       count(*) AS bookings, sum(price) AS revenue,
       CAST(sum(flight_duration) FILTER (WHERE price IS NOT NULL AND flight_duration > 0) AS BIGINT) AS minutes,
       CAST(sum(price) FILTER (WHERE price IS NOT NULL AND flight_duration > 0) AS DOUBLE)
         / CAST(sum(flight_duration) FILTER (WHERE price IS NOT NULL AND flight_duration > 0) AS DOUBLE)
         AS yield_per_minute
FROM (SELECT DISTINCT * FROM flight_bookings) WHERE departure_date IS NOT NULL
GROUP BY ALL
"""


def airport_coordinates(airports: DataFrame) -> DataFrame:
    """Coordinates per airport code, only where all its rows agree and none is NULL."""
    g = airports.groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("latitude").alias("n_lat"), F.count("longitude").alias("n_lon"),
        F.min("latitude").alias("lat"), F.max("latitude").alias("lat_hi"),
        F.min("longitude").alias("lon"), F.max("longitude").alias("lon_hi"))
    ok = ((F.col("n") == F.col("n_lat")) & (F.col("n") == F.col("n_lon"))
          & (F.col("lat") == F.col("lat_hi")) & (F.col("lon") == F.col("lon_hi")))
    return g.where(ok).select("airport_id", "lat", "lon")


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def route_distance_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle length of each route and its average fare per kilometre."""
    fb = _flights(spark, source_dir).where(F.col("airport_src").isNotNull() & F.col("airport_dst").isNotNull())
    routes = fb.groupBy("airport_src", "airport_dst").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("price").alias("revenue"),
        F.avg(F.col("price").cast("double")).alias("__avg_price"))
    coords = airport_coordinates(read_parquet_table(spark, source_dir, "airports"))
    src = coords.select(F.col("airport_id").alias("__s"), F.col("lat").alias("__slat"), F.col("lon").alias("__slon"))
    dst = coords.select(F.col("airport_id").alias("__d"), F.col("lat").alias("__dlat"), F.col("lon").alias("__dlon"))
    joined = (routes.join(src, F.col("airport_src") == F.col("__s"), "left")
              .join(dst, F.col("airport_dst") == F.col("__d"), "left"))
    dist = haversine_km(F.col("__slat"), F.col("__slon"), F.col("__dlat"), F.col("__dlon"))
    with_dist = joined.select("airport_src", "airport_dst", dist.alias("distance_km"), "bookings", "revenue",
                              "__avg_price")
    return with_dist.select("airport_src", "airport_dst", "distance_km", "bookings", "revenue",
                            double_ratio(F.col("__avg_price"), F.col("distance_km")).alias("price_per_km"))


ROUTE_DISTANCE_YIELD_SQL = """
WITH coords AS (
  SELECT airport_id, min(latitude) AS lat, min(longitude) AS lon FROM airports GROUP BY airport_id
  HAVING count(*) = count(latitude) AND count(*) = count(longitude)
     AND min(latitude) = max(latitude) AND min(longitude) = max(longitude)),
routes AS (
  SELECT airport_src, airport_dst, count(*) AS bookings, sum(price) AS revenue, avg(CAST(price AS DOUBLE)) AS ap
  FROM (SELECT DISTINCT * FROM flight_bookings)
  WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL GROUP BY ALL),
d AS (
  SELECT r.*, 2 * 6371.0 * asin(sqrt(pow(sin((radians(t.lat) - radians(s.lat)) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(t.lat)) * pow(sin((radians(t.lon) - radians(s.lon)) / 2), 2)))
         AS distance_km
  FROM routes r LEFT JOIN coords s ON r.airport_src = s.airport_id LEFT JOIN coords t ON r.airport_dst = t.airport_id)
SELECT airport_src, airport_dst, distance_km, bookings, revenue,
       CASE WHEN distance_km <> 0 THEN ap / distance_km END AS price_per_km
FROM d
"""


def weekend_departure_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each airline's departures on a Saturday or Sunday, per year."""
    fb = _flights(spark, source_dir).where(F.col("departure_date").isNotNull())
    weekend = F.dayofweek("departure_date").isin(1, 7)
    agg = fb.groupBy("airline_id", year_of("departure_date").alias("year")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(weekend).alias("weekend_departures"))
    return agg.select("*", double_ratio(F.col("weekend_departures"), F.col("departures")).alias("weekend_share"))


WEEKEND_DEPARTURE_SHARE_SQL = """
SELECT airline_id, CAST(year(departure_date) AS INTEGER) AS year, count(*) AS departures,
       count(*) FILTER (WHERE isodow(departure_date) IN (6, 7)) AS weekend_departures,
       CAST(count(*) FILTER (WHERE isodow(departure_date) IN (6, 7)) AS DOUBLE) / count(*) AS weekend_share
FROM (SELECT DISTINCT * FROM flight_bookings) WHERE departure_date IS NOT NULL
GROUP BY ALL
"""


def departure_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per origin airport and departure hour, with the hour's share of the airport."""
    fb = _flights(spark, source_dir).where(F.col("airport_src").isNotNull() & F.col("departure_time").isNotNull())
    hour = F.substring(time_of_day(F.col("departure_time"), "departure_time"), 1, 2).cast("int")
    per = fb.groupBy("airport_src", hour.alias("hour")).agg(F.count(F.lit(1)).alias("bookings"))
    return per.select("airport_src", "hour", "bookings",
                      double_ratio(F.col("bookings"), F.sum("bookings").over(Window.partitionBy("airport_src")))
                      .alias("share"))


DEPARTURE_HOUR_PROFILE_SQL = """
SELECT airport_src, hour, bookings,
       CAST(bookings AS DOUBLE) / sum(bookings) OVER (PARTITION BY airport_src) AS share
FROM (SELECT airport_src, CAST(hour(CAST(trim(departure_time) AS TIME)) AS INTEGER) AS hour, count(*) AS bookings
      FROM (SELECT DISTINCT * FROM flight_bookings)
      WHERE airport_src IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL)
"""


def airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and distinct connected airports for every code in the bookings."""
    pairs = _flights(spark, source_dir).groupBy("airport_src", "airport_dst").agg(F.count(F.lit(1)).alias("flights"))

    def end(airport: str, other: str, departures: Column, arrivals: Column) -> Column:
        nobody = F.lit(None).cast("string")
        return F.struct(F.col(airport).alias("airport"), departures.cast("bigint").alias("departures"),
                        arrivals.cast("bigint").alias("arrivals"),
                        (F.col(other) if airport == "airport_src" else nobody).alias("destination"),
                        (F.col(other) if airport == "airport_dst" else nobody).alias("origin"))

    # Each pair of airports is one row by now, so counting rows counts connected airports.
    ends = pairs.select(F.inline(F.array(end("airport_src", "airport_dst", F.col("flights"), F.lit(0)),
                                         end("airport_dst", "airport_src", F.lit(0), F.col("flights")))))
    return ends.where(F.col("airport").isNotNull()).groupBy("airport").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.count("destination").alias("destinations"), F.count("origin").alias("origins"))


AIRPORT_TRAFFIC_SQL = """
WITH fb AS (SELECT DISTINCT * FROM flight_bookings),
o AS (SELECT airport_src AS airport, count(*) AS departures, count(DISTINCT airport_dst) AS destinations
      FROM fb WHERE airport_src IS NOT NULL GROUP BY 1),
i AS (SELECT airport_dst AS airport, count(*) AS arrivals, count(DISTINCT airport_src) AS origins
      FROM fb WHERE airport_dst IS NOT NULL GROUP BY 1)
SELECT coalesce(o.airport, i.airport) AS airport, coalesce(departures, 0) AS departures,
       coalesce(arrivals, 0) AS arrivals, coalesce(destinations, 0) AS destinations, coalesce(origins, 0) AS origins
FROM o FULL OUTER JOIN i ON o.airport = i.airport
"""


def fleet_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, distinct flights and mean duration per airline and aircraft type."""
    fb = _flights(spark, source_dir)
    return fb.groupBy("airline_id", "aircraft_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("flight_number", "departure_date", "departure_time").alias("flights"),
        F.avg(F.col("flight_duration").cast("double")).alias("avg_duration"),
    )


FLEET_USAGE_SQL = """
SELECT airline_id, aircraft_id, count(*) AS bookings,
       count(DISTINCT (flight_number, departure_date, departure_time))
         FILTER (WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL AND departure_time IS NOT NULL)
         AS flights,
       avg(CAST(flight_duration AS DOUBLE)) AS avg_duration
FROM (SELECT DISTINCT * FROM flight_bookings) GROUP BY ALL
"""


def top_customers_per_airline(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` biggest-spending customers of each airline."""
    fb = _flights(spark, source_dir).where(
        F.col("airline_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("price").isNotNull())
    spend = fb.groupBy("airline_id", "customer_id").agg(
        F.sum("price").alias("spend"), F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy("airline_id").orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    return (spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("airline_id", F.col("rank").cast("int"), "customer_id", "spend", "bookings"))


TOP_CUSTOMERS_PER_AIRLINE_SQL = """
SELECT airline_id, CAST(rank AS INTEGER) AS rank, customer_id, spend, bookings FROM (
  SELECT *, row_number() OVER (PARTITION BY airline_id ORDER BY spend DESC, customer_id) AS rank
  FROM (SELECT airline_id, customer_id, sum(price) AS spend, count(*) AS bookings
        FROM (SELECT DISTINCT * FROM flight_bookings)
        WHERE airline_id IS NOT NULL AND customer_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""
