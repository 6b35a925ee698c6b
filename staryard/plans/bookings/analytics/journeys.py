"""Flights in time: customers booked on several at once, and the earliest arrival at each airport."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.session import new_scratch_dir
from staryard.sources.raw import read_parquet_table

# Departures and arrivals are counted in bins of this many seconds, so that no customer is sorted in one task.
BIN_SECONDS = 86_400
JOURNEY_START = dt.datetime(2025, 1, 1)


def _departure() -> Column:
    return F.to_timestamp_ntz(F.concat_ws(" ", F.col("departure_date").cast("string"), "departure_time"), F.lit("yyyy-MM-dd HH:mm:ss"))


def timed_flights(flights: DataFrame) -> DataFrame:
    """Flights with ``departs_at`` and ``arrives_at``; rows without a date, a time or a positive duration are left out."""
    known = flights.where("departure_date is not null and departure_time is not null and flight_duration > 0")
    return known.withColumn("departs_at", _departure()).withColumn(
        "arrives_at", F.col("departs_at") + F.make_dt_interval(mins=F.col("flight_duration")))


def _seconds(time: str) -> Column:
    """Seconds since 1970 on the clock the time was read from, whatever the session's time zone."""
    return F.datediff(time, F.lit(dt.date(1970, 1, 1))).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def count_overlaps(spans: DataFrame, owner: str, start: str, end: str) -> DataFrame:
    """Add ``overlaps``: how many other spans of the same owner each one overlaps; touching isn't overlapping.

    Every span is longer than nothing and all rows differ. A span overlaps those that start
    before its end, less those that have ended by its start. Both numbers are running
    counts, so no pair of spans is ever formed. They run within bins of time, onto which the
    counts of the owner's earlier bins are added.
    """
    ends = spans.select("*", F.lit(1).alias("starting"), _seconds(start).alias("at")).unionByName(
        spans.select("*", F.lit(0).alias("starting"), _seconds(end).alias("at"))).withColumn("bin", F.floor(F.col("at") / BIN_SECONDS))
    earlier = Window.partitionBy(owner).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = ends.groupBy(owner, "bin").agg(F.sum("starting").alias("starts"), F.sum(1 - F.col("starting")).alias("stops")).select(
        owner, "bin", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("started_before"),
        F.coalesce(F.sum("stops").over(earlier), F.lit(0)).alias("stopped_before"))
    inside = Window.partitionBy(owner, "bin").orderBy("at")
    started = F.coalesce(F.sum("starting").over(inside.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stopped = F.sum(1 - F.col("starting")).over(inside.rangeBetween(Window.unboundedPreceding, 0))
    counted = ends.withColumn("started", started).withColumn("stopped", stopped).join(bins, [owner, "bin"])
    count = F.when(F.col("starting") == 1, -F.col("stopped") - F.col("stopped_before")).otherwise(F.col("started") + F.col("started_before"))
    return counted.groupBy(*spans.columns).agg((F.sum(count) - 1).alias("overlaps"))


def overlapping_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights of a customer that overlap other flights of the same customer, and how many.

    Seats on one flight and repeated rows are one flight.
    """
    flights = timed_flights(read_parquet_table(spark, source_dir, "flight_bookings")).select(
        "customer_id", "flight_number", "departs_at", "arrives_at").dropna().distinct()
    return count_overlaps(flights, "customer_id", "departs_at", "arrives_at").where("overlaps > 0")


_TIMED_SQL = """
SELECT *, departure_date + CAST(departure_time AS TIME) AS departs_at,
       departure_date + CAST(departure_time AS TIME) + to_minutes(flight_duration) AS arrives_at
FROM flight_bookings WHERE departure_date IS NOT NULL AND departure_time IS NOT NULL AND flight_duration > 0
"""

OVERLAPPING_FLIGHTS_SQL = f"""
WITH f AS (SELECT DISTINCT customer_id, flight_number, departs_at, arrives_at FROM ({_TIMED_SQL})
           WHERE customer_id IS NOT NULL AND flight_number IS NOT NULL)
SELECT a.customer_id, a.flight_number, a.departs_at, a.arrives_at, count(*) AS overlaps
FROM f a JOIN f b ON a.customer_id = b.customer_id AND a.departs_at < b.arrives_at AND b.departs_at < a.arrives_at
WHERE (a.flight_number, a.departs_at, a.arrives_at) <> (b.flight_number, b.departs_at, b.arrives_at)
GROUP BY ALL
"""


def earliest_arrivals(flights: DataFrame, start: str, at: dt.datetime) -> DataFrame:
    """The earliest arrival at every airport that flights lead to from ``start``, leaving at ``at`` or later.

    ``flights`` has ``src``, ``dst``, ``departs_at`` and ``arrives_at``. A flight can follow another that landed at its
    airport before it leaves, not at the same moment. Each round flies on from the airports
    whose arrival got earlier in the last one. What is known has one row for each airport.
    """
    spark = flights.sparkSession
    folder = new_scratch_dir(spark, "arrivals")
    flights.where(F.col("departs_at") >= F.lit(at)).write.parquet(f"{folder}/flights")
    flights = spark.read.parquet(f"{folder}/flights")
    # The journey starts as if it had landed just before, so that a flight at its very start is caught.
    before = F.lit(at - dt.timedelta(microseconds=1)).cast("timestamp_ntz")
    known = spark.range(1).select(F.lit(start).alias("airport"), before.alias("arrival"), F.lit(True).alias("new"))
    rounds = 0
    while not known.where("new").isEmpty():
        onward = (known.where("new").join(flights, (F.col("airport") == F.col("src")) & (F.col("departs_at") > F.col("arrival")))
                  .groupBy(F.col("dst").alias("airport")).agg(F.min("arrives_at").alias("found")))
        better = F.coalesce(F.col("found") < F.col("arrival"), F.col("arrival").isNull())
        rounds += 1
        known.drop("new").join(onward, "airport", "full").select(
            "airport", F.when(better, F.col("found")).otherwise(F.col("arrival")).alias("arrival"),
            F.coalesce(better, F.lit(False)).alias("new")).write.parquet(f"{folder}/round={rounds}")
        known = spark.read.parquet(f"{folder}/round={rounds}")
    return known.where(F.col("airport") != start).select("airport", F.col("arrival").alias("earliest_arrival"))


def earliest_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each airport can first be reached from the one with the most departing trips, from 2025 on."""
    flights = timed_flights(read_parquet_table(spark, source_dir, "flight_bookings")).dropna(subset=["airport_src", "airport_dst"])
    trips = flights.groupBy("airport_src").agg(F.count_distinct("trip_id").alias("trips"))
    busiest = trips.orderBy(F.desc("trips"), "airport_src").first()
    start = busiest["airport_src"] if busiest else ""
    edges = flights.select(F.col("airport_src").alias("src"), F.col("airport_dst").alias("dst"), "departs_at", "arrives_at").distinct()
    return earliest_arrivals(edges, start, JOURNEY_START)
