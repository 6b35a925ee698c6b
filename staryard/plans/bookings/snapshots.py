"""Tables kept current from daily snapshots: the history of customers and the revenue of routes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.operators.history import VersionHistory, count_in_period
from staryard.operators.maintained import signed_changes, signed_totals, updated_totals
from staryard.plans.bookings.analytics.common import distinct_rows
from staryard.session import new_scratch_dir
from staryard.sources.raw import SCHEMAS

# The day of the second snapshot; the first one holds until then.
SECOND_DAY = dt.date(2025, 12, 31)
ROUTE = ("airport_src", "airport_dst")


def _snapshot(spark: SparkSession, source_dir: str, name: str, like: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[like]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def customer_history(spark: SparkSession, source_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every version of each customer over two days, with the flight bookings of its period.

    The history is stored in ``history_dir``, by default a new scratch folder. Bookings that repeat
    exactly count once; those without a date count nowhere.
    """
    history = VersionHistory(spark, history_dir or new_scratch_dir(spark, "customers"), SCHEMAS["customers"], "customer_id")
    history.start(_snapshot(spark, source_dir, "customers", "customers"), SECOND_DAY - dt.timedelta(days=1))
    history.extend(_snapshot(spark, source_dir, "customers_day2", "customers"), SECOND_DAY)
    bookings = distinct_rows(spark, source_dir, "flight_bookings")
    return count_in_period(history.versions(), bookings, "customer_id", "departure_date", "bookings")


# Reference SQL of the periods and their bookings. Which of several rows a version copies is open.
CUSTOMER_HISTORY_SQL = """
WITH shared AS (SELECT DISTINCT customer_id FROM (SELECT * FROM customers INTERSECT SELECT * FROM customers_day2)),
ids AS (SELECT DISTINCT customer_id, 1 AS day FROM customers UNION ALL SELECT DISTINCT customer_id, 2 FROM customers_day2),
versions AS (
  SELECT customer_id, CAST(NULL AS DATE) AS valid_from,
         CASE WHEN customer_id IN (SELECT customer_id FROM customers_day2)
               AND customer_id NOT IN (SELECT customer_id FROM shared) THEN DATE '2025-12-31' END AS valid_to
  FROM ids WHERE day = 1
  UNION ALL
  SELECT customer_id, DATE '2025-12-31', NULL FROM ids WHERE day = 2 AND customer_id NOT IN (SELECT customer_id FROM shared)),
b AS (SELECT DISTINCT * FROM flight_bookings)
SELECT v.customer_id, v.valid_from, v.valid_to, count(b.departure_date) AS bookings
FROM versions v LEFT JOIN b ON b.customer_id = v.customer_id AND b.departure_date >= coalesce(v.valid_from, DATE '0001-01-01')
  AND b.departure_date < coalesce(v.valid_to, DATE '9999-01-01')
GROUP BY ALL
"""


def store_route_totals(spark: SparkSession, folder: str, day: str, before: DataFrame, after: DataFrame,
                       previous_day: str | None = None) -> DataFrame:
    """Store the route totals of ``day`` under ``folder``, and return them.

    Without a ``previous_day`` they are counted from ``after``. Otherwise that day's stored totals are
    brought up to date with what differs between its snapshot ``before`` and ``after``. Since a
    day's totals always start from those of another day, storing them again changes nothing.
    """
    changes = signed_changes(before, after)
    if previous_day is None:
        totals = signed_totals(changes, ROUTE, "price").withColumn("touched", F.lit(True))
    else:
        totals = updated_totals(spark.read.parquet(f"{folder}/day={previous_day}"), changes, ROUTE, "price")
    totals.write.mode("overwrite").parquet(f"{folder}/day={day}")
    return spark.read.parquet(f"{folder}/day={day}")


def maintained_route_revenue(spark: SparkSession, source_dir: str, totals_dir: str | None = None) -> DataFrame:
    """Bookings and revenue per route on the second day, worked out from the first day's and the changes."""
    folder = totals_dir or new_scratch_dir(spark, "routes")
    first, second = (_snapshot(spark, source_dir, name, "flight_bookings") for name in ("flights_day1", "flights_day2"))
    store_route_totals(spark, folder, "1", first.limit(0), first)
    totals = store_route_totals(spark, folder, "2", first, second, previous_day="1")
    return totals.select(*ROUTE, F.col("rows").alias("bookings"),
                         F.when(F.col("valued") > 0, F.col("total")).cast("decimal(22,2)").alias("revenue"), "touched")


MAINTAINED_ROUTE_REVENUE_SQL = """
WITH d1 AS (SELECT DISTINCT * FROM flights_day1), d2 AS (SELECT DISTINCT * FROM flights_day2),
differing AS ((SELECT * FROM d1 EXCEPT SELECT * FROM d2) UNION ALL (SELECT * FROM d2 EXCEPT SELECT * FROM d1))
SELECT airport_src, airport_dst, count(*) AS bookings, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
       (airport_src, airport_dst) IN (SELECT (airport_src, airport_dst) FROM differing
                                      WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL) AS touched
FROM d2 WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL
GROUP BY airport_src, airport_dst
"""
