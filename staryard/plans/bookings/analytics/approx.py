"""Approximate distinct counts and fare quantiles.

Distinct counts use Datasketches HLL sketches, which are exact for small groups and have a
relative standard error of about 0.7% for large ones. Quantiles
use Spark's Greenwald-Khanna sketch (``percentile_approx``) with accuracy 10,000: the
rank of each returned value is within n / 10,000 of the exact rank, and every returned
value is one of the group's prices. Both are mergeable sketches built map-side, so no
group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.plans.bookings.analytics.common import distinct_rows, month_of, year_of
from staryard.sources.raw import read_parquet_table

# Base-2 logarithm of the number of buckets in a distinct-count sketch.
DISTINCT_LOG_BUCKETS = 14

# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000

FARE_QUANTILES = (0.5, 0.9, 0.99)


def route_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per directed route."""
    fb = read_parquet_table(spark, source_dir, "flight_bookings").where(
        F.col("airport_src").isNotNull() & F.col("airport_dst").isNotNull() & F.col("customer_id").isNotNull())
    return fb.groupBy("airport_src", "airport_dst").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_LOG_BUCKETS)).cast("double").alias("customers_estimate"))


def monthly_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct flying customers per departure month."""
    fb = read_parquet_table(spark, source_dir, "flight_bookings").where(
        F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
    return fb.groupBy(year_of("departure_date").alias("year"), month_of("departure_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_LOG_BUCKETS)).cast("double").alias("customers_estimate"))


def fare_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile fare per travel class (as stored)."""
    fb = distinct_rows(spark, source_dir, "flight_bookings").where(F.col("price").isNotNull())
    q = F.percentile_approx("price", list(FARE_QUANTILES), QUANTILE_ACCURACY)
    agg = fb.groupBy("travel_class").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("travel_class", "n", *[F.col("__q")[i].cast("decimal(12,2)").alias(name)
                                             for i, name in enumerate(("p50", "p90", "p99"))])
