"""Expected fares: held-out error, and independence from the prices to be quoted."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from staryard.plans.bookings.analytics import fares
from staryard.sources.raw import SCHEMAS


def test_expected_fares_are_close_to_later_prices(spark, sf_small, sf_odd, scratch_dir):
    for k, folder in enumerate((sf_small, sf_odd)):
        found = fares.expected_fares(spark, folder, f"{scratch_dir}/{k}").collect()
        rows = spark.read.parquet(f"{folder}/flight_bookings.parquet").distinct().where("departure_date >= '2025-01-01'")
        assert len(found) == rows.count() and min(r.expected_fare for r in found) > 0
        assert statistics.median(abs(r.expected_fare - float(r.price)) / float(r.price) for r in found if r.price and r.price > 0) <= 0.2


def test_quotes_use_the_finest_known_group(spark):
    # Made-up fares: each group has its own price.
    columns = SCHEMAS["flight_bookings"].names
    past = spark.range(40).select(F.when(F.col("id") < 20, "Business Class").otherwise("ECONOMY ").alias("travel_class"),
                                  F.when(F.col("id") % 2 == 0, 45).otherwise(100).alias("flight_duration"),
                                  F.lit("2024-03-05").cast("date").alias("departure_date"),
                                  (F.when(F.col("id") < 20, 900).otherwise(100) + F.col("id") % 2).alias("price"))
    model = fares.learn_fares(past)
    later = spark.createDataFrame([("business", 50, "2025-03-01", 7), ("Economy", 119, "2025-04-01", None), ("economy", None, "2025-04-01", -5),
                                   (None, 45, "2025-03-01", 1)], "travel_class string, flight_duration int, day string, price int")
    later = later.withColumn("departure_date", F.col("day").cast("date"))
    assert set(later.columns) - {"day"} < set(columns)
    assert [r.expected_fare for r in fares.quote_fares(later, model).orderBy("flight_duration", "travel_class").collect()][2:] == [900.0, 101.0]
    assert {r.expected_fare for r in fares.quote_fares(later, fares.learn_fares(past.limit(0))).collect()} == {1.0}
