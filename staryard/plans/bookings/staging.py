"""Staging views: fixed column lists over the raw booking tables.

A staging view casts, trims and filters nothing; it only pins the column list and order
that later models depend on. Views are published by name with SQL text over the raw
table's location, so each query re-reads the current raw files and no rows are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staging view name -> (raw table, columns in order).
STAGING = {
    "stg_customers": ("customers", ["customer_id", "customer_first_name", "customer_family_name",
                                    "customer_gender", "customer_country"]),
    "stg_airlines": ("airlines", ["airline_id", "airline_name", "country", "airline_iata", "airline_icao",
                                  "alias"]),
    "stg_aircrafts": ("aircrafts", ["aircraft_id", "aircraft_name", "aircraft_iata", "aircraft_icao"]),
    "stg_airports": ("airports", ["airport_id", "airport_name", "city", "latitude", "longitude"]),
    "stg_hotels": ("hotel", ["hotel_id", "hotel_name", "hotel_address", "city", "country", "hotel_score"]),
    "stg_flight_bookings": ("flight_bookings", [
        "trip_id", "flight_number", "seat_number", "departure_time", "departure_date", "flight_duration",
        "travel_class", "price", "customer_id", "airline_id", "aircraft_id", "airport_src", "airport_dst"]),
    "stg_hotel_bookings": ("hotel_bookings", ["trip_id", "customer_id", "hotel_id", "check_in_date",
                                              "check_out_date", "price", "breakfast_included"]),
}


# Reference SQL of each staging view: its column list over the raw table.
STAGING_SQL = {view: f"SELECT {', '.join(cols)} FROM {table}" for view, (table, cols) in STAGING.items()}


def staging_frame(raw: DataFrame, view: str) -> DataFrame:
    """The staging projection of a raw DataFrame (for in-memory plans)."""
    return raw.select(*STAGING[view][1])


def staging_frames(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven staging projections from a dict of raw tables."""
    return {view: staging_frame(raw[table], view) for view, (table, _) in STAGING.items()}


def materialize_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish ``sql`` as a view called ``name`` in the session's current database and return it.

    The view keeps the SQL text, so every later query re-resolves it against the current
    data instead of a snapshot taken when the view was made. All sessions of the
    application see it; with a metastore, so do other applications.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {sql}")
    return spark.table(name)


def publish_staging_view(spark: SparkSession, view: str, locations: list[str], fmt: str = "parquet") -> DataFrame:
    """Publish one staging view over the raw table stored in ``locations`` (one or more folders)."""
    cols = ", ".join(f"`{c}`" for c in STAGING[view][1])
    selects = [f"SELECT {cols} FROM {fmt}.`{loc.replace('`', '``')}`" for loc in locations]
    return materialize_view(spark, view, " UNION ALL ".join(selects))
