"""Profiling jobs over the raw booking tables.

They explain what the checks report: which ids repeat, which references point nowhere,
which surrogate keys collide, which ids carry conflicting versions and which seats are
sold twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.functions.keys import NULL_MARKER, surrogate_key
from staryard.functions.times import time_of_day
from staryard.operators.profiling import conflicting_versions, key_collisions, repeated_values, unresolved_reference
from staryard.plans.bookings.dimensions import DIMENSIONS
from staryard.plans.bookings.staging import staging_frames
from staryard.sources.raw import REFERENCE_IDS, read_source_tables

# Staging views of the reference tables and their id columns.
STAGING_IDS = {
    "stg_customers": "customer_id",
    "stg_airlines": "airline_id",
    "stg_aircrafts": "aircraft_id",
    "stg_airports": "airport_id",
    "stg_hotels": "hotel_id",
}

# Booking columns that name a row of a reference table:
# (booking table, column, reference table, reference column).
REFERENCES = [
    ("flight_bookings", "customer_id", "customers", "customer_id"),
    ("flight_bookings", "airline_id", "airlines", "airline_id"),
    ("flight_bookings", "aircraft_id", "aircrafts", "aircraft_id"),
    ("flight_bookings", "airport_src", "airports", "airport_id"),
    ("flight_bookings", "airport_dst", "airports", "airport_id"),
    ("hotel_bookings", "customer_id", "customers", "customer_id"),
    ("hotel_bookings", "hotel_id", "hotel", "hotel_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def staging_unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each id repeated in a reference staging view, with the number of rows carrying it."""
    staging = staging_frames(read_source_tables(spark, source_dir))
    return _union([
        repeated_values(staging[view], col).select(
            F.lit(view).alias("table_name"), F.col(col).cast("string").alias("id_value"),
            F.col("rows").cast("bigint").alias("rows"))
        for view, col in STAGING_IDS.items()
    ])


def unresolved_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking references that name no reference row: rows and distinct values, per column."""
    raw = read_source_tables(spark, source_dir)
    return _union([
        unresolved_reference(raw[table], col, raw[ref], ref_col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "unmatched_rows",
            "unmatched_values")
        for table, col, ref, ref_col in REFERENCES
    ])


def _model_key_inputs(raw: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str]]]:
    """Per model: the raw rows shaped as the model hashes them, and the hashed columns."""
    staging = staging_frames(raw)
    out = {}
    for name, (spec, view) in DIMENSIONS.items():
        shaped = staging[view].select(*[F.col(spec.columns[c]).alias(c) for c in spec.hashed])
        out[name] = (shaped, list(spec.hashed))
    flights = staging["stg_flight_bookings"].select(
        F.col("trip_id").alias("nk_trip_id"), "departure_date",
        time_of_day(F.col("departure_time"), "departure_time").alias("departure_time"), "flight_number")
    out["fct_flight_bookings"] = (flights, ["nk_trip_id", "departure_date", "departure_time", "flight_number"])
    stays = staging["stg_hotel_bookings"].select(
        F.col("trip_id").alias("nk_trip_id"), "check_in_date", "check_out_date")
    out["fct_hotel_bookings"] = (stays, ["nk_trip_id", "check_in_date", "check_out_date"])
    return out


def surrogate_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys that two different hashed tuples produce, per model."""
    raw = read_source_tables(spark, source_dir)
    parts = []
    for name, (shaped, cols) in _model_key_inputs(raw).items():
        parts.append(key_collisions(shaped, surrogate_key(shaped, cols), cols).select(
            F.lit(name).alias("table_name"), "sk", F.col("tuples").cast("bigint").alias("tuples")))
    return _union(parts)


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the reference tables whose rows disagree in other columns."""
    raw = read_source_tables(spark, source_dir)
    return _union([
        conflicting_versions(raw[table], col).select(
            F.lit(table).alias("table_name"), F.col(col).cast("string").alias("id_value"),
            F.col("versions").cast("bigint").alias("versions"))
        for table, col in REFERENCE_IDS.items()
    ])


def double_booked_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats claimed by two or more trips on the same flight departure."""
    fb = read_source_tables(spark, source_dir)["flight_bookings"]
    seat = ["flight_number", "departure_date", "departure_time", "seat_number"]
    held = fb.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in seat]))
    return (held.select(*seat, "trip_id").distinct().groupBy(*seat)
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips")).where(F.col("trips") >= 2))


STAGING_UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS table_name, CAST({col} AS VARCHAR) AS id_value, count(*) AS rows FROM {table} "
    f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for (view, col), table in zip(STAGING_IDS.items(), ["customers", "airlines", "aircrafts", "airports", "hotel"]))

UNRESOLVED_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS unmatched_rows, "
    f"count(DISTINCT c.{col}) AS unmatched_values FROM {table} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} p WHERE p.{ref_col} = c.{col})"
    for table, col, ref, ref_col in REFERENCES)

CONFLICTING_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST({col} AS VARCHAR) AS id_value, count(*) AS versions "
    f"FROM (SELECT DISTINCT * FROM {table}) GROUP BY {col} HAVING count(*) >= 2"
    for table, col in REFERENCE_IDS.items())

DOUBLE_BOOKED_SEATS_SQL = """
SELECT flight_number, departure_date, departure_time, seat_number, count(DISTINCT trip_id) AS trips
FROM flight_bookings
WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL AND departure_time IS NOT NULL
  AND seat_number IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT trip_id) >= 2
"""


def _collisions_sql() -> str:
    from staryard.plans.bookings.dimensions import _double_text_sql

    marker = f"'{NULL_MARKER}'"

    def key(cols):
        return "md5(concat_ws('-', " + ", ".join(f"coalesce({c}, {marker})" for c in cols) + "))"

    def text(c):
        return f"CAST({c} AS VARCHAR)"

    models = {
        "dim_customers": ("customers", [text("customer_id"), "customer_first_name", "customer_family_name",
                                        "customer_country"]),
        "dim_airlines": ("airlines", [text("airline_id"), "airline_icao", "airline_name"]),
        "dim_aircrafts": ("aircrafts", ["aircraft_id", "aircraft_name"]),
        "dim_airports": ("airports", ["airport_id", "airport_name", "city", _double_text_sql("latitude"),
                                      _double_text_sql("longitude")]),
        "dim_hotels": ("hotel", [text("hotel_id"), "hotel_name", "city", "country"]),
        "fct_flight_bookings": ("flight_bookings", [
            text("trip_id"), text("departure_date"),
            "strftime(DATE '1970-01-01' + CAST(trim(departure_time) AS TIME), '%H:%M:%S')", "flight_number"]),
        "fct_hotel_bookings": ("hotel_bookings", [text("trip_id"), text("check_in_date"), text("check_out_date")]),
    }
    parts = []
    for name, (table, cols) in models.items():
        tuples = ", ".join(f"{c} AS c{i}" for i, c in enumerate(cols))
        names = [f"c{i}" for i in range(len(cols))]
        parts.append(f"SELECT '{name}' AS table_name, {key(names)} AS sk, count(*) AS tuples "
                     f"FROM (SELECT DISTINCT {tuples} FROM {table}) GROUP BY 2 HAVING count(*) >= 2")
    return " UNION ALL ".join(parts)


# Reference SQL of the key collisions: distinct hashed tuples per model sharing a key.
SURROGATE_KEY_COLLISIONS_SQL = _collisions_sql()
