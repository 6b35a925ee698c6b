"""The seven source tables of the booking system and their declared schemas.

Every column is nullable so that bad rows reach the data checks instead of failing the
read. The schemas are applied on every read (Parquet, CSV or JDBC): no type is guessed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SIMPLE_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
                 "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
                 "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType()}


def column_schema(columns: str) -> T.StructType:
    """A nullable schema from ``"name type, ..."`` with simple types and ``decimal(p,s)``.

    Unlike ``StructType.fromDDL`` this needs no running session, so schemas can be
    module constants.
    """
    fields = []
    for item in re.split(r",\s*(?![0-9])", columns.strip()):
        name, type_name = item.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "customers": column_schema(
        "customer_id bigint, customer_first_name string, customer_family_name string, "
        "customer_gender string, customer_country string"),
    "airlines": column_schema(
        "airline_id bigint, airline_name string, country string, airline_iata string, "
        "airline_icao string, alias string"),
    "aircrafts": column_schema(
        "aircraft_id string, aircraft_name string, aircraft_iata string, aircraft_icao string"),
    "airports": column_schema(
        "airport_id string, airport_name string, city string, latitude double, longitude double"),
    "hotel": column_schema(
        "hotel_id bigint, hotel_name string, hotel_address string, city string, country string, "
        "hotel_score double"),
    "flight_bookings": column_schema(
        "trip_id bigint, flight_number string, seat_number string, departure_time string, "
        "departure_date date, flight_duration int, travel_class string, price decimal(12,2), "
        "customer_id bigint, airline_id bigint, aircraft_id string, airport_src string, airport_dst string"),
    "hotel_bookings": column_schema(
        "trip_id bigint, customer_id bigint, hotel_id bigint, check_in_date date, check_out_date date, "
        "price decimal(12,2), breakfast_included boolean"),
}

# The tables in the order the daily load processes them.
TABLES = list(SCHEMAS)

# The five reference tables and their id columns.
REFERENCE_IDS = {
    "customers": "customer_id",
    "airlines": "airline_id",
    "aircrafts": "aircraft_id",
    "airports": "airport_id",
    "hotel": "hotel_id",
}


def read_parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All seven source tables from a folder of Parquet files, lazily."""
    return {name: read_parquet_table(spark, source_dir, name) for name in TABLES}
