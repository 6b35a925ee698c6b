"""The five booking dimensions and the two calendars.

Each dimension has one row per natural key and a surrogate key hashed over a fixed list
of columns. The hashed columns include attributes that can change (a renamed airline, a
customer who moved), so a change gives the entity a new key; facts older than the
incremental lookback keep the old key until a full refresh repairs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staryard.functions.clock import RunClock
from staryard.functions.keys import NULL_MARKER
from staryard.operators.calendars import date_dimension, time_dimension
from staryard.operators.dimension import DimensionSpec, build_dimension, literal_column

# Tag written into every row of the hotel dimension.
HOTEL_RECORD_SOURCE = "source_system"

# Calendar span of the warehouse: whole years 2020 to 2030 (4,018 days).
CALENDAR_FIRST_DAY = dt.date(2020, 1, 1)
CALENDAR_LAST_DAY = dt.date(2030, 12, 31)

DIM_CUSTOMERS = DimensionSpec(
    name="dim_customers", natural_key="nk_customer_id", surrogate="sk_customer_id",
    columns={"nk_customer_id": "customer_id", "customer_first_name": "customer_first_name",
             "customer_family_name": "customer_family_name", "customer_gender": "customer_gender",
             "customer_country": "customer_country"},
    hashed=["nk_customer_id", "customer_first_name", "customer_family_name", "customer_country"],
)

DIM_AIRLINES = DimensionSpec(
    name="dim_airlines", natural_key="nk_airline_id", surrogate="sk_airline_id",
    columns={"nk_airline_id": "airline_id", "airline_name": "airline_name", "country": "country",
             "icao_code": "airline_icao"},
    hashed=["nk_airline_id", "icao_code", "airline_name"],
)

DIM_AIRCRAFTS = DimensionSpec(
    name="dim_aircrafts", natural_key="nk_aircraft_id", surrogate="sk_aircraft_id",
    columns={"nk_aircraft_id": "aircraft_id", "aircraft_name": "aircraft_name", "icao_code": "aircraft_icao"},
    hashed=["nk_aircraft_id", "aircraft_name"],
)

DIM_AIRPORTS = DimensionSpec(
    name="dim_airports", natural_key="nk_airport_id", surrogate="sk_airport_id",
    columns={"nk_airport_id": "airport_id", "airport_name": "airport_name", "city": "city",
             "latitude": "latitude", "longitude": "longitude"},
    hashed=["nk_airport_id", "airport_name", "city", "latitude", "longitude"],
)

DIM_HOTELS = DimensionSpec(
    name="dim_hotels", natural_key="nk_hotel_id", surrogate="sk_hotel_id",
    columns={"nk_hotel_id": "hotel_id", "hotel_name": "hotel_name", "hotel_address": "hotel_address",
             "city": "city", "country": "country", "hotel_score": "hotel_score"},
    hashed=["nk_hotel_id", "hotel_name", "city", "country"],
    extra={"record_source": lambda clock: literal_column(HOTEL_RECORD_SOURCE),
           "dwh_loaded_at": lambda clock: clock.load_instant()},
)

# Dimension name -> (spec, staging view it is built from).
DIMENSIONS = {
    "dim_customers": (DIM_CUSTOMERS, "stg_customers"),
    "dim_airlines": (DIM_AIRLINES, "stg_airlines"),
    "dim_aircrafts": (DIM_AIRCRAFTS, "stg_aircrafts"),
    "dim_airports": (DIM_AIRPORTS, "stg_airports"),
    "dim_hotels": (DIM_HOTELS, "stg_hotels"),
}


def build_booking_dimensions(staging: dict[str, DataFrame], clock: RunClock) -> dict[str, DataFrame]:
    """All five dimensions from the staging views, keyed by dimension name."""
    return {name: build_dimension(staging[view], spec, clock) for name, (spec, view) in DIMENSIONS.items()}


def build_calendars(spark: SparkSession, first_day: dt.date = CALENDAR_FIRST_DAY,
                    last_day: dt.date = CALENDAR_LAST_DAY) -> dict[str, DataFrame]:
    """The date and minute calendars."""
    return {"dim_date": date_dimension(spark, first_day, last_day), "dim_time": time_dimension(spark)}


def _kept_sql(table: str, key: str, others: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
            f"FROM {table}) WHERE rn = 1)")


def _key_sql(columns: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '{NULL_MARKER}')" for c in columns)
    return f"md5(concat_ws('-', {parts}))"


# Reference SQL of the dimensions built from text and integer columns, audit columns left
# out: the kept row of each id is the smallest by the other columns, NULLs last.
DIM_CUSTOMERS_SQL = f"""
SELECT {_key_sql(["customer_id", "customer_first_name", "customer_family_name", "customer_country"])}
         AS sk_customer_id,
       customer_id AS nk_customer_id, customer_first_name, customer_family_name, customer_gender, customer_country
FROM {_kept_sql("customers", "customer_id",
                ["customer_first_name", "customer_family_name", "customer_gender", "customer_country"])}
"""

DIM_AIRLINES_SQL = f"""
SELECT {_key_sql(["airline_id", "airline_icao", "airline_name"])} AS sk_airline_id,
       airline_id AS nk_airline_id, airline_name, country, airline_icao AS icao_code
FROM {_kept_sql("airlines", "airline_id", ["airline_name", "country", "airline_iata", "airline_icao", "alias"])}
"""

DIM_AIRCRAFTS_SQL = f"""
SELECT {_key_sql(["aircraft_id", "aircraft_name"])} AS sk_aircraft_id,
       aircraft_id AS nk_aircraft_id, aircraft_name, aircraft_icao AS icao_code
FROM {_kept_sql("aircrafts", "aircraft_id", ["aircraft_name", "aircraft_iata", "aircraft_icao"])}
"""

DIM_HOTELS_SQL = f"""
SELECT {_key_sql(["hotel_id", "hotel_name", "city", "country"])} AS sk_hotel_id,
       hotel_id AS nk_hotel_id, hotel_name, hotel_address, city, country, hotel_score,
       'source_system' AS record_source
FROM {_kept_sql("hotel", "hotel_id", ["hotel_name", "hotel_address", "city", "country", "hotel_score"])}
"""

# Reference SQL of the date calendar (2020 to 2030).
DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS date_actual,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, CAST(week(d) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_actual, monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_abbreviated, CAST(quarter(d) AS INTEGER) AS quarter_actual,
       CAST(year(d) AS INTEGER) AS year_actual, isodow(d) >= 6 AS weekend_indr
FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
"""

# Reference SQL of the minute calendar (Day from 06:00 to 17:59).
DIM_TIME_SQL = """
SELECT CAST(h * 100 + m AS INTEGER) AS time_id, printf('%02d:%02d:00', h, m) AS time_actual,
       CAST(h AS INTEGER) AS hour, CAST(m AS INTEGER) AS minute,
       CASE WHEN h >= 6 AND h < 18 THEN 'Day' ELSE 'Night' END AS day_night
FROM (SELECT i // 60 AS h, i % 60 AS m FROM range(1440) t(i))
"""


def _double_text_sql(c: str) -> str:
    return (f"CASE WHEN abs({c}) >= 1e-4 AND abs({c}) < 1e15 "
            f"THEN regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '') ELSE CAST({c} AS VARCHAR) END")


# Reference SQL of the airport dimension; coordinates enter the key in their shortest
# round-trip text without a trailing ".0".
DIM_AIRPORTS_SQL = f"""
SELECT md5(concat_ws('-', coalesce(airport_id, '{NULL_MARKER}'),
                     coalesce(airport_name, '{NULL_MARKER}'),
                     coalesce(city, '{NULL_MARKER}'),
                     coalesce({_double_text_sql("latitude")}, '{NULL_MARKER}'),
                     coalesce({_double_text_sql("longitude")}, '{NULL_MARKER}'))) AS sk_airport_id,
       airport_id AS nk_airport_id, airport_name, city, latitude, longitude
FROM {_kept_sql("airports", "airport_id", ["airport_name", "city", "latitude", "longitude"])}
"""
