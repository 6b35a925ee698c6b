"""The flight and hotel booking facts.

A fact row is one booking at its grain: a trip's departure (trip, date, time) for flights
and a trip's check-in (trip, date) for stays. Seats or rooms of one party at the same
grain collapse into one row. Rows are cast first, looked up against the dimensions and
calendars, and then deduplicated; the surviving row of a group is the smallest by the
fact's own visible columns (ascending, NULLs last). Choosing by visible columns means an
incremental merge picks exactly the row a full rebuild picks. A stream keeps the row that
arrives first.

The surrogate key of a fact hashes its grain plus one more column (the flight number,
the check-out date), so a later change of that column gives a new key and the old row
stays until a full refresh.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.functions.clock import RunClock
from staryard.functions.keys import NULL_MARKER, surrogate_key
from staryard.functions.times import as_date, days_between, time_of_day
from staryard.operators.dedup import dedup_by_key
from staryard.operators.lookups import calendar_lookup, dim_lookup, role_playing_lookup, shuffled_if_large, time_lookup
from staryard.session import tasks_for
from staryard.sources.store import PART_COLUMN, month_part

# Hash of a row's grain: spreads the rows of a month over several tasks.
_SLOT = "__staryard_slot"

# Marks the grains that a stored fact has already.
_KNOWN = "__staryard_known"


@dataclass(frozen=True)
class FactSpec:
    """What the incremental and streaming machinery needs to know about a fact."""

    name: str
    business_date: str
    grain: tuple[str, ...]
    surrogate: str
    columns: tuple[str, ...]
    order: tuple[str, ...]

    def order_by(self) -> list[Column]:
        return [F.col(c).asc_nulls_last() for c in self.order]


FLIGHT_FACT = FactSpec(
    name="fct_flight_bookings",
    business_date="departure_date",
    grain=("nk_trip_id", "departure_date", "departure_time"),
    surrogate="sk_flight_booking_id",
    columns=("sk_flight_booking_id", "sk_customer_id", "sk_airline_id", "sk_aircraft_id", "sk_airport_src_id",
             "sk_airport_dst_id", "date_id", "time_id", "nk_trip_id", "flight_number", "seat_number",
             "departure_time", "departure_date", "flight_duration", "travel_class", "price", "created_at",
             "updated_at", "week_of_year", "quarter_actual", "year_actual", "weekend_indr",
             "month_name_abbreviated"),
    order=("flight_number", "seat_number", "flight_duration", "travel_class", "price", "sk_customer_id",
           "sk_airline_id", "sk_aircraft_id", "sk_airport_src_id", "sk_airport_dst_id"),
)

HOTEL_FACT = FactSpec(
    name="fct_hotel_bookings",
    business_date="check_in_date",
    grain=("nk_trip_id", "check_in_date"),
    surrogate="sk_hotel_booking_id",
    columns=("sk_hotel_booking_id", "sk_customer_id", "sk_hotel_id", "check_in_date_id", "check_out_date_id",
             "nk_trip_id", "check_in_date", "check_out_date", "price", "breakfast_included", "duration_nights",
             "created_at", "updated_at", "check_in_week", "check_in_year", "check_in_quarter", "check_in_month",
             "check_in_weekend"),
    order=("check_out_date", "price", "breakfast_included", "sk_customer_id", "sk_hotel_id"),
)

FACTS = {FLIGHT_FACT.name: FLIGHT_FACT, HOTEL_FACT.name: HOTEL_FACT}


def _date(df: DataFrame, name: str) -> Column:
    """A date column, reading ISO text when the source stores dates as text."""
    if isinstance(df.schema[name].dataType, T.DateType):
        return F.col(name)
    return as_date(F.col(name), name)


def lookback_filter(df: DataFrame, date_col: str, since: dt.date | None) -> DataFrame:
    """Rows on or after ``since`` (NULL dates dropped); every row when ``since`` is None."""
    if since is None:
        return df
    return df.where(F.col(date_col) >= F.lit(since))


def deal_by_month(rows: DataFrame, spec: FactSpec, source: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Deal rows over tasks so that each holds few months and every grain is whole in one task.

    Both choosing a row of each grain and writing by month then need no further shuffle.
    ``source`` is what ``rows`` were read from. ``known`` holds grains that are to be left out.
    """
    rows = rows.withColumn(_KNOWN, F.lit(False))
    if known is not None:
        rows = rows.unionByName(known.select(*spec.grain, F.lit(True).alias(_KNOWN)), allowMissingColumns=True)
    keyed = rows.select("*", month_part(F.col(spec.business_date)).alias(PART_COLUMN), F.xxhash64(*spec.grain).alias(_SLOT))
    return keyed.repartitionByRange(tasks_for(source), PART_COLUMN, _SLOT)


def one_per_grain(dealt: DataFrame, spec: FactSpec) -> DataFrame:
    """The first row of each grain by the fact's own columns, from rows dealt by month; none of a known grain."""
    first = dedup_by_key(dealt, [PART_COLUMN, _SLOT, *spec.grain], [F.col(_KNOWN).desc(), *spec.order_by()])
    return first.where(~F.col(_KNOWN))


def flight_fact_rows(stg_flight_bookings: DataFrame, dims: dict[str, DataFrame], calendars: dict[str, DataFrame],
                     clock: RunClock, since: dt.date | None = None,
                     columns: tuple[str, ...] = FLIGHT_FACT.columns, known: DataFrame | None = None) -> DataFrame:
    """Flight fact rows from staged bookings; ``since`` restricts to a lookback window.

    Only the customer is looked up before the shuffle, which then moves short rows. The small
    dimensions and the calendars follow in its tasks. Grains in ``known`` give no row.
    """
    s = stg_flight_bookings
    typed = s.select(
        F.col("trip_id").alias("nk_trip_id"), "flight_number", "seat_number",
        time_of_day(F.col("departure_time"), "departure_time").alias("departure_time"),
        _date(s, "departure_date").alias("departure_date"),
        "flight_duration", "travel_class", "price", "customer_id", "airline_id", "aircraft_id",
        "airport_src", "airport_dst",
    )
    typed = lookback_filter(typed, "departure_date", since)
    looked = dim_lookup(typed, shuffled_if_large(dims["dim_customers"]), "customer_id", "nk_customer_id",
                        {"sk_customer_id": "sk_customer_id"}).drop("customer_id")
    looked = deal_by_month(looked, FLIGHT_FACT, typed, known)
    looked = dim_lookup(looked, dims["dim_airlines"], "airline_id", "nk_airline_id", {"sk_airline_id": "sk_airline_id"})
    looked = dim_lookup(looked, dims["dim_aircrafts"], "aircraft_id", "nk_aircraft_id",
                        {"sk_aircraft_id": "sk_aircraft_id"})
    looked = role_playing_lookup(looked, dims["dim_airports"], "nk_airport_id", {
        "airport_src": ("sk_airport_id", "sk_airport_src_id"),
        "airport_dst": ("sk_airport_id", "sk_airport_dst_id"),
    })
    kept = one_per_grain(looked, FLIGHT_FACT)
    kept = calendar_lookup(kept, calendars["dim_date"], "departure_date", {
        "date_id": "date_id", "week_of_year": "week_of_year", "quarter_actual": "quarter_actual",
        "year_actual": "year_actual", "weekend_indr": "weekend_indr",
        "month_name_abbreviated": "month_name_abbreviated"})
    kept = time_lookup(kept, calendars["dim_time"], "departure_time", {"time_id": "time_id"})
    now = clock.local_now()
    out = kept.select(
        "*",
        surrogate_key(kept, ["nk_trip_id", "departure_date", "departure_time", "flight_number"])
        .alias("sk_flight_booking_id"),
        now.alias("created_at"), now.alias("updated_at"),
    )
    return out.select(*columns)


def hotel_fact_rows(stg_hotel_bookings: DataFrame, dims: dict[str, DataFrame], calendars: dict[str, DataFrame],
                    clock: RunClock, since: dt.date | None = None,
                    columns: tuple[str, ...] = HOTEL_FACT.columns, known: DataFrame | None = None) -> DataFrame:
    """Hotel fact rows from staged stays; ``since`` restricts to a lookback window, grains in ``known`` give no row."""
    s = stg_hotel_bookings
    typed = s.select(
        F.col("trip_id").alias("nk_trip_id"), "customer_id", "hotel_id",
        _date(s, "check_in_date").alias("check_in_date"),
        _date(s, "check_out_date").alias("check_out_date"),
        "price", "breakfast_included",
    )
    typed = lookback_filter(typed, "check_in_date", since)
    looked = dim_lookup(typed, shuffled_if_large(dims["dim_customers"]), "customer_id", "nk_customer_id",
                        {"sk_customer_id": "sk_customer_id"})
    looked = dim_lookup(looked, shuffled_if_large(dims["dim_hotels"]), "hotel_id", "nk_hotel_id",
                        {"sk_hotel_id": "sk_hotel_id"})
    kept = one_per_grain(deal_by_month(looked.drop("customer_id", "hotel_id"), HOTEL_FACT, typed, known), HOTEL_FACT)
    kept = calendar_lookup(kept, calendars["dim_date"], "check_in_date", {
        "date_id": "check_in_date_id", "week_of_year": "check_in_week", "year_actual": "check_in_year",
        "quarter_actual": "check_in_quarter", "month_name": "check_in_month", "weekend_indr": "check_in_weekend"})
    kept = calendar_lookup(kept, calendars["dim_date"], "check_out_date", {"date_id": "check_out_date_id"})
    now = clock.local_now()
    out = kept.select(
        "*",
        surrogate_key(kept, ["nk_trip_id", "check_in_date", "check_out_date"]).alias("sk_hotel_booking_id"),
        days_between(F.col("check_in_date"), F.col("check_out_date")).alias("duration_nights"),
        now.alias("created_at"), now.alias("updated_at"),
    )
    return out.select(*columns)


FACT_BUILDERS = {FLIGHT_FACT.name: (flight_fact_rows, "stg_flight_bookings"),
                 HOTEL_FACT.name: (hotel_fact_rows, "stg_hotel_bookings")}


# Reference SQL of the hotel fact, audit columns left out. Dimensions and calendar are
# those of the reference SQL in ``dimensions``; the kept row of a (trip, check-in) group
# is the smallest by the fact's ordering columns, NULLs last.
def _hotel_fact_sql() -> str:
    from staryard.plans.bookings.dimensions import DIM_CUSTOMERS_SQL, DIM_DATE_SQL, DIM_HOTELS_SQL

    marker = f"'{NULL_MARKER}'"
    order = ", ".join(f"{c} ASC NULLS LAST" for c in HOTEL_FACT.order)
    return f"""
WITH dc AS ({DIM_CUSTOMERS_SQL}), dh AS ({DIM_HOTELS_SQL}), cal AS ({DIM_DATE_SQL}),
looked AS (
  SELECT hb.trip_id AS nk_trip_id, hb.check_in_date, hb.check_out_date, hb.price, hb.breakfast_included,
         dc.sk_customer_id, dh.sk_hotel_id, ci.date_id AS check_in_date_id, co.date_id AS check_out_date_id,
         ci.week_of_year AS check_in_week, ci.year_actual AS check_in_year, ci.quarter_actual AS check_in_quarter,
         ci.month_name AS check_in_month, ci.weekend_indr AS check_in_weekend
  FROM hotel_bookings hb
  LEFT JOIN dc ON hb.customer_id = dc.nk_customer_id
  LEFT JOIN dh ON hb.hotel_id = dh.nk_hotel_id
  LEFT JOIN cal ci ON hb.check_in_date = ci.date_actual
  LEFT JOIN cal co ON hb.check_out_date = co.date_actual),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nk_trip_id, check_in_date ORDER BY {order}) AS rn
                 FROM looked) WHERE rn = 1)
SELECT md5(concat_ws('-', coalesce(CAST(nk_trip_id AS VARCHAR), {marker}),
                     coalesce(CAST(check_in_date AS VARCHAR), {marker}),
                     coalesce(CAST(check_out_date AS VARCHAR), {marker}))) AS sk_hotel_booking_id,
       sk_customer_id, sk_hotel_id, check_in_date_id, check_out_date_id, nk_trip_id, check_in_date, check_out_date,
       price, breakfast_included, CAST(check_out_date - check_in_date AS INTEGER) AS duration_nights,
       check_in_week, check_in_year, check_in_quarter, check_in_month, check_in_weekend
FROM kept
"""


FCT_HOTEL_BOOKINGS_SQL = _hotel_fact_sql()


# Reference SQL of the flight fact, audit columns left out; built like the hotel fact.
def _flight_fact_sql() -> str:
    from staryard.plans.bookings.dimensions import (DIM_AIRCRAFTS_SQL, DIM_AIRLINES_SQL, DIM_AIRPORTS_SQL,
                                                    DIM_CUSTOMERS_SQL, DIM_DATE_SQL, DIM_TIME_SQL)

    marker = f"'{NULL_MARKER}'"
    order = ", ".join(f"{c} ASC NULLS LAST" for c in FLIGHT_FACT.order)
    return f"""
WITH dc AS ({DIM_CUSTOMERS_SQL}), dl AS ({DIM_AIRLINES_SQL}), dk AS ({DIM_AIRCRAFTS_SQL}),
dp AS ({DIM_AIRPORTS_SQL}), cal AS ({DIM_DATE_SQL}), tm AS ({DIM_TIME_SQL}),
typed AS (
  SELECT trip_id AS nk_trip_id, flight_number, seat_number,
         strftime(DATE '1970-01-01' + CAST(trim(departure_time) AS TIME), '%H:%M:%S') AS departure_time, departure_date,
         flight_duration, travel_class, price, customer_id, airline_id, aircraft_id, airport_src, airport_dst
  FROM flight_bookings),
looked AS (
  SELECT t.*, dc.sk_customer_id, dl.sk_airline_id, dk.sk_aircraft_id, s.sk_airport_id AS sk_airport_src_id,
         d.sk_airport_id AS sk_airport_dst_id, cal.date_id, tm.time_id, cal.week_of_year, cal.quarter_actual,
         cal.year_actual, cal.weekend_indr, cal.month_name_abbreviated
  FROM typed t
  LEFT JOIN dc ON t.customer_id = dc.nk_customer_id
  LEFT JOIN dl ON t.airline_id = dl.nk_airline_id
  LEFT JOIN dk ON t.aircraft_id = dk.nk_aircraft_id
  LEFT JOIN dp s ON t.airport_src = s.nk_airport_id
  LEFT JOIN dp d ON t.airport_dst = d.nk_airport_id
  LEFT JOIN cal ON t.departure_date = cal.date_actual
  LEFT JOIN tm ON t.departure_time = tm.time_actual),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nk_trip_id, departure_date, departure_time
                                              ORDER BY {order}) AS rn FROM looked) WHERE rn = 1)
SELECT md5(concat_ws('-', coalesce(CAST(nk_trip_id AS VARCHAR), {marker}),
                     coalesce(CAST(departure_date AS VARCHAR), {marker}), coalesce(departure_time, {marker}),
                     coalesce(flight_number, {marker}))) AS sk_flight_booking_id,
       sk_customer_id, sk_airline_id, sk_aircraft_id, sk_airport_src_id, sk_airport_dst_id, date_id, time_id,
       nk_trip_id, flight_number, seat_number, departure_time, departure_date, flight_duration, travel_class, price,
       week_of_year, quarter_actual, year_actual, weekend_indr, month_name_abbreviated
FROM kept
"""


FCT_FLIGHT_BOOKINGS_SQL = _flight_fact_sql()
