"""A two-run scenario with duplicates, orphans, odd times and late rows, built by the test.

All names, trips and prices below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from staryard.functions.clock import RunClock
from staryard.operators.quality import run_checks
from staryard.plans.bookings.checks import ALL_CHECKS
from staryard.plans.bookings.warehouse import BookingWarehouse, SourceModels
from staryard.sources.raw import SCHEMAS

D = dt.date


def flight(trip, fl, seat, day, time, price, customer, aircraft):
    return (trip, fl, seat, time, day, 90, "Economy", Decimal(price), customer, 10, aircraft, "AAA", "BBB")


RUN1 = {
    "customers": [(1, "Ana", "Silva", "F", "BR"), (1, "Ana", "Silva", "F", "BR"), (2, "Bo", None, "M", "NA"),
                  (3, "Cy", "Ito", "M", "JP"), (3, "Cy", "Ito", "M", "SG")],
    "airlines": [(10, "Alpha Air", "ID", "AA", "AAA", None), (11, "Beta Air", "SG", "BB", None, None)],
    "aircrafts": [("320", "Jet 320", "320", "J320")],
    "airports": [("AAA", "North Field", "Northton", 1.0, 103.5), ("BBB", "South Field", "Southton", -6.125, 106.0)],
    "hotel": [(100, "Harbor Inn", "1 Quay St", "Southton", "ID", 8.5)],
    "flight_bookings": [
        flight(1, "FL1", "1A", D(2024, 1, 10), "08:05:00", 100, 1, "320"),
        flight(1, "FL1", "1B", D(2024, 1, 10), "08:05:00", 120, 1, "320"),
        flight(2, "FL2", "2A", D(2024, 1, 5), "23:59:30", 200, 3, "999"),
        flight(3, "FL3", "3A", D(2019, 12, 31), "00:00:00", 300, 9, "320"),
    ],
    "hotel_bookings": [
        (1, 1, 100, D(2024, 2, 28), D(2024, 3, 1), Decimal(150), True),
        (2, 3, 100, D(2021, 1, 1), D(2021, 1, 1), Decimal(150), True),
        (3, 1, 100, D(2024, 2, 24), None, Decimal(150), True),
    ],
}

RUN2 = dict(RUN1)
RUN2["customers"] = [(1, "Ana", "Silva", "F", "BR"), (2, "Bo", None, "M", "NA"), (3, "Cy", "Ito", "M", "SG")]
RUN2["flight_bookings"] = [
    flight(1, "FL1", "1A", D(2024, 1, 10), "08:05:00", 110, 1, "320"),
    flight(2, "FL2", "2A", D(2024, 1, 5), "23:59:30", 210, 3, "999"),
    flight(4, "FL4", "4A", D(2024, 1, 7), "12:00:00", 400, 1, "320"),
    flight(5, "FL5", "5A", D(2024, 1, 6), "12:00:00", 500, 1, "320"),
    flight(6, "FL6", "6A", None, "12:00:00", 600, 1, "320"),
]
RUN2["hotel_bookings"] = [
    (1, 1, 100, D(2024, 2, 28), D(2024, 3, 2), Decimal(150), True),
    (2, 3, 100, D(2021, 1, 1), D(2021, 1, 1), Decimal(150), True),
    (3, 1, 100, D(2024, 2, 24), None, Decimal(150), True),
]


def write_source(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def run(spark, wh, source_dir):
    models = SourceModels.from_parquet(spark, source_dir, RunClock())
    dims, cals = models.dims, models.calendars
    for name, view in (("fct_flight_bookings", "stg_flight_bookings"), ("fct_hotel_bookings", "stg_hotel_bookings")):
        wh.refresh_fact(name, models.staging[view], models.clock, dims=dims, calendars=cals)
    tables = dict(models.staging)
    tables.update(dims)
    tables.update(cals)
    tables.update({n: wh.read_mart(n) for n in ("fct_flight_bookings", "fct_hotel_bookings")})
    return models, tables


def failures(tables):
    report = run_checks(tables, ALL_CHECKS).collect()
    assert len(report) == 71
    return {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in report if not r["passed"]}


def test_two_runs(spark, scratch_dir):
    src1, src2 = os.path.join(scratch_dir, "src1"), os.path.join(scratch_dir, "src2")
    write_source(spark, src1, RUN1)
    write_source(spark, src2, RUN2)
    wh = BookingWarehouse(spark, os.path.join(scratch_dir, "wh"))

    models, tables = run(spark, wh, src1)
    customers = {r["nk_customer_id"]: r for r in models.dims["dim_customers"].collect()}
    assert len(customers) == 3
    assert customers[3]["customer_country"] == "JP"
    assert customers[2]["customer_country"] == "NA"

    flights = {r["nk_trip_id"]: r for r in tables["fct_flight_bookings"].collect()}
    assert sorted(flights) == [1, 2, 3]
    assert (flights[1]["price"], flights[1]["seat_number"]) == (100, "1A")
    assert (flights[1]["date_id"], flights[1]["time_id"]) == (20240110, 805)
    assert flights[1]["sk_flight_booking_id"] == "f428605f571be235b4f17555b66ece1c"
    assert flights[2]["time_id"] is None and flights[2]["sk_aircraft_id"] is None
    assert flights[3]["date_id"] is None and flights[3]["sk_customer_id"] is None and flights[3]["time_id"] == 0

    stays = {r["nk_trip_id"]: r for r in tables["fct_hotel_bookings"].collect()}
    assert (stays[1]["duration_nights"], stays[1]["check_in_week"]) == (2, 9)
    assert stays[1]["sk_hotel_booking_id"] == "28ddfad0a02158f1f10b14b936109397"
    assert (stays[2]["duration_nights"], stays[2]["check_in_week"], stays[2]["check_in_year"]) == (0, 53, 2021)
    assert stays[3]["duration_nights"] is None and stays[3]["check_out_date_id"] is None
    assert stays[3]["check_in_weekend"] is True

    assert failures(tables) == {
        ("stg_customers", "customer_id", "unique"): 2,
        ("dim_customers", "customer_family_name", "not_null"): 1,
        ("fct_flight_bookings", "sk_customer_id", "not_null"): 1,
        ("fct_flight_bookings", "date_id", "not_null"): 1,
        ("fct_hotel_bookings", "duration_nights", "not_null"): 1,
    }
    created_run1 = flights[1]["created_at"]

    assert wh.mart("fct_flight_bookings").latest_date() == D(2024, 1, 10)
    models2, tables2 = run(spark, wh, src2)
    flights2 = {r["nk_trip_id"]: r for r in tables2["fct_flight_bookings"].collect()}
    assert sorted(flights2) == [1, 2, 3, 4]
    assert flights2[1]["price"] == 110 and flights2[1]["created_at"] >= created_run1
    assert flights2[2]["price"] == 200
    assert flights2[4]["price"] == 400

    stays2 = tables2["fct_hotel_bookings"].collect()
    assert len(stays2) == 4
    assert sorted(r["duration_nights"] for r in stays2 if r["nk_trip_id"] == 1) == [2, 3]

    fails2 = failures(tables2)
    assert fails2[("fct_flight_bookings", "sk_customer_id", "relationships")] == 1
    assert fails2[("fct_hotel_bookings", "sk_customer_id", "relationships")] == 1

    full = models2.fact("fct_flight_bookings").count(), models2.fact("fct_hotel_bookings").count()
    assert full == (5, 3)
    fresh = tables2["fct_flight_bookings"].where(F.col("nk_trip_id") == 3).count()
    assert fresh == 1
