"""Calendars kept as files: loading them twice, and their coverage of bookings."""

from __future__ import annotations

import datetime as dt

from staryard.operators.calendars import date_dimension, time_dimension
from staryard.plans.bookings.seeds import calendar_coverage, load_calendar_seeds
from staryard.plans.bookings.warehouse import BookingWarehouse
from staryard.sources.csv import csv_sink


def test_reloaded_calendars_and_their_gaps(spark, scratch_dir):
    wh = BookingWarehouse(spark, f"{scratch_dir}/warehouse")
    csv_sink(time_dimension(spark), f"{scratch_dir}/dim_time")
    for last_day in (dt.date(2025, 1, 31), dt.date(2025, 1, 10)):
        csv_sink(date_dimension(spark, dt.date(2025, 1, 1), last_day), f"{scratch_dir}/dim_date")
        seeds = load_calendar_seeds(spark, scratch_dir, wh)
    assert seeds["dim_date"].count() == 10

    days = [dt.date(2025, 1, 10), dt.date(2025, 1, 11), None]
    flights = spark.createDataFrame([(days[0], "08:05:00"), (days[0], "08:05:30"), (days[1], None), (days[2], "x")],
                                    "departure_date date, departure_time string")
    stays = spark.createDataFrame([], "check_in_date date, check_out_date date")
    report = calendar_coverage(seeds, {"flight_bookings": flights, "hotel_bookings": stays})
    assert {r.column_name: (r.seed_table, r.seed_rows, r.matched_rows, r.unmatched_rows) for r in report.collect()} == {
        "departure_date": ("dim_date", 10, 2, 1), "departure_time": ("dim_time", 1440, 1, 2),
        "check_in_date": ("dim_date", 10, 0, 0), "check_out_date": ("dim_date", 10, 0, 0)}
