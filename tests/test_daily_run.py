"""The daily run end to end, twice into the same warehouse."""

from __future__ import annotations

import os

import pytest
from staryard.plans.bookings.checks import REPORT_TABLE
from staryard.plans.bookings.daily_run import published_rows
from staryard.plans.bookings.warehouse import BookingWarehouse


def test_staging_views_follow_later_loads(spark, sf_small, scratch_dir):
    from staryard.plans.bookings.loading import run_extract, run_load

    wh = BookingWarehouse(spark, os.path.join(scratch_dir, "views"))
    run_extract(spark, sf_small, wh)
    run_load(spark, wh, "replace")
    views = wh.publish_staging()
    once = views["stg_hotels"].count()
    run_load(spark, wh, "append")
    assert spark.table("stg_hotels").count() == 2 * once
    assert spark.table("stg_hotels").columns == ["hotel_id", "hotel_name", "hotel_address", "city", "country",
                                                 "hotel_score"]
