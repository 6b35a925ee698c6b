"""Dimensions, the date calendar and the hotel fact against their DuckDB reference SQL.

Audit timestamps depend on the run's clock, so they are left out of the comparison.
"""

from __future__ import annotations

import pytest

from staryard.functions.clock import RunClock
from staryard.plans.bookings import dimensions, facts
from staryard.plans.bookings.warehouse import SourceModels
from tests.compare import assert_same

AUDIT = {"created_at", "updated_at", "dwh_loaded_at"}

CASES = [
    ("dim_customers", dimensions.DIM_CUSTOMERS_SQL),
    ("dim_airlines", dimensions.DIM_AIRLINES_SQL),
    ("dim_aircrafts", dimensions.DIM_AIRCRAFTS_SQL),
    ("dim_hotels", dimensions.DIM_HOTELS_SQL),
    ("dim_date", dimensions.DIM_DATE_SQL),
    ("dim_time", dimensions.DIM_TIME_SQL),
    ("dim_airports", dimensions.DIM_AIRPORTS_SQL),
    ("fct_hotel_bookings", facts.FCT_HOTEL_BOOKINGS_SQL),
    ("fct_flight_bookings", facts.FCT_FLIGHT_BOOKINGS_SQL),
]


def model(models: SourceModels, name: str):
    if name in models.dims:
        return models.dims[name]
    if name in models.calendars:
        return models.calendars[name]
    return models.fact(name)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, sf_small, sf_odd, name, sql):
    for folder in (sf_small, sf_odd):
        df = model(SourceModels.from_parquet(spark, folder, RunClock()), name)
        assert_same(df.select(*[c for c in df.columns if c not in AUDIT]), sql, folder)


def test_audit_columns_hold_one_instant(spark, sf_small):
    clock = RunClock()
    dim = SourceModels.from_parquet(spark, sf_small, clock).dims["dim_hotels"]
    stamps = dim.select("created_at", "updated_at", "dwh_loaded_at").distinct().collect()
    assert len(stamps) == 1
    assert stamps[0]["created_at"] == clock.local_wall_time().replace(microsecond=clock.local_wall_time().microsecond)
    assert stamps[0]["created_at"] == stamps[0]["updated_at"]
