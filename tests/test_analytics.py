"""Analytical queries against their DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from staryard.plans.bookings.analytics import customers, fares, flights, network, stays
from tests.compare import assert_same

CASES = [
    (flights.route_monthly_revenue, flights.ROUTE_MONTHLY_REVENUE_SQL),
    (flights.top_routes_by_revenue, flights.TOP_ROUTES_BY_REVENUE_SQL),
    (flights.airline_monthly_share, flights.AIRLINE_MONTHLY_SHARE_SQL),
    (flights.class_yield_monthly, flights.CLASS_YIELD_MONTHLY_SQL),
    (flights.route_distance_yield, flights.ROUTE_DISTANCE_YIELD_SQL),
    (flights.weekend_departure_share, flights.WEEKEND_DEPARTURE_SHARE_SQL),
    (flights.departure_hour_profile, flights.DEPARTURE_HOUR_PROFILE_SQL),
    (flights.airport_traffic, flights.AIRPORT_TRAFFIC_SQL),
    (flights.fleet_usage, flights.FLEET_USAGE_SQL),
    (flights.top_customers_per_airline, flights.TOP_CUSTOMERS_PER_AIRLINE_SQL),
    (stays.hotel_monthly_room_nights, stays.HOTEL_MONTHLY_ROOM_NIGHTS_SQL),
    (stays.hotel_daily_occupancy, stays.HOTEL_DAILY_OCCUPANCY_SQL),
    (stays.stay_length_distribution, stays.STAY_LENGTH_DISTRIBUTION_SQL),
    (stays.breakfast_uptake_monthly, stays.BREAKFAST_UPTAKE_MONTHLY_SQL),
    (stays.hotel_city_rates, stays.HOTEL_CITY_RATES_SQL),
    (fares.fare_outliers, fares.FARE_OUTLIERS_SQL),
    (fares.booking_changes, fares.BOOKING_CHANGES_SQL),
    (customers.customer_value_rank, customers.CUSTOMER_VALUE_RANK_SQL),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (customers.package_trips_monthly, customers.PACKAGE_TRIPS_MONTHLY_SQL),
    (customers.monthly_kpis, customers.MONTHLY_KPIS_SQL),
    (customers.trip_summary, customers.TRIP_SUMMARY_SQL),
    (customers.revenue_by_customer_country, customers.REVENUE_BY_CUSTOMER_COUNTRY_SQL),
    (network.airport_reachability, network.AIRPORT_REACHABILITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, sf_odd, query, sql):
    for folder in (sf_small, sf_odd):
        assert_same(query(spark, folder), sql, folder, rel=1e-9)
