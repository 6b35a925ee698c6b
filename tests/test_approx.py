"""Approximate queries against exact brute-force values on the same tables."""

from __future__ import annotations

import math

import pandas as pd

from staryard.plans.bookings.analytics import approx
from tests.compare import duckdb_result


def _estimates(df, keys):
    return {tuple(r[k] for k in keys): r["customers_estimate"] for r in df.collect()}


def test_route_distinct_customers_within_five_percent(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        got = _estimates(approx.route_distinct_customers_approx(spark, folder), ["airport_src", "airport_dst"])
        exact = duckdb_result("""SELECT airport_src, airport_dst, count(DISTINCT customer_id) AS n
                                 FROM flight_bookings WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL
                                   AND customer_id IS NOT NULL GROUP BY ALL""", folder)
        want = {(r.airport_src, r.airport_dst): r.n for r in exact.itertuples()}
        assert set(got) == set(want)
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_monthly_distinct_customers_within_five_percent(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        got = _estimates(approx.monthly_distinct_customers_approx(spark, folder), ["year", "month"])
        exact = duckdb_result("""SELECT CAST(year(departure_date) AS INTEGER) AS y,
                                        CAST(month(departure_date) AS INTEGER) AS m, count(DISTINCT customer_id) AS n
                                 FROM flight_bookings WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL
                                 GROUP BY ALL""", folder)
        want = {(r.y, r.m): r.n for r in exact.itertuples()}
        assert set(got) == set(want)
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_fare_quantiles_within_rank_bound(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        got = {r["travel_class"]: r for r in approx.fare_quantiles_approx(spark, folder).collect()}
        prices = duckdb_result("SELECT travel_class, CAST(price AS DOUBLE) AS p FROM "
                               "(SELECT DISTINCT * FROM flight_bookings) WHERE price IS NOT NULL", folder)
        groups = {k if not pd.isna(k) else None: sorted(g["p"]) for k, g in prices.groupby("travel_class", dropna=False)}
        assert set(got) == set(groups)
        for cls, values in groups.items():
            n = len(values)
            assert got[cls]["n"] == n
            for q, col in zip(approx.FARE_QUANTILES, ("p50", "p90", "p99")):
                value = float(got[cls][col])
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks, (cls, col, value)
                target = math.ceil(q * n)
                assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (cls, col)
