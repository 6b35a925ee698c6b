"""Flights in time and totals by level, against reference SQL and plain searches."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pytest

from staryard.plans.bookings.analytics import journeys, levels, network
from tests.compare import assert_same

NOON = dt.datetime(2025, 1, 1, 12)


def minutes(count):
    return NOON + dt.timedelta(minutes=count)


def test_overlapping_flights_and_cube_match_reference_sql(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        assert_same(journeys.overlapping_flights(spark, folder), journeys.OVERLAPPING_FLIGHTS_SQL, folder)
        assert_same(levels.revenue_cube(spark, folder), levels.REVENUE_CUBE_SQL, folder)


def test_overlaps_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(journeys, "BIN_SECONDS", 600)
    chooser = random.Random(2)
    spans = {(chooser.choice("ab"), minutes(start), minutes(start + chooser.randrange(1, 60))) for start in chooser.choices(range(300), k=120)}
    frame = spark.createDataFrame(sorted(spans), "owner string, start timestamp_ntz, stop timestamp_ntz")
    found = {tuple(r)[:3]: r.overlaps for r in journeys.count_overlaps(frame, "owner", "start", "stop").collect()}
    assert found == {s: sum(s[0] == o[0] and s[1] < o[2] and o[1] < s[2] for o in spans) - 1 for s in spans}


def plain_arrivals(flights, start, at):
    """All flights in order of departure: one can be caught if its airport was reached before it leaves."""
    arrival = {start: at - dt.timedelta(microseconds=1)}
    for src, dst, departs, arrives in sorted(flights, key=lambda f: f[2]):
        if src in arrival and arrival[src] < departs and arrives < arrival.get(dst, dt.datetime.max):
            arrival[dst] = arrives
    return {airport: time for airport, time in arrival.items() if airport != start}


def test_earliest_arrivals_match_a_plain_search(spark):
    chooser = random.Random(4)
    flights = [(*chooser.sample("abcdefghij", 2), minutes(t), minutes(t + chooser.randrange(1, 50))) for t in chooser.choices(range(-60, 200), k=90)]
    flights += [("a", "x", minutes(0), minutes(9)), ("x", "y", minutes(9), minutes(10)), ("x", "z", minutes(10), minutes(11)), ("q", "r", minutes(1), minutes(2))]
    frame = spark.createDataFrame(flights, "src string, dst string, departs_at timestamp_ntz, arrives_at timestamp_ntz")
    found = {r.airport: r.earliest_arrival for r in journeys.earliest_arrivals(frame, "a", NOON).collect()}
    assert found == plain_arrivals(flights, "a", NOON) and "x" in found and "z" in found and "y" not in found


def test_earliest_arrival_from_the_busiest_airport(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW flight_bookings AS SELECT * FROM '{folder}/flight_bookings.parquet'")
        timed = f"FROM ({journeys._TIMED_SQL}) WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL"
        start = con.execute(f"SELECT airport_src {timed} GROUP BY 1 ORDER BY count(DISTINCT trip_id) DESC, 1 LIMIT 1").fetchone()[0]
        flights = con.execute(f"SELECT DISTINCT airport_src, airport_dst, departs_at, arrives_at {timed}").fetchall()
        expected = plain_arrivals([f for f in flights if f[2] >= journeys.JOURNEY_START], start, journeys.JOURNEY_START)
        assert {r.airport: r.earliest_arrival for r in journeys.earliest_arrival(spark, folder).collect()} == expected


def test_customers_of_any_months(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        assert_same(levels.customers_any_period(spark, folder), levels.CUSTOMERS_ANY_PERIOD_SQL, folder, rel=0.05)


def test_importance_solves_its_equation(spark, sf_small):
    links = {("a", "b"): 3, ("b", "a"): 1, ("b", "c"): 4, ("c", "end"): 2, ("d", "a"): 9, ("a", "c"): 1}
    frame = spark.createDataFrame([(*pair, weight) for pair, weight in links.items()], "src string, dst string, weight long")
    found = {r.node: r.importance for r in network.importance(frame).collect()}
    nodes = sorted({n for pair in links for n in pair})
    flow = np.zeros((5, 5))
    for (src, dst), weight in links.items():
        flow[nodes.index(dst), nodes.index(src)] = weight
    flow[:, flow.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(np.eye(5) - 0.85 * flow / flow.sum(axis=0), np.full(5, 0.03))
    assert [found[n] for n in nodes] == pytest.approx(exact.tolist(), rel=1e-4)
    assert network.importance(frame.limit(0)).count() == 0
    airports = network.airport_importance(spark, sf_small).collect()
    assert sum(r.importance for r in airports) == pytest.approx(1) and len({r.airport for r in airports}) == len(airports)
