"""Plan shape and hot-key behaviour of the main jobs."""

from __future__ import annotations

import contextlib
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staryard.operators.dedup import dedup_by_key
from staryard.plans.bookings.analytics import customers, flights, stays
from staryard.plans.bookings.analytics.common import global_rank
from staryard.plans.bookings.warehouse import SourceModels

SLOW_OR_UNBOUNDED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["fct_flight_bookings", "fct_hotel_bookings"])
def test_fact_plans_stay_in_the_jvm_and_broadcast_calendars(spark, sf_small, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(SourceModels.from_parquet(spark, sf_small).fact(name))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not any(op in text for op in SLOW_OR_UNBOUNDED)
    # Two calendar lookups each: date and minute for flights, check-in and check-out for stays.
    assert text.count("BroadcastHashJoin LeftOuter") >= 2
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("query", [flights.route_monthly_revenue, flights.top_customers_per_airline,
                                   flights.airport_traffic, stays.hotel_monthly_room_nights,
                                   customers.monthly_kpis, customers.revenue_by_customer_country])
def test_analytics_plans_have_no_python_or_cartesian_steps(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert not any(op in text for op in SLOW_OR_UNBOUNDED)


def test_top_k_limits_before_the_shuffle(spark, sf_small):
    text = plan_text(flights.top_customers_per_airline(spark, sf_small))
    assert text.count("WindowGroupLimit (") >= 2


def test_global_rank_with_a_hot_value(spark):
    # A third of the rows share one value; the rank must still be exact.
    values = [5] * 300 + list(range(600)) + [None] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["rank"] for r in global_rank(df, F.col("v"), buckets=7).collect()}
    ref = pd.Series(values, dtype="float").rank(method="min", ascending=False, na_option="bottom")
    assert got == {i: int(r) for i, r in enumerate(ref)}


def test_dedup_of_a_hot_key_keeps_one_row(spark):
    rows = [(1, i % 7, f"s{i}") for i in range(3000)] + [(k, 0, "x") for k in range(2, 2002)]
    df = spark.createDataFrame(rows, "k int, a int, s string").repartition(8)
    kept = dedup_by_key(df, ["k"])
    assert kept.count() == 2001
    assert kept.where(F.col("k") == 1).first()["s"] == "s0"


def test_dedup_matches_brute_force_on_random_rows(spark):
    """The kept row is the smallest by the other columns, NULLs last, for any input order."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    cases = []
    cell = st.one_of(st.none(), st.integers(0, 3))

    @settings(max_examples=25, deadline=None, database=None)
    @given(st.lists(st.tuples(cell, cell, cell), min_size=1, max_size=30))
    def collect(rows):
        cases.append(rows)

    collect()
    tagged = [(i, k, a, b) for i, rows in enumerate(cases) for k, a, b in rows]
    df = spark.createDataFrame(tagged, "case int, k int, a int, b int").repartition(5)
    got = sorted(map(tuple, dedup_by_key(df, ["case", "k"]).collect()), key=repr)

    def nulls_last(v):
        return (v is None, v if v is not None else 0)

    want = []
    for i, rows in enumerate(cases):
        best = {}
        for k, a, b in rows:
            cur = best.get(k)
            if cur is None or (nulls_last(a), nulls_last(b)) < (nulls_last(cur[0]), nulls_last(cur[1])):
                best[k] = (a, b)
        want += [(i, k, a, b) for k, (a, b) in best.items()]
    assert got == sorted(want, key=repr)
