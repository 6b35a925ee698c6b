"""Histories and totals kept from daily snapshots, against plain Python and reference SQL."""

from __future__ import annotations

import datetime as dt
import random

from staryard.operators.history import VersionHistory, count_in_period
from staryard.operators.maintained import signed_changes, signed_totals, updated_totals
from staryard.plans.bookings import snapshots
from tests.compare import assert_same

FIRST = dt.date(2024, 3, 1)


def test_customer_history(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        found = snapshots.customer_history(spark, folder).cache()
        assert_same(found.select("customer_id", "valid_from", "valid_to", "bookings"), snapshots.CUSTOMER_HISTORY_SQL, folder)
        source = spark.read.parquet(f"{folder}/customers.parquet").unionByName(spark.read.parquet(f"{folder}/customers_day2.parquet"))
        assert found.select(*source.columns).exceptAll(source).count() == 0
        assert found.where("valid_to is null").groupBy("customer_id").count().where("count > 1").count() == 0


def test_history_of_many_days(spark, scratch_dir):
    """Each day's snapshot is made up; a form of a version must have been there on all of its days."""
    chooser = random.Random(6)
    days = [FIRST + dt.timedelta(days=k) for k in range(5)]
    tables = [[(chooser.randrange(12), chooser.choice(["a", "b", None])) for _ in range(14)] + [(None, "x")] for _ in days]
    frames = [spark.createDataFrame(rows, "id long, name string") for rows in tables]
    history = VersionHistory(spark, scratch_dir, frames[0].schema, "id")
    history.start(frames[0], days[0])
    for day, frame in zip(days[1:], frames[1:]):
        history.extend(frame, day)
    once = sorted(history.versions().collect(), key=str)
    history.extend(frames[-1], days[-1])
    assert sorted(history.versions().collect(), key=str) == once

    open_forms, expected = {}, []
    for day, rows in zip(days, tables):
        for key in {key for key, _ in rows if key is not None}:
            forms = {name for k, name in rows if k == key}
            begin, held = open_forms.get(key, (None, set()))
            if held & forms:
                open_forms[key] = (begin, held & forms)
            else:
                if held:
                    expected.append((key, begin, day))
                open_forms[key] = (None if day == days[0] else day, forms)
    expected += [(key, begin, None) for key, (begin, _) in open_forms.items()]
    assert sorted(map(str, expected)) == sorted(str((r.id, r.valid_from, r.valid_to)) for r in once)
    assert all(r.name in open_forms[r.id][1] for r in once if r.valid_to is None)


def test_events_are_counted_in_their_period(spark):
    versions = spark.createDataFrame([(1, None, FIRST), (1, FIRST, None), (2, FIRST, None)], "id long, valid_from date, valid_to date")
    events = spark.createDataFrame([(1, FIRST), (1, FIRST), (1, dt.date(1970, 1, 1)), (1, None), (2, dt.date(2000, 1, 1)), (None, FIRST)],
                                   "id long, day date")
    found = {(r.id, r.valid_from): r.n for r in count_in_period(versions, events, "id", "day", "n").collect()}
    assert found == {(1, None): 1, (1, FIRST): 2, (2, FIRST): 0}


def test_maintained_route_revenue(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        assert_same(snapshots.maintained_route_revenue(spark, folder), snapshots.MAINTAINED_ROUTE_REVENUE_SQL, folder)


def test_untouched_totals_are_taken_over_as_stored(spark):
    before = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("b", 2, None), ("c", 3, 1), (None, 4, 1)], "k string, n int, price int")
    after = spark.createDataFrame([("a", 1, 5), ("b", 2, 7), ("b", 2, 7), ("d", 3, 1), (None, 5, 1)], "k string, n int, price int")
    stored = signed_totals(signed_changes(before.limit(0), before), ["k"], "price").replace(5, 500, "total")  # a mark: a recount would undo it
    found = {r.k: tuple(r)[1:] for r in updated_totals(stored, signed_changes(before, after), ["k"], "price").collect()}
    assert found == {"a": (1, 1, 500, False), "b": (1, 1, 7, True), "d": (1, 1, 1, True)}
    again = updated_totals(stored, signed_changes(before, before), ["k"], "price")
    assert {r.touched for r in again.collect()} == {False} and again.count() == 3
