"""CSV round trips, JDBC range splits, stored-table publishing and the keyed merge."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staryard.operators.incremental import high_watermark, merge_into, merge_upsert
from staryard.sources.csv import csv_scan, csv_sink
from staryard.sources.jdbc import balanced_cuts, cut_predicates, range_predicates, rows_per_range
from staryard.sources.store import StoredTable


def test_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    # Made-up text values that a naive CSV hop would change.
    rows = [(1, None, None, None, None), (2, "", Decimal("1.50"), 1e-5, dt.date(2024, 1, 1)),
            (3, "\\N", Decimal("-3.00"), 0.1 + 0.2, None), (4, "NA", None, -0.0, dt.date(1970, 1, 1)),
            (5, "  padded  ", Decimal("0.00"), 1e300, None), (6, 'a,"b"\nc', None, None, None),
            (7, "034", None, None, None), (8, "Zoë 北京", None, None, None)]
    schema = "id int, s string, p decimal(12,2), x double, d date"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "csv")
    csv_sink(df, path)
    back = csv_scan(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_scan_fails_on_bad_value(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    csv_sink(spark.createDataFrame([("x1",)], "v string"), path)
    with pytest.raises(Exception):
        csv_scan(spark, path, spark.createDataFrame([], "v int").schema).collect()


@pytest.mark.parametrize("lo,hi,n", [(1, 100, 4), (5, 5, 3), (-10, 10, 7), (0, 3, 10)])
def test_range_predicates_cover_each_key_once(lo, hi, n):
    preds = range_predicates("k", lo, hi, n)
    assert preds[-1] == '"k" IS NULL'
    for key in range(lo - 5, hi + 6):
        hits = 0
        for p in preds[:-1]:
            expr = p.replace('"k"', str(key)).replace(" AND ", " and ").replace("IS NOT NULL", "is not None")
            hits += bool(eval(expr))
        assert hits == 1, (key, preds)


def test_stored_table_stays_whole_when_a_write_stops(spark, scratch_dir):
    table = StoredTable(spark, os.path.join(scratch_dir, "t"), partition_by="d")
    v1 = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 2, 1)), (3, None)], "k int, d date")
    table.overwrite(v1)
    table.stage(spark.createDataFrame([(9, dt.date(2024, 2, 2))], "k int, d date"))
    assert sorted(r.k for r in table.read().collect()) == [1, 2, 3]
    assert table.latest_date() == dt.date(2024, 2, 1)
    assert sorted(table.current().parts) == ["2024-01", "2024-02", "__null__"]


def test_merge_replaces_adds_and_keeps(spark, scratch_dir):
    table = StoredTable(spark, os.path.join(scratch_dir, "f"), partition_by="d")
    stored = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1), ("b", dt.date(2024, 1, 9), 2),
                                    ("c", dt.date(2023, 12, 1), 3)], "k string, d date, v int")
    table.overwrite(stored)
    since = high_watermark(table.latest_date())
    assert since == dt.date(2024, 1, 6)
    delta = spark.createDataFrame([("b", dt.date(2024, 1, 9), 20, "x"), ("e", dt.date(2024, 1, 7), 5, "y")],
                                  "k string, d date, v int, extra string")
    before = dict(table.current().parts)
    merge_into(table, delta, "k", since)
    after = table.current()
    assert after.parts["2023-12"] == before["2023-12"]
    got = {r.k: (r.v, r.extra) for r in table.read().collect()}
    assert got == {"a": (1, None), "b": (20, "x"), "c": (3, None), "e": (5, "y")}
    assert table.read().columns == ["k", "d", "v", "extra"]


def test_merge_upsert_keeps_columns_the_delta_dropped(spark):
    stored = spark.createDataFrame([(1, "old", 7)], "k int, v string, gone int")
    delta = spark.createDataFrame([(1, "new"), (2, "add")], "k int, v string")
    got = {r.k: (r.v, r.gone) for r in merge_upsert(stored, delta, "k").collect()}
    assert got == {1: ("new", 7), 2: ("add", None)}
    assert merge_upsert(merge_upsert(stored, delta, "k"), delta, "k").orderBy("k").collect() == \
        merge_upsert(stored, delta, "k").orderBy("k").collect()


def test_dedup_ignores_input_order(spark):
    from staryard.operators.dedup import dedup_by_key

    rows = [(1, "b", None), (1, "a", 2), (1, "a", None), (None, "z", 1), (None, "y", 1)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    one = dedup_by_key(df, ["k"]).collect()
    two = dedup_by_key(df.orderBy(F.rand(3)).repartition(3), ["k"]).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, two), key=str)
    assert sorted(map(tuple, one), key=str) == [(1, "a", 2), (None, "y", 1)]


def test_truncate_keeps_the_schema_and_a_later_append_lands(spark, scratch_dir):
    table = StoredTable(spark, os.path.join(scratch_dir, "raw"))
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, s string")
    table.append(rows)
    table.append(rows)
    assert table.read().count() == 4
    table.truncate()
    emptied = table.read()
    assert emptied.count() == 0 and emptied.schema == rows.schema
    table.append(rows)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (1, "a")]


def test_balanced_ranges_hold_every_row_once(spark):
    # Two clumps far apart, and one key with a third of all rows.
    keys = [*range(1000), *range(10**12, 10**12 + 1000), *[500] * 1000]
    rows = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k bigint")
    cuts = balanced_cuts(rows, "k", 8)
    ranges = rows_per_range(rows, "k", cuts).orderBy("range_no").collect()
    assert len(ranges) == len(cuts) + 1 <= 8
    assert [r.lower_bound for r in ranges] == [None, *cuts] and [r.upper_bound for r in ranges] == [*cuts, None]
    for r in ranges:
        inside = [k for k in keys if (r.lower_bound is None or k >= r.lower_bound) and (r.upper_bound is None or k < r.upper_bound)]
        assert r.rows == len(inside) + (r.range_no == 1)
        assert len([k for k in inside if k != 500]) <= len(keys) / 4
    for key in [0, 499, 500, 999, 10**12, 2 * 10**12]:
        assert sum(eval(p.replace('"k"', str(key)).replace("IS NOT NULL", "is not None").replace("IS NULL", "is None")
                        .replace("AND", "and")) for p in cut_predicates("k", cuts)) == 1


def test_ranges_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "k bigint")
    assert [tuple(r) for r in rows_per_range(rows, "k", balanced_cuts(rows, "k", 8)).collect()] == [(1, None, None, 0)]
