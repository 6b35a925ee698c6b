"""Refreshing, checking and cleaning a standing warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staryard.functions.clock import RunClock
from staryard.operators.incremental import merge_into
from staryard.operators.quality import DataQualityError
from staryard.plans.bookings import loading
from staryard.plans.bookings.analytics import flights
from staryard.plans.bookings.checks import REPORT_TABLE, check_warehouse
from staryard.plans.bookings.daily_run import run_daily
from staryard.plans.bookings.facts import FACT_BUILDERS, FACTS
from staryard.plans.bookings.warehouse import BookingWarehouse
from staryard.sources.csv import csv_scan, csv_sink
from staryard.sources.raw import read_source_tables
from staryard.sources.store import StoredTable
from staryard.streaming.fact_stream import append_unseen


def test_checks_change_only_the_report_and_old_versions_go(spark, sf_small, scratch_dir):
    wh = BookingWarehouse(spark, f"{scratch_dir}/wh")
    for _ in range(3):
        with pytest.raises(DataQualityError):
            run_daily(spark, read_source_tables(spark, sf_small), wh, keep_versions=2)
    customers = wh.mart("dim_customers")
    assert len(customers._fs.list_names(f"{customers.path}/data")) == 2
    assert customers.read().count() > 0
    before = {name: wh.mart(name).current().version for name in (*FACTS, "dim_customers", REPORT_TABLE)}
    with pytest.raises(DataQualityError):
        check_warehouse(wh)
    after = {name: wh.mart(name).current().version for name in before}
    assert after == {**before, REPORT_TABLE: before[REPORT_TABLE] + 1}
    assert wh.read_mart(REPORT_TABLE).count() == 71


@pytest.mark.parametrize("name", sorted(FACTS))
def test_stream_batches_append_only_new_grains(spark, sf_small, scratch_dir, name):
    sources = read_source_tables(spark, sf_small)
    wh = BookingWarehouse(spark, f"{scratch_dir}/wh")
    with pytest.raises(DataQualityError):
        run_daily(spark, sources, wh)
    builder, view = FACT_BUILDERS[name]
    spec, staging = FACTS[name], wh.publish_staging()[view]
    known, later = staging.where("trip_id % 2 = 0"), staging
    table = StoredTable(spark, f"{scratch_dir}/stream", spec.business_date)
    dims, calendars = wh.stored_models()
    clock = RunClock()
    fewer = {**dims, "dim_customers": dims["dim_customers"].limit(0)}
    assert append_unseen(table, builder(known, fewer, calendars, clock), spec, "s", 0)
    first = set(table.current().folders())
    assert not append_unseen(table, builder(later, dims, calendars, clock), spec, "s", 0)
    assert append_unseen(table, builder(later, dims, calendars, clock), spec, "s", 1)
    assert first < set(table.current().folders())
    done, full = table.read(), builder(later, dims, calendars, clock)
    assert done.count() == full.count() == done.select(*spec.grain).distinct().count()
    new = done.where(f"{'nk_trip_id' if 'nk_trip_id' in done.columns else 'trip_id'} % 2 = 1")
    assert new.where("sk_customer_id is not null").count() > 0


def test_merge_rejects_repeated_keys(spark, scratch_dir):
    rows = [("a", dt.date(2024, 1, 1), 1), ("b", dt.date(2024, 1, 2), 2)]
    table = StoredTable(spark, f"{scratch_dir}/t", "day")
    stored = spark.createDataFrame(rows, "k string, day date, v int")
    table.overwrite(stored)
    with pytest.raises(ValueError, match="more than once"):
        merge_into(table, stored.union(stored.where("k = 'a'")), "k", dt.date(2024, 1, 1))
    assert table.current().version == 1 and table.read().count() == 2


def test_a_merge_writes_the_delta_beside_the_rows_it_keeps(spark, scratch_dir):
    """Rows that a delta doesn't replace are all that is joined; the delta stays as it was written."""
    day = dt.date(2024, 1, 1)
    table = StoredTable(spark, f"{scratch_dir}/t", "day")
    table.overwrite(spark.createDataFrame([("a", day, 1), ("b", day, 2), (None, day, 3)], "k string, day date, v int"))
    merge_into(table, spark.createDataFrame([("b", day, 5, "x"), ("c", day, 6, "y")], "k string, day date, v int, w string"), "k", day)
    assert len(table.current().parts["2024-01"]) == 2
    assert {(r.k, r.v, r.w) for r in table.read().collect()} == {("a", 1, None), (None, 3, None), ("b", 5, "x"), ("c", 6, "y")}


def test_one_column_csv_keeps_nulls(spark, scratch_dir):
    frame = spark.createDataFrame([("a",), (None,), ("",)], "v string")
    csv_sink(frame, f"{scratch_dir}/one")
    assert sorted([r.v for r in csv_scan(spark, f"{scratch_dir}/one", frame.schema).collect()], key=str) == ["", None, "a"]


def test_seed_file_becomes_a_table(spark, scratch_dir):
    with open(f"{scratch_dir}/rates.csv", "w", encoding="utf-8") as file:
        file.write('code,rate\nA,1.5\n"",\n')
    assert loading.main(["seed", "--warehouse", f"{scratch_dir}/wh", "--seed-file", f"{scratch_dir}/rates.csv",
                         "--seed-name", "rates", "--seed-columns", "code string, rate double"]) == 0
    assert {tuple(r) for r in BookingWarehouse(spark, f"{scratch_dir}/wh").seed("rates").read().collect()} == {("A", 1.5), ("", None)}


def test_other_sessions_read_the_staging_views(spark, sf_small, scratch_dir):
    wh = BookingWarehouse(spark, f"{scratch_dir}/wh")
    loading.run_extract(spark, sf_small, wh)
    loading.run_load(spark, wh)
    expected = wh.publish_staging()["stg_customers"].count()
    assert spark.newSession().table("stg_customers").count() == expected > 0
    wh.raw_table("customers").truncate()
    wh.publish_raw_views()
    assert spark.newSession().table("stg_customers").count() == 0


def test_small_groups_have_exact_distinct_estimates(spark):
    rows = spark.range(40_000).select((F.col("id") % 3000).alias("g"), F.xxhash64("id").alias("c")).where("g % 2 = 0 or c % 2 = 0")
    found = rows.groupBy("g").agg(F.countDistinct("c").alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("c", 14)).alias("e"))
    assert found.where("abs(e - n) > 0.05 * n").count() == 0


def test_airport_traffic_reads_bookings_once(spark, sf_small):
    plan = flights.airport_traffic(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
