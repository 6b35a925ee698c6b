"""How jobs deal rows over tasks, so that a task's share stays small on large tables."""

from __future__ import annotations

import glob
import re

import pytest

from staryard import session
from staryard.operators import lookups, quality
from staryard.plans.bookings import loading, quarantine
from staryard.plans.bookings.analytics import approx, network
from staryard.plans.bookings.facts import FACT_BUILDERS, FACTS
from staryard.plans.bookings.warehouse import BookingWarehouse, SourceModels
from staryard.session import TASKS_PER_READ
from staryard.sources.raw import TABLES, read_source_tables
from staryard.sources.store import PART_COLUMN, StoredTable


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [approx.fare_quantiles_approx, network.airport_links])
def test_rows_are_dealt_out_before_repeats_are_removed(spark, sf_small, query):
    """Between the scan and the first shuffle no operator may hold the rows of a task."""
    plan = physical_plan(query(spark, sf_small))
    before = plan[plan.rindex("Exchange", 0, plan.index("FileScan")):]
    assert "REPARTITION_BY_NUM" in before and "HashAggregate" not in before


@pytest.mark.parametrize("name", sorted(FACTS))
def test_a_full_fact_shuffles_its_bookings_once(spark, sf_small, name):
    """One shuffle serves both the choice of a row for each grain and the write by month."""
    fact = SourceModels.from_parquet(spark, sf_small).fact(name, columns=(*FACTS[name].columns, PART_COLUMN))
    plan = physical_plan(fact.sortWithinPartitions(PART_COLUMN))
    bookings = name.removeprefix("fct_")
    path = [line for line in plan[:plan.index(f"{bookings}.parquet")].splitlines() if re.match(r"^[ :]*[+:]- (?:\*\(\d+\) )?\w|^\w", line)]
    spine, depth = [], 10**9
    for line in reversed(path):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            spine.append(line)
            depth = indent
    assert sum("Exchange " in line for line in spine) == 1 and sum(" Sort [" in line or "- Sort [" in line for line in spine) == 1


def test_csv_rows_are_dealt_out_before_they_are_compared(spark, sf_small):
    assert physical_plan(loading.csv_round_trip(spark, sf_small)).count("REPARTITION_BY_NUM") == len(TABLES)


def test_screened_bookings_are_written_by_many_tasks(spark, sf_small, scratch_dir):
    quarantine.screen_bookings(spark, sf_small, f"{scratch_dir}/screened")
    files = glob.glob(f"{scratch_dir}/screened/flight_bookings/accepted=true/*.parquet")
    assert len(files) >= TASKS_PER_READ


@pytest.mark.parametrize("name", sorted(FACTS))
def test_a_fact_build_leaves_out_known_grains(spark, sf_small, name):
    models, spec = SourceModels.from_parquet(spark, sf_small), FACTS[name]
    builder, view = FACT_BUILDERS[name]
    known = models.staging[view].withColumnRenamed("trip_id", "nk_trip_id").where("nk_trip_id % 2 = 0").select(*spec.grain)
    found = builder(models.staging[view], models.dims, models.calendars, models.clock, known=known)
    assert {r[0] for r in found.selectExpr("nk_trip_id % 2").distinct().collect()} == {1}


def test_writing_a_table_leaves_no_shuffle_files(spark, scratch_dir):
    def shuffle_files() -> set[str]:
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}
    before = shuffle_files()
    StoredTable(spark, f"{scratch_dir}/t").overwrite(spark.range(1000).repartition(3, "id"))
    assert not shuffle_files() - before


def test_a_larger_table_is_dealt_over_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    spark.range(5000).coalesce(1).write.parquet(f"{scratch_dir}/t")
    rows = spark.read.parquet(f"{scratch_dir}/t")
    assert session.tasks_for(rows) == 100 and session.tasks_for(rows.where("id < 4500")) == 90


def test_stored_tables_and_extracts_of_a_run_are_compressed(spark, sf_small, scratch_dir):
    wh = BookingWarehouse(spark, f"{scratch_dir}/wh")
    loading.run_extract(spark, sf_small, wh, compression="gzip")
    loading.run_load(spark, wh)
    assert glob.glob(f"{wh.root}/extract/*/*.csv.gz") and not glob.glob(f"{wh.root}/extract/*/*.csv")
    assert not set(glob.glob(f"{wh.root}/raw/*/data/*/*.parquet")) - set(glob.glob(f"{wh.root}/raw/*/data/*/*.zstd.parquet"))
    for name, source in read_source_tables(spark, sf_small).items():
        assert source.exceptAll(wh.raw_table(name).read()).isEmpty() and source.count() == wh.raw_table(name).read().count()


@pytest.mark.parametrize("name", sorted(FACTS))
def test_a_large_lookup_table_is_held_in_shares(spark, sf_small, monkeypatch, name):
    """No task holds every customer once there are many, and the fact stays the same."""
    models = SourceModels.from_parquet(spark, sf_small)
    columns = tuple(c for c in FACTS[name].columns if c not in ("created_at", "updated_at"))
    small = models.fact(name, columns=columns)
    monkeypatch.setattr(lookups, "HELD_ROWS", models.dims["dim_customers"].count() - 1)
    large = models.fact(name, columns=columns)
    assert "ShuffledHashJoin" not in physical_plan(small) and physical_plan(large).count("ShuffledHashJoin") == 1
    assert large.exceptAll(small).isEmpty() and small.exceptAll(large).isEmpty()


def test_references_to_a_large_table_are_checked_in_shares(spark, monkeypatch):
    monkeypatch.setattr(lookups, "HELD_ROWS", 99)
    tables = {"child": spark.range(0, 200, 3), "parent": spark.range(100)}
    report = quality.run_checks(tables, [quality.relationships("child", "id", "parent", "id")])
    assert "ShuffledHashJoin" in physical_plan(report) and report.first()["failures"] == 33
