"""Staging, profiling, check, load and run reports against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from staryard.operators.quality import DataQualityError
from staryard.plans.bookings import checks, daily_run, jobs, loading, profiling
from staryard.plans.bookings.staging import STAGING_SQL
from staryard.plans.bookings.warehouse import BookingWarehouse
from tests.compare import assert_same

CASES = [(getattr(jobs, view), sql) for view, sql in STAGING_SQL.items()] + [
    (jobs.fact_watermarks, jobs.FACT_WATERMARKS_SQL),
    (checks.staging_checks, checks.STAGING_CHECKS_SQL),
    (checks.dimension_checks, checks.DIMENSION_CHECKS_SQL),
    (checks.fact_checks, checks.FACT_CHECKS_SQL),
    (profiling.surrogate_key_collisions, profiling.SURROGATE_KEY_COLLISIONS_SQL),
    (profiling.staging_unique_violations, profiling.STAGING_UNIQUE_VIOLATIONS_SQL),
    (profiling.unresolved_references, profiling.UNRESOLVED_REFERENCES_SQL),
    (profiling.conflicting_duplicates, profiling.CONFLICTING_DUPLICATES_SQL),
    (profiling.double_booked_seats, profiling.DOUBLE_BOOKED_SEATS_SQL),
    (loading.extract_snapshot, loading.EXTRACT_SNAPSHOT_SQL),
    (loading.load_snapshot, loading.LOAD_SNAPSHOT_SQL),
    (loading.raw_truncate, loading.RAW_TRUNCATE_SQL),
    (loading.csv_round_trip, loading.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, sf_odd, query, sql):
    for folder in (sf_small, sf_odd):
        assert_same(query(spark, folder), sql, folder)


def test_suite_and_daily_run_fail_after_storing_their_results(spark, sf_small, sf_odd, scratch_dir):
    for k, folder in enumerate((sf_small, sf_odd)):
        with pytest.raises(DataQualityError):
            checks.quality_suite(spark, folder, f"{scratch_dir}/suite{k}")
        assert_same(BookingWarehouse(spark, f"{scratch_dir}/suite{k}").read_mart(checks.REPORT_TABLE), checks.QUALITY_SUITE_SQL, folder)
        with pytest.raises(DataQualityError):
            daily_run.elt_daily_run(spark, folder, f"{scratch_dir}/daily{k}")
        assert_same(daily_run.published_rows(BookingWarehouse(spark, f"{scratch_dir}/daily{k}")), daily_run.ELT_DAILY_RUN_SQL, folder)


def test_models_need_loaded_tables(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        daily_run.transform_run(spark, f"{scratch_dir}/empty")
