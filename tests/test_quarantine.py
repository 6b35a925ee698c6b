"""Screening of bookings against reference SQL; accepted and rejected rows are the whole table."""

from __future__ import annotations

from staryard.plans.bookings import quarantine
from staryard.sources.raw import read_parquet_table
from tests.compare import duckdb_result


def test_quarantine_matches_reference_sql(spark, sf_small, sf_odd, scratch_dir):
    for k, folder in enumerate((sf_small, sf_odd)):
        found = quarantine.booking_quarantine(spark, folder, f"{scratch_dir}/{k}")
        expected = duckdb_result(quarantine.BOOKING_QUARANTINE_SQL, folder)
        listed = sorted(f"{r.table_name} {r.trip_id} {r.business_date} {list(r.reasons)}" for r in found.collect())
        assert listed == sorted(f"{t} {i} {None if d != d else d.date()} {list(r)}" for t, i, d, r in
                                zip(expected.table_name, expected.trip_id, expected.business_date, expected.reasons))
        for table in quarantine.RULES:
            rows, stored = read_parquet_table(spark, folder, table), spark.read.parquet(f"{scratch_dir}/{k}/{table}")
            assert stored.count() == rows.count() and stored.select(*rows.columns).exceptAll(rows).count() == 0
