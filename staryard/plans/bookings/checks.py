"""The 71 declared data checks of the booking warehouse and jobs that run them.

16 on the staging views, 20 on the dimensions, 26 on the facts (with references from
each fact key to its dimension) and 9 on the calendars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staryard.operators.quality import Check, accepted_values, enforce, not_null, relationships, run_checks, unique
from staryard.plans.bookings.facts import FACT_BUILDERS, FACTS
from staryard.plans.bookings.warehouse import BookingWarehouse, SourceModels
from staryard.session import run_concurrently

STAGING_CHECKS: list[Check] = [
    not_null("stg_flight_bookings", "trip_id"),
    not_null("stg_flight_bookings", "price"),
    not_null("stg_hotel_bookings", "trip_id"),
    not_null("stg_hotel_bookings", "customer_id"),
    not_null("stg_hotel_bookings", "hotel_id"),
    not_null("stg_hotel_bookings", "price"),
    not_null("stg_customers", "customer_id"),
    unique("stg_customers", "customer_id"),
    not_null("stg_airports", "airport_id"),
    unique("stg_airports", "airport_id"),
    not_null("stg_airlines", "airline_id"),
    unique("stg_airlines", "airline_id"),
    not_null("stg_aircrafts", "aircraft_id"),
    unique("stg_aircrafts", "aircraft_id"),
    not_null("stg_hotels", "hotel_id"),
    unique("stg_hotels", "hotel_id"),
]

DIMENSION_CHECKS: list[Check] = [
    not_null("dim_customers", "sk_customer_id"),
    unique("dim_customers", "sk_customer_id"),
    not_null("dim_customers", "nk_customer_id"),
    not_null("dim_customers", "customer_first_name"),
    not_null("dim_customers", "customer_family_name"),
    not_null("dim_airlines", "sk_airline_id"),
    unique("dim_airlines", "sk_airline_id"),
    not_null("dim_airlines", "nk_airline_id"),
    not_null("dim_airlines", "airline_name"),
    not_null("dim_aircrafts", "sk_aircraft_id"),
    unique("dim_aircrafts", "sk_aircraft_id"),
    not_null("dim_aircrafts", "nk_aircraft_id"),
    not_null("dim_airports", "sk_airport_id"),
    unique("dim_airports", "sk_airport_id"),
    not_null("dim_airports", "nk_airport_id"),
    not_null("dim_airports", "latitude"),
    not_null("dim_airports", "longitude"),
    not_null("dim_hotels", "sk_hotel_id"),
    unique("dim_hotels", "sk_hotel_id"),
    not_null("dim_hotels", "nk_hotel_id"),
]

FACT_CHECKS: list[Check] = [
    not_null("fct_flight_bookings", "sk_flight_booking_id"),
    unique("fct_flight_bookings", "sk_flight_booking_id"),
    not_null("fct_flight_bookings", "sk_customer_id"),
    relationships("fct_flight_bookings", "sk_customer_id", "dim_customers", "sk_customer_id"),
    not_null("fct_flight_bookings", "sk_airline_id"),
    relationships("fct_flight_bookings", "sk_airline_id", "dim_airlines", "sk_airline_id"),
    relationships("fct_flight_bookings", "sk_aircraft_id", "dim_aircrafts", "sk_aircraft_id"),
    not_null("fct_flight_bookings", "sk_airport_src_id"),
    relationships("fct_flight_bookings", "sk_airport_src_id", "dim_airports", "sk_airport_id"),
    not_null("fct_flight_bookings", "sk_airport_dst_id"),
    relationships("fct_flight_bookings", "sk_airport_dst_id", "dim_airports", "sk_airport_id"),
    not_null("fct_flight_bookings", "date_id"),
    relationships("fct_flight_bookings", "date_id", "dim_date", "date_id"),
    relationships("fct_flight_bookings", "time_id", "dim_time", "time_id"),
    not_null("fct_flight_bookings", "price"),
    not_null("fct_hotel_bookings", "sk_hotel_booking_id"),
    unique("fct_hotel_bookings", "sk_hotel_booking_id"),
    not_null("fct_hotel_bookings", "sk_customer_id"),
    relationships("fct_hotel_bookings", "sk_customer_id", "dim_customers", "sk_customer_id"),
    not_null("fct_hotel_bookings", "sk_hotel_id"),
    relationships("fct_hotel_bookings", "sk_hotel_id", "dim_hotels", "sk_hotel_id"),
    not_null("fct_hotel_bookings", "check_in_date_id"),
    relationships("fct_hotel_bookings", "check_in_date_id", "dim_date", "date_id"),
    relationships("fct_hotel_bookings", "check_out_date_id", "dim_date", "date_id"),
    not_null("fct_hotel_bookings", "duration_nights"),
    not_null("fct_hotel_bookings", "price"),
]

CALENDAR_CHECKS: list[Check] = [
    not_null("dim_date", "date_id"),
    unique("dim_date", "date_id"),
    not_null("dim_date", "date_actual"),
    unique("dim_date", "date_actual"),
    not_null("dim_time", "time_id"),
    unique("dim_time", "time_id"),
    not_null("dim_time", "time_actual"),
    unique("dim_time", "time_actual"),
    accepted_values("dim_time", "day_night", ["Day", "Night"]),
]

ALL_CHECKS = STAGING_CHECKS + DIMENSION_CHECKS + FACT_CHECKS + CALENDAR_CHECKS


REPORT_TABLE = "quality_report"


def published_tables(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                     need_facts: bool = True) -> dict[str, DataFrame]:
    """Every table the checks read, by name, after publishing one run's models.

    Dimensions and calendars are written first and the facts are built from the stored
    copies, so each check reads only the columns it needs from storage instead of
    recomputing the models once per check.
    """
    models = SourceModels.from_parquet(spark, source_dir)
    wh = BookingWarehouse(spark, warehouse_dir) if warehouse_dir else BookingWarehouse.scratch(spark, "checks")
    tables = dict(models.staging)
    wh.rebuild_dimensions(models.staging, models.clock)
    dims, cals = wh.stored_models()
    tables.update(dims)
    tables.update(cals)
    if need_facts:
        run_concurrently({name: (lambda name=name: wh.refresh_fact(
            name, models.staging[FACT_BUILDERS[name][1]], models.clock, full_refresh=True, dims=dims,
            calendars=cals)) for name in FACTS})
        tables.update({name: wh.read_mart(name) for name in FACTS})
    return tables


def _run(spark: SparkSession, source_dir: str, checks: list[Check]) -> DataFrame:
    if all(c.table.startswith("stg_") for c in checks):
        return run_checks(SourceModels.from_parquet(spark, source_dir).staging, checks)
    need_facts = any(c.table.startswith("fct_") for c in checks)
    return run_checks(published_tables(spark, source_dir, need_facts=need_facts), checks)


def staging_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16 checks on the staging views."""
    return _run(spark, source_dir, STAGING_CHECKS)


def dimension_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 checks on the five dimensions."""
    return _run(spark, source_dir, DIMENSION_CHECKS)


def fact_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 26 checks on both facts, including references to their dimensions."""
    return _run(spark, source_dir, FACT_CHECKS)


def store_report(wh: BookingWarehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Run all 71 checks on ``tables``, store the report in the warehouse and return it."""
    wh.mart(REPORT_TABLE).overwrite(run_checks(tables, ALL_CHECKS))
    return wh.read_mart(REPORT_TABLE)


def check_warehouse(wh: BookingWarehouse) -> DataFrame:
    """Check a warehouse as it stands: store the report, then raise DataQualityError if a check failed.

    Nothing is rebuilt, and no stored table but the report changes.
    """
    report = store_report(wh, wh.published())
    enforce(report.collect())
    return report


def quality_suite(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The stored report of all 71 checks over one run's models, one row each.

    If a check fails, DataQualityError is raised once the report is stored.
    """
    wh = BookingWarehouse(spark, warehouse_dir) if warehouse_dir else BookingWarehouse.scratch(spark, "suite")
    report = store_report(wh, published_tables(spark, source_dir))
    enforce(report.collect())
    return report


def _check_sql(check: Check, source: str) -> str:
    head = f"SELECT '{check.table}' AS table_name, '{check.column}' AS column_name, '{check.kind}' AS check_name"
    if check.kind == "not_null":
        body = f"count(*) FILTER (WHERE {check.column} IS NULL) AS failures FROM {source}"
    elif check.kind == "relationships":
        body = (f"count(*) FILTER (WHERE {check.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {check.parent} p "
                f"WHERE p.{check.parent_column} = c.{check.column})) AS failures FROM {source} c")
    elif check.kind == "accepted_values":
        listed = ", ".join(f"'{v}'" for v in check.values)
        body = (f"count(DISTINCT {check.column}) FILTER (WHERE {check.column} NOT IN ({listed})) AS failures "
                f"FROM {source}")
    elif check.kind == "unique":
        body = (f"count(*) AS failures FROM (SELECT {check.column} FROM {source} WHERE {check.column} IS NOT NULL "
                f"GROUP BY 1 HAVING count(*) > 1)")
    else:
        raise ValueError(check.kind)
    return f"SELECT *, failures = 0 AS passed FROM ({head}, {body})"


# Reference SQL of the staging checks, over the raw tables the views project.
STAGING_CHECKS_SQL = " UNION ALL ".join(
    _check_sql(c, {"stg_customers": "customers", "stg_airlines": "airlines", "stg_aircrafts": "aircrafts",
                   "stg_airports": "airports", "stg_hotels": "hotel", "stg_flight_bookings": "flight_bookings",
                   "stg_hotel_bookings": "hotel_bookings"}[c.table])
    for c in STAGING_CHECKS)


def _warehouse_checks_sql(checks: list[Check]) -> str:
    from staryard.plans.bookings import dimensions as d
    from staryard.plans.bookings import facts as f
    from staryard.plans.bookings.staging import STAGING_SQL

    models = dict(STAGING_SQL)
    models.update({"dim_customers": d.DIM_CUSTOMERS_SQL, "dim_airlines": d.DIM_AIRLINES_SQL,
                   "dim_aircrafts": d.DIM_AIRCRAFTS_SQL, "dim_airports": d.DIM_AIRPORTS_SQL,
                   "dim_hotels": d.DIM_HOTELS_SQL, "dim_date": d.DIM_DATE_SQL, "dim_time": d.DIM_TIME_SQL,
                   "fct_flight_bookings": f.FCT_FLIGHT_BOOKINGS_SQL, "fct_hotel_bookings": f.FCT_HOTEL_BOOKINGS_SQL})
    needed = {c.table for c in checks} | {c.parent for c in checks if c.parent}
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in models.items() if name in needed)
    return f"WITH {ctes}\n" + " UNION ALL ".join(_check_sql(c, c.table) for c in checks)


# Reference SQL of the dimension and fact checks and of the whole suite, over the models'
# reference SQL.
DIMENSION_CHECKS_SQL = _warehouse_checks_sql(DIMENSION_CHECKS)
FACT_CHECKS_SQL = _warehouse_checks_sql(FACT_CHECKS)
QUALITY_SUITE_SQL = _warehouse_checks_sql(ALL_CHECKS)
