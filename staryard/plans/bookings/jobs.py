"""Runnable jobs over a folder of source tables: staging views, dimensions and full facts.

Every job takes the Spark session and the folder holding the seven source tables as
Parquet (``<name>.parquet``). Jobs that publish tables write them into a fresh warehouse
under the session's shared checkpoint folder unless a warehouse root is given, and
return what they published, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.functions.clock import RunClock
from staryard.operators.incremental import watermark_frame
from staryard.plans.bookings.facts import FACT_BUILDERS, FACTS, FLIGHT_FACT, HOTEL_FACT
from staryard.plans.bookings.staging import STAGING, publish_staging_view
from staryard.plans.bookings.warehouse import BookingWarehouse, SourceModels
from staryard.sources.store import PART_COLUMN


def _warehouse(spark: SparkSession, warehouse_dir: str | None, label: str) -> BookingWarehouse:
    return BookingWarehouse(spark, warehouse_dir) if warehouse_dir else BookingWarehouse.scratch(spark, label)


# ---------------------------------------------------------------- staging views
def _staging_job(view: str):
    table = STAGING[view][0]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return publish_staging_view(spark, view, [f"{source_dir.rstrip('/')}/{table}.parquet"])

    job.__name__ = view
    job.__doc__ = f"Publish ``{view}``: the fixed column list over raw ``{table}``, as a catalog view."
    return job


stg_customers = _staging_job("stg_customers")
stg_airlines = _staging_job("stg_airlines")
stg_aircrafts = _staging_job("stg_aircrafts")
stg_airports = _staging_job("stg_airports")
stg_hotels = _staging_job("stg_hotels")
stg_flight_bookings = _staging_job("stg_flight_bookings")
stg_hotel_bookings = _staging_job("stg_hotel_bookings")


# ---------------------------------------------------------------- dimensions
def rebuild_dimension(spark: SparkSession, source_dir: str, name: str, warehouse_dir: str | None = None,
                      clock: RunClock | None = None) -> DataFrame:
    """Rebuild one dimension from the source tables, replace the stored table, return it."""
    models = SourceModels.from_parquet(spark, source_dir, clock)
    wh = _warehouse(spark, warehouse_dir, name)
    wh.mart(name).overwrite(models.dims[name])
    return wh.read_mart(name)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id, key hashed over id, names and country."""
    return rebuild_dimension(spark, source_dir, "dim_customers")


def dim_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline dimension: one row per airline id, key hashed over id, ICAO code and name."""
    return rebuild_dimension(spark, source_dir, "dim_airlines")


def dim_aircrafts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft type dimension: one row per type code, key hashed over code and name."""
    return rebuild_dimension(spark, source_dir, "dim_aircrafts")


def dim_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport dimension: one row per code, key hashed over code, name, city and coordinates."""
    return rebuild_dimension(spark, source_dir, "dim_airports")


def dim_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel dimension with a source tag and the load instant."""
    return rebuild_dimension(spark, source_dir, "dim_hotels")


# ---------------------------------------------------------------- facts
def build_fact_full(spark: SparkSession, source_dir: str, name: str, warehouse_dir: str | None = None,
                    clock: RunClock | None = None) -> DataFrame:
    """Build a fact from all source rows, publish it for later refreshes, return it."""
    models = SourceModels.from_parquet(spark, source_dir, clock)
    wh = _warehouse(spark, warehouse_dir, name)
    wh.mart(name).overwrite(models.fact(name, columns=(*FACTS[name].columns, PART_COLUMN)))
    return wh.read_mart(name)


def fct_flight_bookings_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight fact from all rows: one row per trip departure with seven lookups."""
    return build_fact_full(spark, source_dir, FLIGHT_FACT.name)


def fct_hotel_bookings_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel fact from all rows: one row per trip check-in, nights and four lookups."""
    return build_fact_full(spark, source_dir, HOTEL_FACT.name)


def hotel_fact_in_memory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hotel fact as one lazy plan from the source tables, without storing it."""
    return SourceModels.from_parquet(spark, source_dir).fact(HOTEL_FACT.name)


def fact_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each full fact's latest business date and the watermark its next refresh uses."""
    # A full fact holds one row per grain, and every source date appears in some group,
    # so its latest business date is the latest date among the source rows.
    staging = SourceModels.from_parquet(spark, source_dir).staging
    rows = []
    for name, spec in FACTS.items():
        view = FACT_BUILDERS[name][1]
        rows.append(watermark_frame(staging[view], spec.business_date)
                    .select(F.lit(name).alias("fact_table"), "max_business_date", "watermark"))
    return rows[0].unionByName(rows[1])


FACT_WATERMARKS_SQL = """
SELECT 'fct_flight_bookings' AS fact_table, max(departure_date) AS max_business_date,
       coalesce(CAST(max(departure_date) - INTERVAL 3 DAY AS DATE), DATE '1900-01-01') AS watermark
FROM flight_bookings
UNION ALL
SELECT 'fct_hotel_bookings', max(check_in_date),
       coalesce(CAST(max(check_in_date) - INTERVAL 3 DAY AS DATE), DATE '1900-01-01')
FROM hotel_bookings
"""
