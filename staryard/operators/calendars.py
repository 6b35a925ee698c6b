"""Calendar dimensions generated by Spark: one row per day, one row per minute.

Both are built from ``spark.range`` with Spark's date functions, so nothing is read from
disk and the row count is known from the parameters alone. That bound is what makes it
safe to broadcast them into fact lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default calendar span: whole years 2020 to 2030.
DEFAULT_FIRST_DAY = dt.date(2020, 1, 1)
DEFAULT_LAST_DAY = dt.date(2030, 12, 31)

# Day/Night split of the minute dimension: Day runs from 06:00 up to 17:59.
DAY_STARTS_HOUR = 6
NIGHT_STARTS_HOUR = 18

DATE_COLUMNS = ["date_id", "date_actual", "day_of_week", "day_name", "week_of_year", "month_actual",
                "month_name", "month_name_abbreviated", "quarter_actual", "year_actual", "weekend_indr"]
TIME_COLUMNS = ["time_id", "time_actual", "hour", "minute", "day_night"]


def date_dimension(spark: SparkSession, first_day: dt.date = DEFAULT_FIRST_DAY,
                   last_day: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day`` inclusive.

    ``date_id`` is ``YYYYMMDD``; ``day_of_week`` runs from Monday = 1 to Sunday = 7;
    ``week_of_year`` is the ISO week, paired with the calendar year; the weekend is
    Saturday and Sunday. Names are English.
    """
    if last_day < first_day:
        raise ValueError("last_day is before first_day")
    n_days = (last_day - first_day).days + 1
    d = F.date_add(F.lit(first_day), F.col("id").cast("int"))
    base = spark.range(0, n_days, 1, 1).select(d.alias("date_actual"))
    dow = F.weekday("date_actual") + 1
    return base.select(
        (F.year("date_actual") * 10000 + F.month("date_actual") * 100 + F.dayofmonth("date_actual"))
        .cast("int").alias("date_id"),
        F.col("date_actual"),
        dow.cast("int").alias("day_of_week"),
        F.date_format("date_actual", "EEEE").alias("day_name"),
        F.weekofyear("date_actual").cast("int").alias("week_of_year"),
        F.month("date_actual").cast("int").alias("month_actual"),
        F.date_format("date_actual", "MMMM").alias("month_name"),
        F.date_format("date_actual", "MMM").alias("month_name_abbreviated"),
        F.quarter("date_actual").cast("int").alias("quarter_actual"),
        F.year("date_actual").cast("int").alias("year_actual"),
        (dow >= 6).alias("weekend_indr"),
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (1,440 rows).

    ``time_id`` is ``HHMM`` as an integer (805 for 08:05), ``time_actual`` the text
    ``HH:MM:00``, and ``day_night`` is ``Day`` from 06:00 to 17:59, else ``Night``.
    """
    m = spark.range(0, 24 * 60, 1, 1)
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return m.select(
        (hour * 100 + minute).cast("int").alias("time_id"),
        F.format_string("%02d:%02d:00", hour, minute).alias("time_actual"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.when((hour >= DAY_STARTS_HOUR) & (hour < NIGHT_STARTS_HOUR), F.lit("Day"))
        .otherwise(F.lit("Night")).alias("day_night"),
    )
