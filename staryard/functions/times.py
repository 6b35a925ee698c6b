"""Date and time-of-day helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Well-formed time of day, the common case: two-digit hour 00-23, minutes and seconds.
_HH_MM_SS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Other accepted forms: one-digit hour, seconds optional.
_LOOSE = r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?$"


def time_of_day(c: Column, name: str = "time") -> Column:
    """Read text as a time of day and write it as ``HH:MM:SS``.

    ``08:05:00`` stays as it is, ``8:05`` becomes ``08:05:00``, and surrounding spaces
    are ignored. NULL stays NULL. Text that is no valid time of day fails the job with
    an error naming the value, rather than turning into NULL. Well-formed values take a
    single anchored match; only other forms are picked apart.
    """
    t = F.trim(c)
    hour = F.regexp_extract(t, _LOOSE, 1)
    second = F.regexp_extract(t, _LOOSE, 4)
    loose = F.concat(F.lpad(hour, 2, "0"), F.lit(":"), F.regexp_extract(t, _LOOSE, 2), F.lit(":"),
                     F.when(second == "", F.lit("00")).otherwise(second))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(t.rlike(_HH_MM_SS), t)
            .when(t.rlike(_LOOSE) & (hour.cast("int") < 24), loose)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {name}: '"), c, F.lit("'")))
                       .cast("string")))


def as_date(c: Column, name: str = "date") -> Column:
    """Read a date or ISO ``YYYY-MM-DD`` text as a date; bad text fails the job."""
    parsed = F.try_to_date(c.cast("string"), "yyyy-MM-dd")
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {name}: '"), c.cast("string"), F.lit("'")))
                       .cast("date")))


def days_between(start: Column, end: Column) -> Column:
    """``end`` minus ``start`` in days; zero and negative kept, NULL if either is NULL."""
    return F.datediff(end, start)
