"""Reading dates from text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staryard.functions.times import as_date


def test_iso_text_and_null_become_dates(spark):
    frame = spark.createDataFrame([("2024-02-29",), (None,), ("0999-01-01",)], "day string")
    assert [r[0] for r in frame.select(as_date(F.col("day"))).collect()] == [dt.date(2024, 2, 29), None, dt.date(999, 1, 1)]
    assert spark.range(1).select(as_date(F.lit(dt.date(2020, 1, 2)))).first()[0] == dt.date(2020, 1, 2)


@pytest.mark.parametrize("text", ["2023-02-29", "29.02.2024", "", "soon"])
def test_bad_text_fails_the_job(spark, text):
    with pytest.raises(Exception, match="invalid due date"):
        spark.createDataFrame([(text,)], "day string").select(as_date(F.col("day"), "due date")).collect()
