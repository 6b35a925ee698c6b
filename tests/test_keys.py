"""Surrogate keys, text forms and time-of-day parsing."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.functions.keys import NULL_MARKER, surrogate_key, text_form
from staryard.functions.times import time_of_day

# Published digests of known key texts.
VECTORS = [
    ("1-Ana-Silva-BR", "2265bda1081fe7706489d7fe02041fdc"),
    (f"2-Bo-{NULL_MARKER}-NA", "6a53c5167a697c54b8517493806071a8"),
    (f"11-{NULL_MARKER}-Beta Air", "6890f6a864040d0b3e46cc0eafac3199"),
    ("AAA-North Field-Northton-1-103.5", "db75da9c750976257127071fc763c230"),
    ("1-2024-01-10-08:05:00-FL1", "f428605f571be235b4f17555b66ece1c"),
    ("1-2024-02-28-2024-03-01", "28ddfad0a02158f1f10b14b936109397"),
    ("a-b-c", "7b193b3d33184464106f41ddf733783b"),
]


def test_vectors_are_md5_of_their_text():
    for text, digest in VECTORS:
        assert hashlib.md5(text.encode()).hexdigest() == digest


def test_surrogate_keys_match_vectors(spark):
    rows = [
        (1, "Ana", "Silva", "BR", None, None, None),
        (2, "Bo", None, "NA", None, None, None),
    ]
    schema = "id bigint, a string, b string, c string, lat double, lon double, d date"
    df = spark.createDataFrame(rows, schema)
    keys = [r[0] for r in df.select(surrogate_key(df, ["id", "a", "b", "c"])).orderBy("id").collect()]
    assert keys == [VECTORS[0][1], VECTORS[1][1]]

    airline = spark.createDataFrame([(11, None, "Beta Air")], "id bigint, icao string, name string")
    assert airline.select(surrogate_key(airline, ["id", "icao", "name"])).first()[0] == VECTORS[2][1]

    airport = spark.createDataFrame([("AAA", "North Field", "Northton", 1.0, 103.5)],
                                    "id string, n string, c string, lat double, lon double")
    assert airport.select(surrogate_key(airport, ["id", "n", "c", "lat", "lon"])).first()[0] == VECTORS[3][1]

    flight = spark.createDataFrame([(1, dt.date(2024, 1, 10), "08:05:00", "FL1")],
                                   "t bigint, d date, tm string, f string")
    assert flight.select(surrogate_key(flight, ["t", "d", "tm", "f"])).first()[0] == VECTORS[4][1]

    stay = spark.createDataFrame([(1, dt.date(2024, 2, 28), dt.date(2024, 3, 1))], "t bigint, i date, o date")
    assert stay.select(surrogate_key(stay, ["t", "i", "o"])).first()[0] == VECTORS[5][1]


def test_joined_text_collides_by_design(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "x string, y string")
    keys = {r[0] for r in df.select(surrogate_key(df, ["x", "y"])).collect()}
    assert keys == {VECTORS[6][1]}


def expected_double_text(x: float) -> str:
    """Reference rule, brute force in Python: shortest round-trip digits, plain in range."""
    if x == 0:
        return "-0" if math.copysign(1.0, x) < 0 else "0"
    d = Decimal(repr(x))
    if 1e-4 <= abs(x) < 1e15:
        text = format(d, "f")
        return text.rstrip("0").rstrip(".") if "." in text else text
    sign, digits, exp = d.as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exp += 1
    exponent = exp + len(digits) - 1
    mantissa = str(digits[0]) + ("." + "".join(map(str, digits[1:])) if len(digits) > 1 else "")
    return f"{'-' if sign else ''}{mantissa}e{'-' if exponent < 0 else '+'}{abs(exponent):02d}"


def test_double_text_form_brute_force(spark):
    rnd = random.Random(11)
    values = [1.0, -6.125, 103.5, 0.00042, 1e-4, 9.99e-4, 1e7, 1.5e14, 123456789.125, 0.1 + 0.2, 2e-3,
              -0.0, 0.0, 90.0, -180.0, 1e15, 1e-5, 1.2345e20]
    values += [round(rnd.uniform(-180, 180), rnd.randint(0, 12)) for _ in range(300)]
    values += [rnd.uniform(-1, 1) * 10 ** rnd.randint(-4, 14) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", text_form(F.col("x"), T.DoubleType()).alias("t")).collect()
    for row in got:
        want = expected_double_text(row["x"])
        assert row["t"] == want, (row["x"], row["t"], want)


def test_time_of_day(spark):
    df = spark.createDataFrame([("08:05:00",), ("8:05",), (" 23:59:30 ",), (None,)], "t string")
    assert [r[0] for r in df.select(time_of_day(F.col("t"))).collect()] == ["08:05:00", "08:05:00", "23:59:30", None]


@pytest.mark.parametrize("bad", ["24:00:00", "08:5:00", "ab:cd", "08:05:00:00", "", "-1:05", "08:60"])
def test_time_of_day_rejects_bad_text(spark, bad):
    with pytest.raises(Exception, match="invalid"):
        spark.createDataFrame([(bad,)], "t string").select(time_of_day(F.col("t"), "departure_time")).collect()


def test_double_text_form_property(spark):
    """Random doubles from the whole range, checked in one job against the Python rule."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    drawn = []

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.floats(allow_nan=False, allow_infinity=False, width=64))
    def collect(x):
        drawn.append(x)

    collect()
    df = spark.createDataFrame([(v,) for v in drawn], "x double")
    for row in df.select("x", text_form(F.col("x"), T.DoubleType()).alias("t")).collect():
        assert row["t"] == expected_double_text(row["x"]), row["x"]
