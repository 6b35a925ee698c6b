"""Check semantics on rows built by the test, and the concurrent step runner."""

from __future__ import annotations

import pytest

from staryard.operators.quality import (DataQualityError, accepted_values, enforce, not_null, relationships,
                                        run_checks, unique)
from staryard.session import run_concurrently


def test_each_check_counts_what_it_declares(spark):
    child = spark.createDataFrame(
        [(1, "a", "Day"), (2, "a", "Night"), (3, None, "Dusk"), (None, "b", "Dusk"), (5, "zz", None), (5, "zz", "Day")],
        "id int, ref string, label string")
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    report = run_checks({"child": child, "parent": parent}, [
        not_null("child", "id"), not_null("child", "ref"), unique("child", "id"), unique("child", "ref"),
        relationships("child", "ref", "parent", "key"), accepted_values("child", "label", ["Day", "Night"]),
        unique("parent", "key"),
    ]).collect()
    got = {(r["table_name"], r["column_name"], r["check_name"]): (r["failures"], r["passed"]) for r in report}
    assert got == {
        ("child", "id", "not_null"): (1, False),
        ("child", "ref", "not_null"): (1, False),
        ("child", "id", "unique"): (1, False),          # 5 repeats; NULL is ignored
        ("child", "ref", "unique"): (2, False),         # a and zz repeat
        ("child", "ref", "relationships"): (2, False),  # both zz rows; NULL passes
        ("child", "label", "accepted_values"): (1, False),  # Dusk, counted once; NULL passes
        ("parent", "key", "unique"): (1, False),
    }


def test_empty_tables_pass(spark):
    empty = spark.createDataFrame([], "id int")
    report = run_checks({"t": empty}, [not_null("t", "id"), unique("t", "id")]).collect()
    assert all(r["passed"] and r["failures"] == 0 for r in report)


def test_enforce_raises_after_a_failed_check(spark):
    df = spark.createDataFrame([(None,)], "id int")
    rows = run_checks({"t": df}, [not_null("t", "id")]).collect()
    with pytest.raises(DataQualityError, match="t.id not_null"):
        enforce(rows)


def test_run_concurrently_returns_every_result_and_raises_on_any_failure():
    assert run_concurrently({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}

    def boom():
        raise ValueError("broken table")

    with pytest.raises(RuntimeError, match="broken table"):
        run_concurrently({"ok": lambda: 1, "bad": boom})
