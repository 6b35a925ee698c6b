"""Scalar column functions: surrogate keys, text forms, the run clock and time helpers."""

from staryard.functions.clock import DEFAULT_ZONE, RunClock
from staryard.functions.keys import NULL_MARKER, surrogate_key, text_form
from staryard.functions.times import as_date, days_between, time_of_day

__all__ = [
    "DEFAULT_ZONE", "NULL_MARKER", "RunClock", "as_date", "days_between", "surrogate_key", "text_form", "time_of_day",
]
