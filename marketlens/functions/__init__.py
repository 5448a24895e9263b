"""Column expressions shared by every job: text, timestamps and exact numbers.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from marketlens.functions.numbers import (
    exact_mean,
    exact_ratio,
    paid,
    round_money,
    sum_or_zero,
)
from marketlens.functions.text import normalize_label, strip_space
from marketlens.functions.timestamps import (
    calendar_days,
    floor_days,
    parse_timestamp,
    valid_timestamp_text,
    year_month,
)

__all__ = [
    "calendar_days",
    "exact_mean",
    "exact_ratio",
    "floor_days",
    "normalize_label",
    "paid",
    "parse_timestamp",
    "round_money",
    "strip_space",
    "sum_or_zero",
    "valid_timestamp_text",
    "year_month",
]
