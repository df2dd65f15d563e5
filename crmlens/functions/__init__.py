"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from crmlens.functions.text import WHITESPACE, normalize_email_col, normalize_phone_col
from crmlens.functions.time import (
    MICROS_PER_DAY,
    days_between,
    epoch_micros,
    floor_days,
    ntz_literal,
)

__all__ = [
    "WHITESPACE",
    "MICROS_PER_DAY",
    "normalize_email_col",
    "normalize_phone_col",
    "days_between",
    "epoch_micros",
    "floor_days",
    "ntz_literal",
]
