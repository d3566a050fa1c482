"""Column helpers for strict text parsing.

Every helper returns a Column that is null when the text does not fit, so that
callers can split rows into valid rows and rejects without any exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional leading minus, digits only, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"

# Largest magnitude of epoch seconds that fits a microsecond timestamp with room for window sizes and delays of a year.
MAX_EPOCH_SECONDS = 9_223_372_036_854 - 366 * 86_400


def strict_long(text: Column) -> Column:
    """``text`` as a bigint if it is a plain base-10 integer within 64-bit range, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as an int if it is a plain base-10 integer within 32-bit range, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def digits_int(text: Column) -> Column:
    """``text`` as an int if it is digits only (no sign, no spaces), else null."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null where the value cannot be represented."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def field(parts: Column, index: int) -> Column:
    """0-based element of a split array, null when out of range (never throws)."""
    return F.get(parts, index)


def drop_one_trailing_cr(text: Column) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
