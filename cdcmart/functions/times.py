"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def timestamp_from_micros(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp column."""
    return expr(f"timestamp_micros({micros:d}L)")


def _floored_micros(column: str, step_micros: int) -> str:
    return f"(unix_micros({column}) - pmod(unix_micros({column}), {step_micros}))"


def utc_hour(column: str) -> Column:
    return expr(f"timestamp_micros({_floored_micros(column, HOUR_MICROS)})")


def utc_date(column: str) -> Column:
    epoch_days = f"{_floored_micros(column, DAY_MICROS)} DIV {DAY_MICROS}"
    return expr(f"date_from_unix_date(CAST({epoch_days} AS int))")
