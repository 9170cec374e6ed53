"""Validation and projection expressions for raw string values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide, when

from cdcmart.schema import FIELDS, Source

# A count is an optional sign and up to 18 digits, so it always fits a 64-bit integer.
COUNT_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def is_count(column: str) -> Column:
    """Check whether a string is a valid count. Most are a single digit and skip the regex."""
    is_digit = expr(
        f"octet_length({column}) = 1 AND {column} >= '0' AND {column} <= '9'"
    )
    return is_digit | col(column).rlike(COUNT_PATTERN)


def is_complete(source: Source) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in source.columns))


def is_valid(source: Source) -> Column:
    """Check whether a raw row conforms to the history table's schema. Never returns null."""
    if source.count_column:
        return is_complete(source) & is_count(source.count_column)
    return is_complete(source)


def to_positional_fields(columns: Sequence[str]) -> list[Column]:
    """Cast the columns to strings aliased `field_1` to `field_6`, padding with nulls."""
    return [
        expr(f"CAST({column} AS string) AS {field}")
        for column, field in zip_longest(columns, FIELDS, fillvalue="NULL")
    ]


def safe_ratio(numerator: str | Column, denominator: str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(col(denominator) > 0, try_divide(numerator, denominator))
