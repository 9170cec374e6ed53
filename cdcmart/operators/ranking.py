"""Top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[str | Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark plans a filter on `row_number` as a group limit before the shuffle, so even a skewed group
    shuffles at most `k` rows per map task.
    """
    rank = row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= k)


def top_overall(
    df: DataFrame, order_by: Sequence[str | Column], k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. The unpartitioned window only runs on those rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(rank_column, rank)
