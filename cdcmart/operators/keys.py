"""Deterministic surrogate keys, assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cdcmart.scratch import materialize

ID_STRIPES = 4096


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition.

    This is the lower 33 bits of `monotonically_increasing_id`.
    """
    return monotonically_increasing_id() % (1 << 33)


def with_surrogate_ids(
    df: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    known_id: Column,
    last_id: int = 0,
) -> DataFrame:
    """Assign each key its `known_id` or, where that is null, a unique id above `last_id`.

    Keys are hashed into stripes that are numbered independently and interleave their ids. This
    takes a single pass and, like a database sequence, may leave gaps.
    """
    stripe = expr(f"pmod(xxhash64({', '.join(key_columns)}), {ID_STRIPES})")
    row_number = F.row_number().over(
        Window.partitionBy(stripe).orderBy(known_id.isNotNull(), *key_columns)
    )
    new_id = (row_number - 1).cast("bigint") * ID_STRIPES + stripe + (last_id + 1)
    return df.withColumn(id_column, coalesce(known_id, new_id))


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], number_column: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Return `df` with consecutive row numbers, and its row count. `order_by` must have no ties.

    Each range partition is sorted and numbered by its own task. Only the partition sizes are
    collected, to compute each partition's starting offset.
    """
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    sizes = dict(indexed.groupBy("_range").count().collect())
    partition_ids = range(max(sizes, default=0))
    offsets = accumulate((sizes.get(i, 0) for i in partition_ids), initial=start)
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place"
    )
    return indexed.withColumn(number_column, row_number).drop("_range", "_place"), sum(
        sizes.values()
    )
