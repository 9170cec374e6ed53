"""Merge (upsert) operations expressed as DataFrame transformations.

A merge yields *changes*: the new rows, each with a `before` struct of the values that it replaces,
or a null `before` if its key is new. Stored changes serve as both the table and its change feed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from cdcmart.operators.layout import repartition_with_salt, grouping_columns

# Computes a matched row's new value from the stored and incoming values.
Combine = Callable[[Column, Column], Column]


def keep_stored(stored: Column, incoming: Column) -> Column:
    return stored


def find_new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    date_column: str | None = None,
    cluster_key: Sequence[str] = (),
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct `incoming` rows that are not in `stored`, using null-safe equality.

    One aggregation replaces a distinct and an anti join, so nothing is sorted. Rows are
    deduplicated before the shuffle unless `cluster_key` is set, in which case they first go through
    `repartition_with_salt` with the optional `skewed_keys`.
    `date_column` must be non-null and is not compared; each row keeps its earliest value.
    """
    columns = [column for column in incoming.columns if column != date_column]
    combined = incoming.selectExpr(*columns, f"{date_column or 'true'} AS _offered")
    combined = combined.union(stored.selectExpr(*columns, "NULL"))
    if cluster_key:
        combined = repartition_with_salt(combined, cluster_key, skewed_keys)
    new_rows = (
        combined.groupBy(*grouping_columns(combined, columns))
        .agg(
            expr("min(_offered) AS _offered"),
            expr("bool_or(_offered IS NULL) AS _stored"),
        )
        .filter("NOT _stored")
    )
    return new_rows.selectExpr(
        *columns, *([f"_offered AS {date_column}"] if date_column else [])
    )


def match(
    incoming: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
    combine: Mapping[str, Combine] | None = None,
) -> DataFrame:
    """Compute an upsert by adding the matching stored values to each incoming row as `before`.

    Both sides must have one row per key. An incoming value replaces the stored one unless `combine`
    has a rule for its column.
    """
    value_fields = ", ".join(
        column for column in stored.columns if column not in key_columns
    )
    matched = incoming.join(
        stored.selectExpr(*key_columns, f"struct({value_fields}) AS before"),
        list(key_columns),
        "left",
    )
    for column, rule in (combine or {}).items():
        combined = rule(col(f"before.{column}"), col(column))
        matched = matched.withColumn(
            column, when(isnull("before"), col(column)).otherwise(combined)
        )
    return matched


def is_new_or_changed(value_columns: Sequence[str]) -> Column:
    """Return a predicate for rows that are new or differ from `before` in any value column."""
    differences = [f"NOT ({column} <=> before.{column})" for column in value_columns]
    return expr(" OR ".join(["before IS NULL", *differences]))


def change_feed(
    changes: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Expand changes into `insert` rows and pairs of `update_pre` and `update_post` rows."""
    change_types = "explode(IF(before IS NULL, array('insert'), array('update_pre', 'update_post')))"
    images = [
        f"IF(change_type = 'update_pre', before.{c}, {c}) AS {c}" for c in value_columns
    ]
    return (
        changes.filter(is_new_or_changed(value_columns))
        .selectExpr("*", f"{change_types} AS change_type")
        .selectExpr(*key_columns, "change_type", *images)
    )
