"""Shared column expressions and helpers for adding output columns to any DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from cdcmart.operators.joins import lookup_join

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that handles duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        isnull(id_column).alias("lacks_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `key` and `text` up front so a later generator does not rehash text per element."""
    return docs.select(document_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )


def deterministic_uniform(*values: Column) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is used inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def collect_at_most(df: DataFrame, limit: int) -> list[Row]:
    """Collect all rows for a bounded-size model. Raise instead of truncating above `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {', '.join(df.columns)}")
    return rows


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any column name in `df`."""
    name = "_added"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name.

    The `explode` prevents Spark from re-evaluating the struct for a downstream filter.
    """
    temp_column = unused_column_name(df)
    df = df.withColumn(temp_column, explode(array(struct)))
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def with_lookup_fields(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join on `key` to the `key` column of `lookup_df` and add the fields from `build_struct`.

    `build_struct` receives the other lookup columns as a struct, which is null for unmatched rows.
    """
    value_column = unused_column_name(df)
    join_key = f"{value_column}_key"
    values = F.struct(*lookup_df.drop("key").columns)
    lookup_df = lookup_df.select(col("key").alias(join_key), values.alias(value_column))
    joined = lookup_join(df.withColumn(join_key, key), lookup_df, join_key, "left")
    return with_struct_fields(joined, build_struct(col(value_column))).drop(
        join_key, value_column
    )
