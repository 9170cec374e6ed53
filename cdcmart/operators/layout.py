"""Salted partitioning for long, narrow tables, such as one row per song and word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, octet_length

SALT = "_slice"
ID_SALT_BUCKETS = 8
ROWS_PER_SALT_BUCKET = 100_000


def find_skewed_keys(
    keys: DataFrame, rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the keys with more than `rows_per_bucket` rows, and the salt bucket count for each."""
    bucket_count = expr(f"ceil(count(*) / {rows_per_bucket}) AS _slices")
    return keys.groupBy(*keys.columns).agg(bucket_count).filter("_slices > 1")


def repartition_with_salt(
    df: DataFrame, key_columns: Sequence[str], skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Shuffle once for all aggregations and windows whose `grouping_columns` include `key_columns`.

    `key_columns` names an entity, such as a song, and a word or its id. An entity's rows are
    co-located so that its column compresses well, but salted so that a very large entity is spread
    over several tasks. Words are salted by length, because rows of the same shape compress best. If
    `skewed_keys` (from `find_skewed_keys`) is given, only those entities are salted, by word hash.

    There is no map-side aggregation: when nearly every key in a task is unique, it would only fill
    the task's memory and spill.
    """
    entity_column, word_column = key_columns
    if skewed_keys is not None:
        salt = expr(f"pmod(hash({word_column}), coalesce(_slices, 1)) AS {SALT}")
        salted = df.join(broadcast(skewed_keys), entity_column, "left").select(
            *df.columns, salt
        )
        return salted.repartition(entity_column, SALT)
    is_string = dict(df.dtypes)[word_column] == "string"
    salt = (
        octet_length(word_column)
        if is_string
        else expr(f"pmod(hash({word_column}), {ID_SALT_BUCKETS})")
    )
    return df.repartition(entity_column, salt).withColumn(SALT, salt)


def grouping_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return `columns`, plus the salt column if present.

    The groups are unchanged, but including the salt avoids a shuffle after `repartition_with_salt`.
    """
    return [*columns, SALT] if SALT in df.columns else list(columns)
