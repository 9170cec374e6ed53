"""Row versioning across a series of full loads.

Windows and collected arrays operate on the *dates* or distinct values of a key, never on its raw
source rows, so duplicate rows do not increase their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, bit_or, expr, isnull, lag, struct

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.layout import repartition_with_salt, grouping_columns


def deduplicate_versions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `columns`, keeping the earliest `insert_dt`."""
    return df.groupBy(*columns).agg(expr("min(insert_dt) AS insert_dt"))


def get_latest_versions(
    versions: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the latest `values` and `insert_dt` per key, breaking ties by the smallest values."""
    latest_sql = (
        f"min(struct(-unix_micros(insert_dt) AS age, {', '.join(values)})) AS best"
    )
    return (
        versions.groupBy(*key)
        .agg(expr(latest_sql))
        .selectExpr(
            *key,
            *[f"best.{v}" for v in values],
            "timestamp_micros(-best.age) insert_dt",
        )
    )


def with_previous(
    df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add the previous `values` as a `before` struct. Expects one row per key and `insert_dt`."""
    window = Window.partitionBy(*key).orderBy("insert_dt")
    return df.withColumn("before", lag(struct(*values)).over(window))


def with_intervals(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert versions to a slowly changing dimension (SCD) type 2 table.

    Adds `version_no`, `valid_from`, an exclusive `valid_to` and `is_current`. Versions with the
    same key and date share all four. Most keys have a single date, so only the others are joined.
    """
    changed_keys = (
        versions.groupBy(*key)
        .agg(expr("sort_array(collect_set(insert_dt)) AS dates"))
        .filter("size(dates) > 1")
    )
    return (
        lookup_join(versions, changed_keys, key, "left")
        .withColumn(
            "version_no", expr("coalesce(int(array_position(dates, insert_dt)), 1)")
        )
        .selectExpr(
            "*", "insert_dt AS valid_from", "get(dates, version_no) AS valid_to"
        )
        .withColumn("is_current", isnull("valid_to"))
        .drop("insert_dt", "dates")
    )


def _timestamps(loads: Sequence[int]) -> str:
    timestamps = ", ".join(f"timestamp_micros({load:d}L)" for load in loads)
    return f"CAST(array({timestamps}) AS array<timestamp>)"


def _presence_bitmaps(
    df: DataFrame, columns: Sequence[str], loads: Sequence[int]
) -> DataFrame:
    """Return each distinct row with its `first_dt` and a bitmap of the `loads` that contain it.

    Bitmaps use Spark's fixed-width hash aggregation, whereas a set of dates would force a sort.
    """
    bitmap_words = [
        f"bit_or(IF(load_no DIV 64 = {word}, shiftleft(1L, load_no % 64), 0))"
        for word in range(len(loads) // 64 + 1)
    ]
    return (
        df.selectExpr(
            "*", f"int(array_position({_timestamps(loads)}, insert_dt)) - 1 AS load_no"
        )
        .groupBy(*columns)
        .agg(
            expr("min(insert_dt) AS first_dt"),
            expr(f"array({', '.join(bitmap_words)}) AS bits"),
        )
    )


def _is_present(load_no: str, bitmap: str = "bits") -> str:
    return f"(getbit({bitmap}[int(({load_no}) / 64)], pmod({load_no}, 64)) = 1)"


def diff_snapshots(
    df: DataFrame, columns: Sequence[str], loads: Sequence[int]
) -> DataFrame:
    """Return the rows added, removed or re-added by each load.

    `loads` holds epoch microseconds in ascending order. All consecutive pairs of loads are compared
    in a single shuffle.
    """
    return (
        _presence_bitmaps(df, columns, loads)
        .selectExpr("*", f"posexplode({_timestamps(loads)}) AS (load_no, load_ts)")
        .filter(
            f"load_no > 0 AND {_is_present('load_no')} != {_is_present('load_no - 1')}"
        )
        .selectExpr(
            "load_ts",
            *columns,
            f"""CASE WHEN NOT {_is_present("load_no")} THEN 'removed'
                     WHEN first_dt < load_ts THEN 'returned'
                     ELSE 'added' END AS change_type""",
        )
    )


def value_set_changes(
    df: DataFrame, key: Sequence[str], value: str, loads: Sequence[int]
) -> DataFrame:
    """Return a key's values for each load where its value set changed since the key last appeared.

    Sets are compared in a single shuffle without being collected: a set changes whenever one of its
    values is added or removed. A value present in every load that has its key triggers no change.
    """
    df = repartition_with_salt(df, key)
    key_window = Window.partitionBy(*grouping_columns(df, key))
    word_indices = range(len(loads) // 64 + 1)

    def bit_or_over_key(masks: Sequence[str]) -> Column:
        return array(*[bit_or(expr(mask)).over(key_window) for mask in masks])

    key_loads = (
        f"filter(sequence(0, {len(loads) - 1}), i -> {_is_present('i', 'key_bits')})"
    )
    presence_changed = f"{_is_present('i')} != {_is_present('get(appearances, n - 1)')}"
    change_masks = [
        f"""coalesce(aggregate(turns, 0L,
            (mask, i) -> mask | IF(i DIV 64 = {word}, shiftleft(1L, i % 64), 0L)), 0L)"""
        for word in word_indices
    ]
    should_emit = (
        f"ts = first_dt OR {_is_present('i')} AND {_is_present('i', 'change_bits')}"
    )
    is_unchanged = " AND ".join(f"change_bits[{word}] = 0" for word in word_indices)
    change_times = f"filter({_timestamps(loads)}, (ts, i) -> {should_emit})"
    return (
        _presence_bitmaps(df, grouping_columns(df, [*key, value]), loads)
        .withColumn(
            "key_bits", bit_or_over_key([f"bits[{word}]" for word in word_indices])
        )
        .withColumn("appearances", expr(f"IF(bits = key_bits, NULL, {key_loads})"))
        .withColumn("turns", expr(f"filter(appearances, (i, n) -> {presence_changed})"))
        .withColumn("change_bits", bit_or_over_key(change_masks))
        .withColumn(
            "insert_dt",
            expr(f"explode(IF({is_unchanged}, array(first_dt), {change_times}))"),
        )
        .select(*key, "insert_dt", value)
    )
