"""Approximate load profiling using sketches that can be merged across tasks and loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from cdcmart.functions.times import timestamp_from_micros
from cdcmart.operators.heavy_hitters import heavy_hitters
from cdcmart.plans.history.current import History
from cdcmart.plans.history.stage import accepted_rows
from cdcmart.plans.quality.source_checks import profile_columns
from cdcmart.schema import LYRICS, Source, Table
from cdcmart.sources.tables import read_table
from cdcmart.storage.receipts import DeliveryTracker
from cdcmart.storage.warehouse import Stage, Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
FREQUENT_WORD_SHARE = 0.001

WORD_SKETCHES = Table(
    "word_track_sketches", "load_ts timestamp, word string, tracks binary"
)
SKETCH_STAGE = Stage("sketch_words", (WORD_SKETCHES,))


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first so empty strings are not ignored."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)


def sketch_new_loads(warehouse: Warehouse, lyrics: DataFrame) -> None:
    """Store an HLL sketch of each word's tracks for every unprocessed load."""
    if new_loads := DeliveryTracker(
        warehouse, SKETCH_STAGE, {LYRICS.name: lyrics}
    ).accept_new():
        sketches = (
            accepted_rows(
                LYRICS,
                lyrics.filter(col("load_ts") >= timestamp_from_micros(new_loads[0])),
            )
            .groupBy(col("insert_dt").alias("load_ts"), "word")
            .agg(_distinct_sketch("track_id").alias("tracks"))
        )
        with warehouse.transaction(SKETCH_STAGE, new_loads[-1]) as tx:
            tx.append(WORD_SKETCHES, sketches)


def approx_tracks_per_word(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct track count per word across all loads, sketching only new loads."""
    warehouse = Warehouse(spark, warehouse_dir)
    sketch_new_loads(warehouse, read_table(spark, data_dir, LYRICS.delivered))
    estimate = hll_sketch_estimate(hll_union_agg("tracks"))
    return warehouse.read(WORD_SKETCHES).groupBy("word").agg(estimate.alias("tracks"))


def _cardinality_metrics(source: Source, column: str) -> list[Column]:
    return [
        count(column).alias("filled_values"),
        hll_sketch_estimate(_distinct_sketch(column)).alias("distinct_values"),
    ]


def approx_source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null counts and approximate distinct counts per source, load and column."""
    return profile_columns(spark, data_dir, _cardinality_metrics)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each load's heavy hitters: words in roughly 0.1% or more of its valid lyrics rows."""
    lyrics = History.from_sources(spark, data_dir).rows(LYRICS)
    words = lyrics.selectExpr("unix_micros(insert_dt) AS grp", "word AS item")
    return heavy_hitters(words, FREQUENT_WORD_SHARE).selectExpr(
        "timestamp_micros(grp) AS load_ts",
        "item AS word",
        "frequency",
        "group_rows AS load_rows",
    )
