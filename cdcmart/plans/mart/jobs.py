"""Jobs that incrementally process all new loads into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcmart.operators.joins import union_all
from cdcmart.plans.history.stage import append_loads
from cdcmart.plans.mart.stages import DIMENSION_UPDATER, open_mart, refresh_mart
from cdcmart.plans.mart.views import FACT_COLUMNS_WITH_CODES, with_dimensions
from cdcmart.plans.normalize.stage import LATE_KEY_STEPS, normalizer
from cdcmart.schema import DIMENSIONS, GENRES, SONGS, WORDS
from cdcmart.sources.tables import read_sources


def upsert_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the song, word, artist and genre dimensions and return their members."""
    warehouse = open_mart(spark, warehouse_dir)
    sources = read_sources(spark, data_dir, [SONGS, WORDS, GENRES])
    append_loads(warehouse, sources, [normalizer(), DIMENSION_UPDATER])
    return union_all(
        warehouse.read(dimension.table)
        .selectExpr(
            f"'{dimension.name}'", dimension.code, dimension.id, dimension.label
        )
        .toDF("dimension", "code", "member_id", "name")
        for dimension in DIMENSIONS
    )


def refresh_fact_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write only each load's changed rows to the fact table and return it with natural keys."""
    warehouse = refresh_mart(spark, data_dir, warehouse_dir)
    return with_dimensions(warehouse).select(*FACT_COLUMNS_WITH_CODES)


def refresh_with_late_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the fact table per load, deferring early-arriving lyrics and applying late genres.

    `entered_ts` is the timestamp of the load that first inserted the row into the fact table.
    """
    warehouse = refresh_mart(spark, data_dir, warehouse_dir, LATE_KEY_STEPS)
    entered_ts_expr = "timestamp_micros(first_batch) AS entered_ts"
    return with_dimensions(warehouse).selectExpr(
        *FACT_COLUMNS_WITH_CODES, entered_ts_expr
    )
