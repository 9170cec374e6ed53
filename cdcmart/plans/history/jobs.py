"""Jobs that run the history stage on all new loads and return the persisted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcmart.operators.joins import union_all
from cdcmart.plans.history.stage import (
    HISTORY,
    REJECTED_ROWS,
    append_loads,
    rejected_rows,
)
from cdcmart.schema import GENRES, LYRICS, SONGS, SOURCES, WORDS, Source, Table
from cdcmart.sources.tables import read_sources
from cdcmart.storage.audit import table_metrics
from cdcmart.storage.warehouse import Stage, Warehouse

QUARANTINED_ROWS = Table("quarantined_rows", REJECTED_ROWS.ddl)


def _append_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *sources: Source
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    append_loads(warehouse, read_sources(spark, data_dir, sources))
    return warehouse


def append_history_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update all four history tables and report the rows read, rejected and inserted per load."""
    return table_metrics(
        _append_sources(spark, data_dir, warehouse_dir, *SOURCES).audit(),
        HISTORY.name,
        rows_read="read",
        rows_rejected="rejected",
        rows_inserted="inserted",
        history_rows="stored",
    )


def history_songs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each distinct song match with its earliest load timestamp."""
    return _append_sources(spark, data_dir, warehouse_dir, SONGS).read(SONGS.history)


def history_lyrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each distinct (track, word, integer count) with its earliest load timestamp."""
    return _append_sources(spark, data_dir, warehouse_dir, LYRICS).read(LYRICS.history)


def history_words(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each distinct (stem, spelling) with its earliest load timestamp."""
    return _append_sources(spark, data_dir, warehouse_dir, WORDS).read(WORDS.history)


def history_genres(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each distinct (track, genre) with its earliest load timestamp."""
    return _append_sources(spark, data_dir, warehouse_dir, GENRES).read(GENRES.history)


def history_rejected_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with a null value or a non-integer count, across all loads."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = read_sources(spark, data_dir)
    rejected = union_all(rejected_rows(source, df) for source, df in sources.items())
    with warehouse.transaction(Stage("quarantine_rows", (QUARANTINED_ROWS,))) as tx:
        tx.replace(QUARANTINED_ROWS, rejected)
    return warehouse.read(QUARANTINED_ROWS)
