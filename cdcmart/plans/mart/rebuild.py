"""Full rebuild of the star schema from history, plus reconciliation and the dashboard extract."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.keys import with_surrogate_ids
from cdcmart.plans.history.current import History, with_genre
from cdcmart.plans.mart.stages import DIMENSION_UPDATER
from cdcmart.plans.mart.views import FACT_COLUMNS_WITH_CODES, with_dimensions
from cdcmart.plans.normalize.feeds import song_states
from cdcmart.plans.normalize.stage import unknown_member
from cdcmart.schema import (
    ARTIST,
    DIMENSIONS,
    FACT,
    GENRE,
    GENRES,
    SONG,
    STAR_TABLES,
    UNKNOWN_CODE,
    WORD,
    Dimension,
    Table,
)
from cdcmart.storage.constraints import enforce_constraints
from cdcmart.storage.exports import export_folder, replace_export
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Stage, Warehouse

REBUILD_STAGE = Stage("rebuild", STAR_TABLES)
DASHBOARD_EXTRACT = Table(
    "dashboard_extract",
    "song_code string, word_code string, song_title string, artist_name string, "
    "genre_name string, word_name string, word_count bigint",
)


def _rebuild_dimension(tx: Transaction, history: History, dimension: Dimension) -> None:
    members = history.songs() if dimension is SONG else history.names(dimension)
    unknown = unknown_member(tx.spark, dimension.table).drop(dimension.label)
    members = members.join(unknown, dimension.code, "full").fillna(
        UNKNOWN_CODE, [dimension.label]
    )
    rows = with_surrogate_ids(
        members, dimension.id, [dimension.code], known_id=col(dimension.id)
    )
    tx.replace(dimension.table, rows)


def _rebuild_fact(tx: Transaction, history: History) -> None:
    def lookup_id(df: DataFrame, dimension: Dimension) -> DataFrame:
        return lookup_join(
            df, tx.read(dimension.table).drop(dimension.label), dimension.code
        )

    songs = lookup_id(
        lookup_id(lookup_id(history.songs_with_genre(), SONG), ARTIST), GENRE
    )
    facts = history.facts(songs, lookup_id(history.known_since(WORD), WORD))
    tx.replace(FACT, facts.selectExpr("*", f"{tx.batch}L AS first_batch"))


def rebuild_star(warehouse: Warehouse, history: History) -> None:
    """Atomically overwrite the dimension and fact tables if they satisfy their constraints.

    Surrogate keys are reassigned, so this cannot share a warehouse with an incremental refresh.
    """
    if warehouse.position(DIMENSION_UPDATER.stage) is not None:
        raise ValueError(
            "this star is refreshed incrementally; rebuild into another warehouse"
        )
    with warehouse.transaction(REBUILD_STAGE) as tx:
        tx.concurrently(partial(_rebuild_dimension, tx, history, d) for d in DIMENSIONS)
        _rebuild_fact(tx, history)
        # Upper-casing a valid name can produce an overlong code, which must not fail the rebuild.
        enforce_constraints(tx, STAR_TABLES, tolerated=["max_length"])


def rebuild_fact_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from all loads in one run, resolving all late-arriving keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_star(warehouse, History.from_sources(spark, data_dir))
    return with_dimensions(warehouse).select(*FACT_COLUMNS_WITH_CODES)


def reconcile_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard refresh to a rebuild; return songs with missing rows or stale genres."""
    history = History.from_sources(spark, data_dir)
    incremental_songs = (
        song_states(history)
        .groupBy("song_code")
        .agg(
            max_by("genre_code", "insert_dt").alias("incremental_genre_code"),
            F.min("insert_dt").alias("song_since"),
        )
    )
    songs = with_genre(incremental_songs, history.versions(GENRES))
    is_missing = "count_dt < greatest(song_since, word_since)"
    return (
        history.facts(songs.withColumnRenamed("genre_code", "rebuilt_genre_code"))
        .groupBy("song_code", "incremental_genre_code", "rebuilt_genre_code")
        .agg(
            expr("count(*) AS rebuilt_rows"),
            expr(f"count_if({is_missing}) AS missing_rows"),
            expr(f"sum(IF({is_missing}, word_count, 0)) AS missing_count"),
        )
        .filter("missing_rows > 0 OR incremental_genre_code != rebuilt_genre_code")
    )


def export_resolved_word_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export facts with a known genre for the dashboard, denormalised with all dimension names.

    The extract is plain Parquet in `exports/dashboard_extract` and is overwritten on each run.
    """
    history = History.from_sources(spark, data_dir)
    songs = history.resolved_songs()
    for dimension in (ARTIST, GENRE):
        songs = lookup_join(songs, history.names(dimension), dimension.code)
    warehouse = Warehouse(spark, warehouse_dir)
    extract = history.facts(songs, history.names(WORD)).select(
        *DASHBOARD_EXTRACT.columns
    )
    with warehouse.transaction(Stage("export_extract")):
        with replace_export(warehouse.folder, DASHBOARD_EXTRACT.name) as url:
            extract.write.parquet(url, mode="append")
    extract_folder = export_folder(warehouse.folder, DASHBOARD_EXTRACT.name)
    return spark.read.schema(DASHBOARD_EXTRACT.ddl).parquet(extract_folder.url())
