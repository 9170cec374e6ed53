"""Jobs that run the history and normalisation stages for all new loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cdcmart.operators.joins import broadcast_if_small, lookup_join
from cdcmart.plans.history.stage import append_loads
from cdcmart.plans.normalize.stage import (
    NORMALIZE_STAGE,
    STANDARD_STEPS,
    seed_unknown_members,
    merge_members,
    normalizer,
)
from cdcmart.schema import (
    ARTIST,
    DIMENSIONS,
    GENRE,
    GENRES,
    LYRICS,
    MEMBER_DIMENSIONS,
    SONG,
    SONGS,
    SOURCES,
    T_LYRICS,
    T_SONGS,
    WORD,
    WORDS,
    Dimension,
    Source,
)
from cdcmart.sources.tables import read_sources
from cdcmart.storage.audit import table_metrics
from cdcmart.storage.snapshot import Snapshot
from cdcmart.storage.warehouse import Step, Warehouse


def normalized(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    sources: Sequence[Source],
    steps: Sequence[Step] = STANDARD_STEPS,
) -> Warehouse:
    """Merge new loads from `sources` into the normalised tables and return the warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    seed_unknown_members(warehouse, [dimension.normalized for dimension in DIMENSIONS])
    append_loads(warehouse, read_sources(spark, data_dir, sources), [normalizer(steps)])
    return warehouse


def with_codes(snapshot: Snapshot, df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Add each dimension's natural key (code) by joining on its surrogate key."""
    for dimension in dimensions:
        codes = snapshot.read(dimension.normalized).select(dimension.id, dimension.code)
        if dimension in MEMBER_DIMENSIONS:
            codes = broadcast_if_small(codes, snapshot.row_count(dimension.normalized))
        df = lookup_join(df, codes, dimension.id)
    return df


def _normalize_and_read_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, member: Dimension
) -> DataFrame:
    warehouse = normalized(
        spark, data_dir, warehouse_dir, [member.source], [merge_members]
    )
    return warehouse.read(member.normalized).select(
        member.code, member.id, member.label
    )


def normalize_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the five normalised tables and report inserted and matched key counts per load."""
    return table_metrics(
        normalized(spark, data_dir, warehouse_dir, SOURCES).audit(),
        NORMALIZE_STAGE.name,
        rows_inserted="inserted",
        rows_matched="matched",
        table_rows="stored",
    )


def normalize_words(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one row per stem, with a stable id and its latest spelling."""
    return _normalize_and_read_members(spark, data_dir, warehouse_dir, WORD)


def normalize_artists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one row per case-insensitive artist name, with a stable id and canonical name."""
    return _normalize_and_read_members(spark, data_dir, warehouse_dir, ARTIST)


def normalize_genres(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one row per case-insensitive genre name, with a stable id and canonical name."""
    return _normalize_and_read_members(spark, data_dir, warehouse_dir, GENRE)


def normalize_songs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one row per track, with a stable id and its title, artist and genre."""
    warehouse = normalized(spark, data_dir, warehouse_dir, [SONGS, GENRES])
    return with_codes(warehouse, warehouse.read(T_SONGS), ARTIST, GENRE).select(
        "song_code", "song_id", "artist_code", "genre_code", "song_title"
    )


def normalize_lyrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one count per song and word, dropping rows with an unresolved key at load time."""
    warehouse = normalized(spark, data_dir, warehouse_dir, [SONGS, WORDS, LYRICS])
    # Join songs first so that the shuffle carries word ids without their codes.
    return with_codes(warehouse, warehouse.read(T_LYRICS), SONG, WORD).select(
        "song_code", "word_code", "word_count"
    )
