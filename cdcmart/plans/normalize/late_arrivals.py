"""Report ambiguous merges and rows dropped by the standard refresh, and backfill stale genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, when

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.versions import deduplicate_versions
from cdcmart.plans.history.current import (
    History,
    get_latest_genres,
    song_details,
    song_genres,
    song_words,
)
from cdcmart.plans.normalize.jobs import normalized, with_codes
from cdcmart.plans.normalize.stage import repair_transaction, lookup_surrogate_keys
from cdcmart.schema import (
    GENRE,
    GENRES,
    LYRICS,
    SONG,
    SONGS,
    STG_GENRES,
    T_SONGS,
    UNKNOWN_CODE,
    WORD,
    Table,
)
from cdcmart.storage.warehouse import Warehouse

GENRE_REPAIRS = Table(
    "genre_repairs",
    "song_code string, old_genre_code string, new_genre_code string, genre_dt timestamp",
)


def repair_genres(warehouse: Warehouse) -> DataFrame:
    """Update stored songs to their latest genre, and persist and return the repair records.

    The repair runs as a separate batch, so the next refresh propagates it to the songs' fact rows.
    """
    with repair_transaction(warehouse) as tx:
        stored = with_codes(tx, tx.read(T_SONGS), GENRE).selectExpr(
            "song_code", "genre_code AS old_genre_code"
        )
        stale = (
            stored.join(get_latest_genres(tx.read(STG_GENRES)), "song_code")
            .withColumnRenamed("genre_code", "new_genre_code")
            .filter("old_genre_code != new_genre_code")
        )
        tx.append(GENRE_REPAIRS, stale)
        repairs = tx.feed(GENRE_REPAIRS).select(*GENRE_REPAIRS.columns)
        if count := tx.fed_rows(GENRE_REPAIRS):
            genres = lookup_surrogate_keys(
                tx, repairs.withColumnRenamed("new_genre_code", "genre_code"), GENRE
            )
            songs = (
                tx.read(T_SONGS).drop("song_id", "genre_id").join(genres, "song_code")
            )
            tx.upsert(T_SONGS, songs, at_most=count)
    return repairs


def backfill_late_genres(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return songs whose genre arrived or changed after their latest version."""
    return repair_genres(normalized(spark, data_dir, warehouse_dir, [SONGS, GENRES]))


def resolve_song_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (artist, genre, title) candidates per load and song; several mean an ambiguous merge."""
    history = History.from_sources(spark, data_dir)
    songs = song_details(history.versions(SONGS)).withColumnRenamed(
        "insert_dt", "load_ts"
    )
    genres = deduplicate_versions(
        song_genres(history.rows(GENRES)), ["song_code", "genre_code"]
    )
    candidates = (
        lookup_join(
            songs.distinct(),
            genres,
            "song_code",
            "left",
            condition="insert_dt <= load_ts",
        )
        .fillna(UNKNOWN_CODE, ["genre_code"])
        .select("load_ts", "song_code", "artist_code", "genre_code", "song_title")
    )
    counts = candidates.groupBy("load_ts", "song_code").agg(
        F.count("*").alias("candidates")
    )
    return lookup_join(candidates, counts, ["load_ts", "song_code"])


def dropped_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts that arrived before their song or word, and when they became loadable."""
    history = History.from_sources(spark, data_dir)
    versions = song_words(history.versions(LYRICS))
    for parent in (WORD, SONG):
        versions = lookup_join(
            versions, history.known_since(parent), parent.code, "left"
        )
    no_song = expr("song_since IS NULL OR song_since > insert_dt")
    no_word = expr("word_since IS NULL OR word_since > insert_dt")
    parents_exist = expr("song_since IS NOT NULL AND word_since IS NOT NULL")
    return versions.filter(no_song | no_word).select(
        col("song_code").alias("track_id"),
        col("word_code").alias("word"),
        "word_count",
        "insert_dt",
        when(no_song & no_word, "both")
        .when(no_song, "song")
        .otherwise("word")
        .alias("missing"),
        when(parents_exist, greatest("song_since", "word_since")).alias("loadable_ts"),
    )
