"""Maintain per-song state from two streams, regardless of arrival order."""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, least, when

from cdcmart.operators.joins import union_all
from cdcmart.operators.merge import find_new_rows
from cdcmart.plans.history.stage import REJECTED_ROWS, accepted_rows
from cdcmart.plans.normalize.stage import get_affected_songs
from cdcmart.schema import GENRES, LYRICS, SONGS, STG_GENRES, STG_SONGS, Table
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Stage, Warehouse
from cdcmart.streaming.history import merge_sources, stream_sources
from cdcmart.streaming.runner import Sink, row_count_if_small

CURRENT_SONGS = Table(
    "current_songs",
    "song_code string, artist_code string, song_title string, genre_code string, "
    "version_dt timestamp",
    ("song_code",),
)
TRACK_WORDS = Table("track_words", "track_id string, word string")
TRACK_ARRIVALS = Table(
    "track_arrivals",
    "track_id string, lyrics_ts timestamp, song_ts timestamp, status string, words bigint",
    ("track_id",),
)


def _upsert_songs(tx: Transaction, rows: DataFrame) -> None:
    merge_sources(tx, rows, [SONGS, GENRES])
    songs_df, max_rows = get_affected_songs(tx)
    if max_rows:
        tx.upsert(CURRENT_SONGS, songs_df, at_most=max_rows)


def _update_track_arrivals(tx: Transaction, rows: DataFrame) -> None:
    # Each row has nulls in the other source's columns, so validation also splits rows by source.
    lyrics_df = accepted_rows(LYRICS, rows)
    songs_df = accepted_rows(SONGS, rows)
    track_words_df = lyrics_df.select(*TRACK_WORDS.columns)
    max_rows = row_count_if_small(tx, TRACK_WORDS, rows)
    tx.append(
        TRACK_WORDS,
        find_new_rows(
            track_words_df, tx.read_narrowed(TRACK_WORDS, track_words_df, max_rows)
        ),
    )
    updates_df = union_all(
        [
            lyrics_df.selectExpr("track_id", "insert_dt AS lyrics_ts"),
            songs_df.selectExpr("msd_track_id AS track_id", "insert_dt AS song_ts"),
            tx.feed(TRACK_WORDS),
        ]
    )
    tracks_df = updates_df.groupBy("track_id").agg(
        F.min("lyrics_ts").alias("lyrics_ts"),
        F.min("song_ts").alias("song_ts"),
        count("word").alias("words"),
    )
    merge_functions = {"lyrics_ts": least, "song_ts": least, "words": add}
    status = (
        when(isnull("song_ts"), "waiting")
        .when(col("song_ts") > col("lyrics_ts"), "late")
        .otherwise("on_time")
    )
    changes_df = tx.match(
        TRACK_ARRIVALS, tracks_df, merge_functions, max_rows
    ).withColumn("status", status)
    tx.log.count(
        TRACK_ARRIVALS.name,
        "affected",
        tx.apply(TRACK_ARRIVALS, changes_df)["affected"],
    )


SONG_SINK = Sink(
    Stage("stream_song_upserts", (STG_SONGS, STG_GENRES, REJECTED_ROWS, CURRENT_SONGS)),
    _upsert_songs,
)
ARRIVALS_SINK = Sink(
    Stage("stream_track_arrivals", (TRACK_WORDS, TRACK_ARRIVALS)),
    _update_track_arrivals,
)


def stream_song_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each song from the song and genre streams."""
    warehouse = Warehouse(spark, warehouse_dir)
    SONG_SINK.drain(
        stream_sources(spark, data_dir, [SONGS, GENRES], files_per_batch), warehouse
    )
    return warehouse.read(CURRENT_SONGS)


def stream_lyrics_awaiting_songs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the song's arrival status (on time, late or waiting) for each track with lyrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_df = stream_sources(spark, data_dir, [LYRICS, SONGS], files_per_batch)
    ARRIVALS_SINK.drain(stream_df, warehouse)
    return warehouse.read(TRACK_ARRIVALS).filter("lyrics_ts IS NOT NULL")
