"""Replay fact table changes for all loads from history in one query plan instead of per load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
)

from cdcmart.operators.joins import lookup_join, union_all
from cdcmart.operators.layout import grouping_columns
from cdcmart.operators.merge import change_feed, is_new_or_changed
from cdcmart.operators.versions import with_previous
from cdcmart.plans.history.current import History, song_genres, song_words
from cdcmart.plans.normalize.feeds import song_states
from cdcmart.schema import GENRES, SONG, UNKNOWN_CODE, WORD
from cdcmart.sources.tables import read_sources

_SONG_WORD_KEY = ("song_code", "word_code")
_VIEW_VALUE_COLUMNS = ("artist_code", "genre_code", "word_count")


def _distinct_load_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    source_dfs = read_sources(spark, data_dir).values()
    return union_all(df.select("load_ts") for df in source_dfs).distinct()


def _word_count_intervals(history: History) -> DataFrame:
    """Return each count of a dictionary word with its validity interval and previous value."""
    counts = song_words(history.clustered_lyrics())
    key_columns = grouping_columns(counts, _SONG_WORD_KEY)
    window = Window.partitionBy(*key_columns).orderBy("count_from")
    intervals = (
        counts.groupBy(*key_columns, col("insert_dt").alias("count_from"))
        .agg(F.max("word_count").alias("word_count"))
        .withColumns(
            {
                "count_to": lead("count_from").over(window),
                "old_count": lag("word_count").over(window),
                "old_count_from": lag("count_from").over(window),
            }
        )
    )
    return lookup_join(intervals, history.known_since(WORD), "word_code")


def _song_intervals(history: History) -> DataFrame:
    """Return each song's artist/genre versions with validity intervals and previous values."""
    tracked_columns = ["artist_code", "genre_code"]
    window = Window.partitionBy("song_code").orderBy("song_from")
    return (
        with_previous(song_states(history), ["song_code"], tracked_columns)
        .filter(is_new_or_changed(tracked_columns))
        .withColumnsRenamed({"insert_dt": "song_from", "before": "old_song"})
        .withColumns(
            {
                "song_to": lead("song_from").over(window),
                "song_since": first("song_from").over(window),
            }
        )
    )


def replay_view_changes(history: History) -> DataFrame:
    """Return every change that the standard refresh makes to a fact row, with its `load_ts`.

    A row changes whenever the validity intervals of its word count and its song begin to overlap.
    """
    overlaps = "(count_from >= song_to OR song_from >= count_to) IS NOT TRUE"
    before_image = """struct(
        IF(song_from = load_ts, old_song.artist_code, artist_code) AS artist_code,
        IF(song_from = load_ts, old_song.genre_code, genre_code) AS genre_code,
        IF(count_from = load_ts, old_count, word_count) AS word_count)"""
    is_update = "count_from < load_ts OR old_count_from >= loadable_ts"
    return (
        lookup_join(
            _word_count_intervals(history),
            _song_intervals(history),
            "song_code",
            condition=overlaps,
        )
        .withColumns(
            {
                "loadable_ts": greatest("song_since", "word_since"),
                "load_ts": greatest("count_from", "song_from"),
            }
        )
        .filter("count_from >= loadable_ts")
        .selectExpr(
            "load_ts",
            *_SONG_WORD_KEY,
            *_VIEW_VALUE_COLUMNS,
            f"IF({is_update}, {before_image}, NULL) AS before",
        )
    )


def lyrics_view_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lyrics view's change feed per load, including changes from song-only updates."""
    changes = replay_view_changes(History.from_sources(spark, data_dir))
    return change_feed(changes, ["load_ts", *_SONG_WORD_KEY], _VIEW_VALUE_COLUMNS)


def fact_refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's fact delete and insert counts and the resulting row and word totals."""
    deltas = replay_view_changes(History.from_sources(spark, data_dir)).selectExpr(
        "load_ts",
        "IF(before IS NULL, 0, 1) AS deleted",
        "1 AS inserted",
        "word_count - coalesce(before.word_count, 0) AS growth",
    )
    zero_deltas = _distinct_load_timestamps(spark, data_dir).selectExpr(
        "load_ts", "0", "0", "0L"
    )
    running_window = Window.orderBy("load_ts")
    return (
        deltas.union(zero_deltas)
        .groupBy("load_ts")
        .agg(
            F.sum("deleted").alias("rows_deleted"),
            F.sum("inserted").alias("rows_inserted"),
            F.sum(expr("sum(inserted - deleted)"))
            .over(running_window)
            .alias("fact_rows"),
            F.sum(F.sum("growth")).over(running_window).alias("total_count"),
        )
    )


def _song_totals_over_time(history: History) -> DataFrame:
    """Return each song's genre, fact row count and word total per interval between its events."""
    deltas = _word_count_intervals(history).selectExpr(
        "song_code",
        "greatest(count_from, word_since) AS valid_from",
        "IF(old_count IS NULL, 1, 0) AS fact_rows",
        "word_count - coalesce(old_count, 0) AS total_count",
    )
    genres = song_genres(history.versions(GENRES)).withColumnRenamed(
        "insert_dt", "valid_from"
    )
    songs = history.known_since(SONG).selectExpr(
        "song_code", "song_since valid_from", "true known"
    )
    running_window = Window.partitionBy("song_code").orderBy("valid_from")
    return (
        union_all([deltas, genres, songs])
        .groupBy("song_code", "valid_from")
        .agg(
            lead("valid_from").over(running_window).alias("valid_to"),
            last(F.min("genre_code"), ignorenulls=True)
            .over(running_window)
            .alias("genre_code"),
            F.sum(F.sum("fact_rows")).over(running_window).alias("fact_rows"),
            F.sum(F.sum("total_count")).over(running_window).alias("total_count"),
            bool_or(bool_or("known")).over(running_window).alias("known"),
        )
        .filter("known AND fact_rows > 0")
        .fillna(UNKNOWN_CODE, ["genre_code"])
    )


def genre_totals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song, fact row and word totals per genre, as if fully rebuilt after each load.

    Songs are pre-aggregated by genre and interval, so only the aggregates are exploded per load.
    """
    measures = [
        F.sum(name).alias(name) for name in ("songs", "fact_rows", "total_count")
    ]
    load_timestamps = (
        _distinct_load_timestamps(spark, data_dir).agg(collect_list("load_ts")).scalar()
    )
    return (
        _song_totals_over_time(History.from_sources(spark, data_dir))
        .withColumn("songs", lit(1))
        .groupBy("genre_code", "valid_from", "valid_to")
        .agg(*measures)
        .withColumn("loads", load_timestamps)
        .withColumn("load_ts", explode("loads"))
        .filter("load_ts >= valid_from AND (load_ts >= valid_to) IS NOT TRUE")
        .groupBy("load_ts", "genre_code")
        .agg(*measures)
    )
