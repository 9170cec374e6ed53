"""Temporal views of history: validity intervals, snapshot diffs and point-in-time queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cdcmart.operators.versions import diff_snapshots, value_set_changes, with_intervals
from cdcmart.plans.history.current import History
from cdcmart.plans.history.stage import accepted_rows
from cdcmart.schema import GENRES, LYRICS, SONGS
from cdcmart.sources.tables import collect_load_timestamps, read_table

DEFAULT_MOMENT = datetime(2025, 3, 5, tzinfo=UTC)


def lyrics_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count version per track and word, with its validity interval."""
    versions = History.from_sources(spark, data_dir).versions(LYRICS)
    return with_intervals(versions, LYRICS.key).drop("version_no")


def song_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song match version with its version number and validity interval."""
    return with_intervals(
        History.from_sources(spark, data_dir).versions(SONGS), SONGS.key
    )


def genre_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre validity intervals per track. Genres added by a load expire all earlier ones."""
    versions = History.from_sources(spark, data_dir).versions(GENRES)
    return with_intervals(versions, ["track_id"]).drop("version_no")


def history_lyrics_with_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lyrics history, including counts that revert to a previous value."""
    delivered = read_table(spark, data_dir, LYRICS.delivered)
    valid_rows = accepted_rows(LYRICS, delivered)
    return value_set_changes(
        valid_rows, LYRICS.key, "word_count", collect_load_timestamps(delivered)
    )


def source_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lyrics rows each load added, removed or re-added relative to the previous load."""
    delivered = read_table(spark, data_dir, LYRICS.delivered)
    valid_rows = accepted_rows(LYRICS, delivered)
    return diff_snapshots(
        valid_rows, LYRICS.history.key, collect_load_timestamps(delivered)
    )


def facts_as_of_time(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return the word counts with artist and genre as of the given point in time."""
    history = History.from_sources(spark, data_dir, until=as_of)
    return history.facts(history.songs_with_genre()).select(
        "song_code", "word_code", "artist_code", "genre_code", "word_count", "count_dt"
    )
