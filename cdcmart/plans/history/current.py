"""Rules for resolving the current version of each record, and the facts derived from them.

The latest version takes precedence. Ties are broken by the smallest string or the largest count.
The incremental stages, streams and reports all use these functions to resolve versions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.layout import SALT, repartition_with_salt, grouping_columns
from cdcmart.operators.versions import deduplicate_versions, get_latest_versions
from cdcmart.plans.history.stage import accepted_rows
from cdcmart.schema import GENRES, LYRICS, SONGS, UNKNOWN_CODE, WORD, Dimension, Source
from cdcmart.sources.tables import read_table
from cdcmart.storage.snapshot import Snapshot


def member_name_versions(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Select the dimension's code and candidate name from each source version."""
    return versions.selectExpr(
        f"{dimension.code_sql} AS {dimension.code}",
        f"{dimension.spelling} AS {dimension.label}",
        "insert_dt",
    )


def song_details(song_versions: DataFrame) -> DataFrame:
    return song_versions.selectExpr(
        "msd_track_id AS song_code",
        "upper(msd_artist_name) AS artist_code",
        "msd_title AS song_title",
        "insert_dt",
    )


def song_genres(genre_versions: DataFrame) -> DataFrame:
    return genre_versions.selectExpr(
        "track_id AS song_code", "upper(genre) AS genre_code", "insert_dt"
    )


def song_words(lyrics_versions: DataFrame) -> DataFrame:
    columns = ["track_id AS song_code", "word AS word_code", "word_count", "insert_dt"]
    return lyrics_versions.selectExpr(*grouping_columns(lyrics_versions, columns))


def get_latest_names(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return the latest name for each word, artist or genre code."""
    return get_latest_versions(
        member_name_versions(dimension, versions), [dimension.code], [dimension.label]
    ).drop("insert_dt")


def get_latest_songs(song_versions: DataFrame) -> DataFrame:
    """Return the latest artist and title for each song, timestamped by `version_dt`."""
    songs = get_latest_versions(
        song_details(song_versions), ["song_code"], ["artist_code", "song_title"]
    )
    return songs.withColumnRenamed("insert_dt", "version_dt")


def get_latest_genres(genre_versions: DataFrame) -> DataFrame:
    """Return the latest genre for each track, timestamped by `genre_dt`."""
    genres = get_latest_versions(
        song_genres(genre_versions), ["song_code"], ["genre_code"]
    )
    return genres.withColumnRenamed("insert_dt", "genre_dt")


def get_latest_counts(
    versions: DataFrame, key: Sequence[str] = ("song_code", "word_code")
) -> DataFrame:
    """Return the latest count for each song and word, timestamped by `count_dt`."""
    return (
        versions.groupBy(*grouping_columns(versions, key))
        .agg(expr("max(struct(insert_dt, word_count)) AS best"))
        .selectExpr(*key, "best.word_count", "best.insert_dt AS count_dt")
    )


def with_genre(songs: DataFrame, genre_versions: DataFrame) -> DataFrame:
    """Add each song's latest genre, defaulting to `UNKNOWN_CODE`. Expects one row per song."""
    genres = get_latest_genres(genre_versions).drop("genre_dt")
    return songs.join(genres, "song_code", "left").fillna(UNKNOWN_CODE, ["genre_code"])


class History:
    """All source versions and the current state derived from them.

    Everything is evaluated lazily in a single query plan, so the arrival order of songs, words,
    genres and counts does not matter. A source is only read if a result depends on it.
    """

    def __init__(self, read_rows: Callable[[Source], DataFrame], repeats: bool = True):
        self.rows = read_rows
        self._repeats = repeats

    @classmethod
    def from_sources(
        cls, spark: SparkSession, data_dir: str, until: datetime | None = None
    ) -> History:
        """Build the history from the source loads up to and including `until`."""

        def read_rows(source: Source) -> DataFrame:
            delivered = read_table(spark, data_dir, source.delivered)
            if until:
                delivered = delivered.filter(col("load_ts") <= until)
            return accepted_rows(source, delivered)

        return cls(read_rows)

    @classmethod
    def from_warehouse(cls, warehouse: Snapshot) -> History:
        return cls(lambda source: warehouse.read(source.history), repeats=False)

    def versions(self, source: Source) -> DataFrame:
        if source is LYRICS and self._repeats:
            return self.clustered_lyrics().drop(SALT)
        df = self.rows(source).select(*source.history.key, "insert_dt")
        return deduplicate_versions(df, source.history.key) if self._repeats else df

    def clustered_lyrics(self) -> DataFrame:
        """Return the lyrics versions after `repartition_with_salt` on track and word."""
        columns = LYRICS.history.key
        df = repartition_with_salt(
            self.rows(LYRICS).select(*columns, "insert_dt"), LYRICS.key
        )
        return (
            deduplicate_versions(df, grouping_columns(df, columns))
            if self._repeats
            else df
        )

    def known_since(self, dimension: Dimension) -> DataFrame:
        """Return the first-seen timestamp of each code as `song_since`, `word_since`, etc."""
        code = expr(dimension.code_sql).alias(dimension.code)
        first_seen = expr(f"min(insert_dt) AS {dimension.name}_since")
        return self.rows(dimension.source).groupBy(code).agg(first_seen)

    def names(self, dimension: Dimension) -> DataFrame:
        return get_latest_names(dimension, self.versions(dimension.source))

    def songs(self) -> DataFrame:
        return get_latest_songs(self.versions(SONGS))

    def songs_with_genre(self) -> DataFrame:
        return with_genre(self.songs(), self.versions(GENRES))

    def resolved_songs(self) -> DataFrame:
        """Return the songs with a known genre."""
        return self.songs_with_genre().filter(col("genre_code") != UNKNOWN_CODE)

    def facts(
        self, songs: DataFrame | None = None, words: DataFrame | None = None
    ) -> DataFrame:
        """Return the current word counts, inner-joined to `songs` and `words`.

        `songs` defaults to all songs without their genre, and `words` to `known_since(WORD)`.
        """
        songs = self.songs() if songs is None else songs
        words = self.known_since(WORD) if words is None else words
        counts = get_latest_counts(song_words(self.clustered_lyrics()))
        return lookup_join(lookup_join(counts, words, "word_code"), songs, "song_code")
