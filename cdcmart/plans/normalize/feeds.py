"""Change feeds of the normalised tables for all loads, replayed from history in a single plan.

They match the per-load feeds stored by the standard refresh, with natural keys in place of
surrogate keys, and remain available after compaction removes the stored feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, struct, when

from cdcmart.operators.joins import union_all
from cdcmart.operators.merge import change_feed
from cdcmart.operators.versions import with_previous
from cdcmart.plans.history.current import (
    History,
    song_details,
    song_genres,
    member_name_versions,
)
from cdcmart.schema import GENRES, MEMBER_DIMENSIONS, SONGS, UNKNOWN_CODE


def song_states(history: History) -> DataFrame:
    """Return each song's artist, title and genre as of each of its version timestamps."""
    details = song_details(history.versions(SONGS)).selectExpr(
        "song_code", "insert_dt", "struct(artist_code, song_title) AS details"
    )
    song_window = Window.partitionBy("song_code").orderBy("insert_dt")
    genre_as_of = last("genre_code", ignorenulls=True).over(song_window)
    return (
        union_all([details, song_genres(history.versions(GENRES))])
        .groupBy("song_code", "insert_dt")
        .agg(F.min("details").alias("details"), F.min("genre_code").alias("genre_code"))
        .withColumn("genre_code", coalesce(genre_as_of, lit(UNKNOWN_CODE)))
        .filter("details IS NOT NULL")
        .select("song_code", "insert_dt", "details.*", "genre_code")
    )


def _build_change_feed(
    states: DataFrame, key: list[str], values: list[str]
) -> DataFrame:
    """Build a change feed by comparing consecutive states. The last key column must be the code.
    The unknown member is treated as existing before the first load."""
    unknown = struct(*[lit(UNKNOWN_CODE).alias(column) for column in values])
    initial = when(col(key[-1]) == UNKNOWN_CODE, unknown)
    changes = with_previous(states, key, values).withColumn(
        "before", coalesce("before", initial)
    )
    return change_feed(
        changes.withColumnRenamed("insert_dt", "load_ts"), ["load_ts", *key], values
    )


def song_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's inserted songs and the before and after images of updated songs."""
    states = song_states(History.from_sources(spark, data_dir))
    return _build_change_feed(
        states, ["song_code"], ["artist_code", "genre_code", "song_title"]
    )


def member_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's inserted words, artists and genres, plus old and new names for updates."""
    history = History.from_sources(spark, data_dir)
    candidates = union_all(
        member_name_versions(member, history.versions(member.source))
        .toDF("code", "name", "insert_dt")
        .withColumn("dimension", lit(member.name))
        for member in MEMBER_DIMENSIONS
    )
    states = candidates.groupBy("dimension", "code", "insert_dt").agg(
        F.min("name").alias("name")
    )
    return _build_change_feed(states, ["dimension", "code"], ["name"])
