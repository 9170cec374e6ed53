"""Data quality checks to run on source loads before they are written to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    struct,
)

from cdcmart.functions.values import is_count
from cdcmart.operators.joins import union_all
from cdcmart.plans.history.current import History
from cdcmart.schema import GENRES, LYRICS, MAX_TEXT_LENGTH, SONG, WORD, Source
from cdcmart.sources.tables import read_sources


def profile_columns(
    spark: SparkSession,
    data_dir: str,
    metrics_fn: Callable[[Source, str], list[Column]],
) -> DataFrame:
    """Compute the `metrics_fn` aggregates per source, load and column, in one scan per source."""

    def profile_source(source: Source, df: DataFrame) -> DataFrame:
        column_metrics = [
            struct(lit(column).alias("column_name"), *metrics_fn(source, column))
            for column in source.columns
        ]
        return (
            df.groupBy("load_ts")
            .agg(array(*column_metrics).alias("profiles"))
            .selectExpr(f"'{source.name}' AS table_name", "load_ts", "inline(profiles)")
        )

    return union_all(
        profile_source(*item) for item in read_sources(spark, data_dir).items()
    )


def _constraint_metrics(source: Source, column: str) -> list[Column]:
    is_invalid_count = (
        ~is_count(column) if column == source.count_column else lit(False)
    )
    return [
        count("*").alias("row_count"),
        count_if(isnull(column)).alias("null_values"),
        count_if(length(column) > MAX_TEXT_LENGTH).alias("overlong_values"),
        count_if(is_invalid_count).alias("bad_numbers"),
        F.max(length(column)).alias("max_length"),
    ]


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls, length violations and invalid counts per source, load and column."""
    passed = expr("null_values + overlong_values + bad_numbers = 0")
    return profile_columns(spark, data_dir, _constraint_metrics).withColumn(
        "passed", passed
    )


def _find_duplicate_keys(source: Source, df: DataFrame) -> DataFrame:
    key_1, key_2 = (*source.key, "''")[:2]
    return (
        df.filter(" AND ".join(f"{column} IS NOT NULL" for column in source.key))
        .groupBy("load_ts", *source.columns)
        .count()
        .groupBy("load_ts", *source.key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{source.name}' AS table_name",
            "load_ts",
            f"{key_1} AS key_1",
            f"{key_2} AS key_2",
            "row_count",
            "distinct_rows",
        )
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within each load. `distinct_rows` > 1 indicates a conflict."""
    sources = read_sources(spark, data_dir)
    return union_all(_find_duplicate_keys(source, df) for source, df in sources.items())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or late-arriving songs and words referenced by lyrics or genres."""
    history = History.from_sources(spark, data_dir)
    key_aliases = "AS (relation, missing_value)"
    lyrics = history.rows(LYRICS).selectExpr(
        f"stack(2, 'lyrics_song', track_id, 'lyrics_word', word) {key_aliases}",
        "insert_dt",
    )
    genres = history.rows(GENRES).selectExpr("'genre_song'", "track_id", "insert_dt")
    songs = history.known_since(SONG).selectExpr(
        f"stack(2, 'lyrics_song', song_code, 'genre_song', song_code) {key_aliases}",
        "song_since AS parent_ts",
    )
    words = history.known_since(WORD).selectExpr(
        "'lyrics_word'", "word_code", "word_since"
    )
    return (
        lyrics.union(genres)
        .groupBy("relation", "missing_value", "insert_dt")
        .count()
        .join(songs.union(words), ["relation", "missing_value"], "left")
        .filter("parent_ts IS NULL OR parent_ts > insert_dt")
        .groupBy("relation", "missing_value")
        .agg(
            F.sum("count").alias("orphan_rows"),
            F.min("insert_dt").alias("first_orphan_ts"),
            F.max("insert_dt").alias("last_orphan_ts"),
            F.min("parent_ts").alias("parent_ts"),
        )
    )
