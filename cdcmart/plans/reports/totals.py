"""Word counts rolled up by song, artist and genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    percentile_approx,
)

from cdcmart.functions.values import safe_ratio
from cdcmart.plans.history.current import History
from cdcmart.scratch import materialize

_SONG_TOTALS = "sum(total_count) FILTER (WHERE song_code IS NOT NULL) AS total_count"


def aggregate_by_song_and_by_word(
    facts: DataFrame,
    group_columns: Sequence[str],
    song_columns: Sequence[str] = ("song_code",),
) -> DataFrame:
    """Compute `fact_rows` and `total_count` per song and, separately, per word within each group.

    Distinct song and word counts then come from a single shuffle that spreads skewed groups across
    tasks, instead of duplicating the facts for each distinct count and subtotal.
    """
    grouping_sets = [[*group_columns, *song_columns], [*group_columns, "word_code"]]
    return facts.groupingSets(
        grouping_sets, *group_columns, *song_columns, "word_code"
    ).agg(count("*").alias("fact_rows"), F.sum("word_count").alias("total_count"))


def totals_by_song(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("song_code")
        .agg(
            count("*").alias("distinct_words"),
            F.sum("word_count").alias("total_count"),
            expr("min(struct(-word_count, word_code)).word_code AS top_word"),
            F.max("word_count").alias("top_count"),
        )
        .withColumn("top_share", safe_ratio("top_count", "total_count"))
    )


def totals_by_artist(facts: DataFrame) -> DataFrame:
    return (
        aggregate_by_song_and_by_word(facts, ["artist_code"])
        .groupBy("artist_code")
        .agg(
            count("song_code").alias("songs"),
            count("word_code").alias("distinct_words"),
            expr(_SONG_TOTALS),
        )
        .withColumn("avg_count_per_song", safe_ratio("total_count", "songs"))
    )


def totals_by_genre(facts: DataFrame) -> DataFrame:
    totals = materialize(
        aggregate_by_song_and_by_word(
            facts, ["genre_code"], ["artist_code", "song_code"]
        )
        .groupBy("genre_code")
        .agg(
            expr("sum(fact_rows) FILTER (WHERE song_code IS NOT NULL) AS fact_rows"),
            expr(_SONG_TOTALS),
            count("song_code").alias("songs"),
            count_distinct("artist_code").alias("artists"),
            count("word_code").alias("distinct_words"),
        )
    )
    return totals.withColumn(
        "song_share", col("songs") / totals.agg(F.sum("songs")).scalar()
    )


def totals_cube(facts: DataFrame) -> DataFrame:
    grain = (
        "array('genre_artist', 'genre', 'artist', 'total')[int(grouping_id())] AS grain"
    )
    return (
        aggregate_by_song_and_by_word(facts, ["genre_code", "artist_code"])
        .cube("genre_code", "artist_code")
        .agg(
            expr(grain),
            count("song_code").alias("songs"),
            count_distinct("word_code").alias("distinct_words"),
            expr(_SONG_TOTALS),
        )
        .select(
            "grain",
            "genre_code",
            "artist_code",
            "songs",
            "distinct_words",
            "total_count",
        )
    )


def length_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate song length percentiles per genre, with a rank error of at most 0.01%."""
    lengths = facts.groupBy("genre_code", "song_code").agg(
        F.sum("word_count").alias("length")
    )
    quantiles = percentile_approx(
        "length", [p / 100 for p in percentiles], accuracy=10_000
    )
    return (
        lengths.groupBy("genre_code")
        .agg(count("*").alias("songs"), quantiles.alias("song_length"))
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "genre_code", "songs", "inline(arrays_zip(percentile, song_length))"
        )
        .select("genre_code", "percentile", "songs", "song_length")
    )


def _facts_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    history = History.from_sources(spark, data_dir)
    return history.facts(history.songs_with_genre())


def word_counts_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total word count, vocabulary size and most frequent word per song."""
    return totals_by_song(History.from_sources(spark, data_dir).facts())


def word_counts_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song count, vocabulary size and word totals per artist."""
    return totals_by_artist(History.from_sources(spark, data_dir).facts())


def word_counts_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals and the share of songs per genre, including the unknown genre."""
    return totals_by_genre(_facts_with_genre(spark, data_dir))


def word_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs, distinct and total words by genre and artist, with subtotals and grand total."""
    return totals_cube(_facts_with_genre(spark, data_dir))


def approx_song_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and upper percentiles of song length in words, per genre."""
    return length_quantiles(_facts_with_genre(spark, data_dir))
