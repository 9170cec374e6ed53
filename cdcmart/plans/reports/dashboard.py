"""Dashboard queries: average word occurrences by genre and top words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    struct,
    when,
)

from cdcmart.functions.values import safe_ratio
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.ranking import top_overall
from cdcmart.operators.versions import deduplicate_versions
from cdcmart.plans.history.current import History, get_latest_counts, song_words
from cdcmart.schema import LYRICS, WORD

SEARCH_WORDS = ("friend", "enemy")


def average_occurrences(
    facts: DataFrame,
    search_words: Sequence[str] = SEARCH_WORDS,
    genre: str = "genre_code",
    song: str = "song_code",
) -> DataFrame:
    """Average each lowercase search word's count per genre, over matching songs and all songs."""
    song_counts = facts.groupBy(genre, song).agg(
        *[
            F.sum(when(lower("word_name") == word, col("word_count"))).alias(
                f"count_{i}"
            )
            for i, word in enumerate(search_words)
        ]
    )
    word_metrics = [
        struct(
            lit(word).alias("search_word"),
            expr(f"coalesce(sum(count_{i}), 0) AS occurrences"),
            expr(f"count(count_{i}) AS songs_with_word"),
        )
        for i, word in enumerate(search_words)
    ]
    return (
        song_counts.groupBy(genre)
        .agg(array(*word_metrics).alias("words"), count("*").alias("genre_songs"))
        .selectExpr(genre, "inline(words)", "genre_songs")
        .withColumn(
            "avg_per_song_with_word", safe_ratio("occurrences", "songs_with_word")
        )
        .withColumn("avg_per_genre_song", safe_ratio("occurrences", "genre_songs"))
    )


def _filter_search_word_facts(
    history: History, search_words: Sequence[str]
) -> DataFrame:
    """Return facts for the search words, plus one placeholder row per song for its other words.

    Other words are set to null during the scan, so they are deduplicated before the first shuffle.
    """
    is_search_word = lower("word_name").isin(list(search_words))
    words = history.names(WORD).withColumn(
        "word_name", when(is_search_word, col("word_name"))
    )
    lyrics = lookup_join(
        song_words(history.rows(LYRICS)), words, "word_code"
    ).selectExpr(
        "song_code",
        "word_name",
        "IF(word_name IS NULL, NULL, word_code) AS word_code",
        "IF(word_name IS NULL, 0, word_count) AS word_count",
        "insert_dt",
    )
    key_columns = ["song_code", "word_code", "word_name"]
    counts = get_latest_counts(
        deduplicate_versions(lyrics, [*key_columns, "word_count"]), key_columns
    )
    return lookup_join(counts, history.resolved_songs(), "song_code")


def most_used_words(facts: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` words by total count, with their song counts. Break ties by word code."""
    totals = facts.groupBy("word_code", "word_name").agg(
        F.sum("word_count").alias("total_count"), count("*").alias("songs")
    )
    return top_overall(
        totals, [desc("total_count"), "word_code"], k, "word_rank"
    ).select("word_code", "word_rank", "word_name", "total_count", "songs")


def dashboard_avg_word_by_genre(
    spark: SparkSession, data_dir: str, search_words: Sequence[str] = SEARCH_WORDS
) -> DataFrame:
    """Return each search word's average occurrences per song for each known genre."""
    facts = _filter_search_word_facts(
        History.from_sources(spark, data_dir), search_words
    )
    return average_occurrences(facts, search_words)


def dashboard_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in songs with a known genre."""
    history = History.from_sources(spark, data_dir)
    return most_used_words(history.facts(history.resolved_songs(), history.names(WORD)))
