"""Word and song rankings by frequency, TF-IDF and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, log

from cdcmart.functions.values import safe_ratio
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.ranking import top_per_group
from cdcmart.plans.history.current import History
from cdcmart.plans.reports.totals import aggregate_by_song_and_by_word
from cdcmart.scratch import materialize


def genre_top_words(facts: DataFrame, k: int = 20) -> DataFrame:
    totals = facts.groupBy("genre_code", "word_code").agg(
        F.sum("word_count").alias("total_count")
    )
    genre_total_expr = expr(
        "double(sum(CAST(total_count AS decimal(38)))) AS genre_total"
    )
    genre_totals = totals.groupBy("genre_code").agg(genre_total_expr)
    top_k = top_per_group(
        totals, "genre_code", [desc("total_count"), "word_code"], k, "word_rank"
    )
    return top_k.join(genre_totals, "genre_code").select(
        "genre_code",
        "word_code",
        "word_rank",
        "total_count",
        safe_ratio("total_count", "genre_total").alias("share"),
    )


def artist_top_words(facts: DataFrame, k: int = 5) -> DataFrame:
    totals = facts.groupBy("artist_code", "word_code").agg(
        F.sum("word_count").alias("total_count"), count("*").alias("songs")
    )
    top_k = top_per_group(
        totals, "artist_code", [desc("total_count"), "word_code"], k, "word_rank"
    )
    return top_k.select("artist_code", "word_code", "word_rank", "total_count", "songs")


def word_top_songs(facts: DataFrame, k: int = 10) -> DataFrame:
    top_k = top_per_group(
        facts, "word_code", [desc("word_count"), "song_code"], k, "song_rank"
    )
    return top_k.select(
        "word_code", "song_code", "song_rank", "artist_code", "word_count"
    )


def extract_keywords(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` words per song by TF-IDF score."""
    term_counts = materialize(
        facts.filter("word_count > 0").select("song_code", "word_code", "word_count")
    )
    song_count = term_counts.agg(count_distinct("song_code")).scalar()
    idf = (
        term_counts.groupBy("word_code")
        .count()
        .withColumn("idf", log(song_count / col("count")))
    )
    scored = lookup_join(term_counts, idf, "word_code").withColumn(
        "score", expr("word_count * idf")
    )
    top_k = top_per_group(
        scored, "song_code", [desc("score"), "word_code"], k, "word_rank"
    )
    return top_k.select("song_code", "word_code", "word_rank", "score")


def distinctive_words(facts: DataFrame, min_songs: int = 5) -> DataFrame:
    """Return words found in a larger share of a genre's songs than of all songs, with `lift`."""
    # Rows with a null `word_code` hold the genre's total song count.
    song_counts = materialize(
        aggregate_by_song_and_by_word(facts.filter("word_count > 0"), ["genre_code"])
        .groupBy("genre_code", "word_code")
        .agg(expr("sum(IF(word_code IS NULL, 1, fact_rows)) AS genre_songs"))
    )
    word_usage = song_counts.filter("word_code IS NOT NULL")
    genre_sizes = song_counts.filter("word_code IS NULL").selectExpr(
        "genre_code", "genre_songs AS genre_size"
    )
    songs_per_word = word_usage.groupBy("word_code").agg(
        F.sum("genre_songs").alias("all_songs")
    )
    frequent_words = word_usage.filter(col("genre_songs") >= min_songs)
    return (
        lookup_join(
            lookup_join(frequent_words, songs_per_word, "word_code"),
            genre_sizes,
            "genre_code",
        )
        .withColumn("overall_size", genre_sizes.agg(F.sum("genre_size")).scalar())
        .withColumns(
            {
                "observed": expr("CAST(genre_songs AS decimal(17)) * overall_size"),
                "expected": expr("CAST(all_songs AS decimal(17)) * genre_size"),
            }
        )
        .filter("observed > expected")
        .selectExpr(
            *word_usage.columns,
            "all_songs",
            "double(observed) / double(expected) AS lift",
        )
    )


def top_words_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per known genre, with their share of its word count."""
    history = History.from_sources(spark, data_dir)
    return genre_top_words(history.facts(history.resolved_songs()))


def top_words_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per artist."""
    return artist_top_words(History.from_sources(spark, data_dir).facts())


def top_songs_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs per word by occurrence count."""
    return word_top_songs(History.from_sources(spark, data_dir).facts())


def song_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords per song by TF-IDF score."""
    return extract_keywords(History.from_sources(spark, data_dir).facts())


def distinctive_words_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words overrepresented in each known genre relative to all songs with a known genre."""
    history = History.from_sources(spark, data_dir)
    return distinctive_words(history.facts(history.resolved_songs()))
