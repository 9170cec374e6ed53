"""Vocabulary similarity for songs, artists and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, log, size

from cdcmart.operators.joins import broadcast_if_small, lookup_join
from cdcmart.operators.layout import SALT, repartition_with_salt, grouping_columns
from cdcmart.operators.neighbours import all_cosines, approximate_neighbours
from cdcmart.operators.set_similarity import similar_sets
from cdcmart.operators.sparse import sparse_vectors
from cdcmart.plans.history.current import History
from cdcmart.scratch import materialize, materialize_counted


def find_cover_songs(
    facts: DataFrame, min_jaccard: float = 0.8, min_words: int = 10
) -> DataFrame:
    word_sets = (
        facts.filter("word_count > 0")
        .groupBy(col("song_code").alias("id"), col("artist_code").alias("owner"))
        .agg(expr("sort_array(collect_list(word_code)) AS features"))
        .filter(size("features") >= min_words)
    )
    return similar_sets(word_sets, min_jaccard).toDF(
        "song_a", "song_b", "shared_words", "jaccard"
    )


def build_artist_vectors(facts: DataFrame) -> DataFrame:
    """Build a TF-IDF vector per artist: TF counts songs using the word; IDF is across artists."""
    key = ["artist_code", "word_code"]
    artist_words = repartition_with_salt(
        facts.filter("word_count > 0").select(*key), key
    )
    tf = materialize(
        artist_words.groupBy(*grouping_columns(artist_words, key)).count().drop(SALT)
    )
    artist_count = tf.agg(count_distinct("artist_code")).scalar()
    doc_freq = tf.groupBy("word_code").agg(count("*").alias("artists"))
    idf = doc_freq.withColumn("idf", log(artist_count / col("artists"))).filter(
        "idf > 0"
    )
    idf, word_count = materialize_counted(idf)
    entries = lookup_join(
        tf, broadcast_if_small(idf, word_count), "word_code"
    ).selectExpr("artist_code AS id", "word_code AS feature", "count * idf AS weight")
    return sparse_vectors(entries.repartition("id"), "id")


def find_similar_artists(
    facts: DataFrame, k: int = 5, **search_options: int
) -> DataFrame:
    """Find each artist's nearest neighbours, passing options to `approximate_neighbours`."""
    return approximate_neighbours(
        build_artist_vectors(facts), k, **search_options
    ).selectExpr("id AS artist_code", "neighbour AS similar_artist_code", "cosine")


def compute_genre_similarity(facts: DataFrame) -> DataFrame:
    entries = (
        facts.filter("word_count > 0")
        .groupBy(col("genre_code").alias("id"), col("word_code").alias("feature"))
        .agg(expr("sum(double(word_count)) AS weight"))
    )
    pairs = all_cosines(sparse_vectors(entries, "id"))
    return pairs.toDF("genre_a", "genre_b", "shared_words", "cosine")


def approx_cover_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely covers: songs by different artists with word-set Jaccard similarity >= 0.8."""
    return find_cover_songs(History.from_sources(spark, data_dir).facts())


def approx_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's five approximate nearest neighbours by vocabulary."""
    return find_similar_artists(History.from_sources(spark, data_dir).facts())


def genre_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word overlap and cosine similarity of word totals for each pair of known genres."""
    history = History.from_sources(spark, data_dir)
    return compute_genre_similarity(history.facts(history.resolved_songs()))
