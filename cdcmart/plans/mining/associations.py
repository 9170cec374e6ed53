"""Word co-occurrence within songs: pair counts, frequent itemsets and embeddings."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr

from cdcmart.operators.cooccurrence import frequent_itemsets, pair_counts
from cdcmart.operators.embedding import column_vectors
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.neighbours import approximate_neighbours
from cdcmart.plans.history.current import History
from cdcmart.plans.mining.corpus import Corpus, partition_and_sort_by_song
from cdcmart.scratch import materialize


def _frequent_word_entries(corpus: Corpus, min_songs: int) -> DataFrame:
    """Return (basket, item) rows for words that meet the minimum support of `min_songs` songs."""
    frequent_entries = corpus.entries.filter(col("songs") >= min_songs)
    return frequent_entries.selectExpr("song_code AS basket", "word_no AS item")


def count_word_pairs(corpus: Corpus, min_songs: int = 10) -> DataFrame:
    baskets = _frequent_word_entries(corpus, min_songs)
    pairs = pair_counts(baskets, corpus.vocabulary_size, corpus.shards, min_songs)
    for side in "ab":
        words = corpus.words.selectExpr(
            f"word_no item_{side}", f"struct(word_code, songs) {side}"
        )
        pairs = lookup_join(pairs, words, f"item_{side}")
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "baskets"
    ).selectExpr(
        "a.word_code AS word_a",
        "b.word_code AS word_b",
        "baskets AS songs_both",
        "a.songs AS songs_a",
        "b.songs AS songs_b",
        f"double(baskets) * {corpus.song_count} / (double(a.songs) * b.songs) AS lift",
    )


def mine_word_itemsets(
    corpus: Corpus, min_support: Fraction = Fraction(1, 10), max_size: int = 4
) -> DataFrame:
    min_songs = math.ceil(corpus.song_count * min_support)
    frequent_words = corpus.words.filter(col("songs") >= min_songs)
    baskets = _frequent_word_entries(corpus, min_songs)
    itemsets = frequent_itemsets(
        baskets, frequent_words.count(), corpus.shards, min_songs, max_size
    )
    exploded_items = itemsets.withColumn(
        "word_no", explode(col("items").cast("array<bigint>"))
    )
    return (
        lookup_join(exploded_items, frequent_words, "word_no")
        .groupBy("items", "baskets")
        .agg(expr("sort_array(collect_list(word_code)) AS words"))
        .selectExpr(
            "words",
            "size(words) AS set_size",
            "baskets AS songs",
            f"baskets / {corpus.song_count} AS support",
        )
    )


def compute_word_embeddings(
    corpus: Corpus, dimensions: int = 32, iterations: int = 6
) -> DataFrame:
    """Compute a `vector` per `word_code` such that co-occurring words have high cosine similarity.

    This is a correspondence analysis of the song-by-word matrix. Normalising each entry by document
    frequency and song length keeps common words and very long songs from dominating. The trivial
    component, which only reflects word frequency, is excluded.
    """
    song_lengths = corpus.facts.groupBy("song_code").agg(count("*").alias("words"))
    entries = lookup_join(corpus.entries, song_lengths, "song_code").selectExpr(
        "song_code AS row",
        "word_no AS feature",
        "1 / sqrt(double(songs) * words) AS weight",
    )
    words = corpus.words.selectExpr("word_no AS feature", "sqrt(songs) AS ignored")
    vectors = column_vectors(materialize(entries), words, dimensions, iterations)
    word_vectors = vectors.withColumnRenamed("feature", "word_no").join(
        corpus.words, "word_no"
    )
    return word_vectors.select("word_code", "vector")


def find_nearest_words(corpus: Corpus, k: int = 10) -> DataFrame:
    vectors = compute_word_embeddings(corpus).filter("exists(vector, x -> x != 0)")
    dense_vectors = vectors.selectExpr(
        "word_code AS id", "sequence(1, size(vector)) AS features", "vector AS weights"
    )
    # These low-dimensional vectors are cheap to compare, and none of them is a natural hub.
    return approximate_neighbours(dense_vectors, k, effort=3).selectExpr(
        "id AS word_code",
        "neighbour AS related_word_code",
        "rank AS related_rank",
        "cosine",
    )


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that co-occur in at least ten songs, with their lift."""
    return count_word_pairs(Corpus(History.from_sources(spark, data_dir).facts()))


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four words that co-occur in at least 10% of songs."""
    return mine_word_itemsets(Corpus(History.from_sources(spark, data_dir).facts()))


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word embeddings from co-occurrence and return each word's ten nearest neighbours."""
    return find_nearest_words(
        Corpus(
            partition_and_sort_by_song(History.from_sources(spark, data_dir).facts())
        )
    )
