"""Unsupervised clustering and topic modelling of song lyrics."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA, KMeans, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    log,
    log10,
    log1p,
    posexplode,
    when,
)

from cdcmart.operators.joins import broadcast_if_small, lookup_join
from cdcmart.operators.ranking import top_per_group
from cdcmart.plans.history.current import History
from cdcmart.plans.mining.corpus import Corpus, partition_and_sort_by_song
from cdcmart.scratch import materialize, materialize_counted

SEED = 0
_CLUSTER_DDL = "song_code string, cluster_id int, squared_distance double"
_TOPIC_DDL = "topic_id int, item_type string, item_code string, weight double"


def _normalized_tfidf_entries(corpus: Corpus) -> DataFrame:
    """Return L2-normalised TF-IDF weights for each song, using binary term frequency."""
    idf = log(corpus.song_count / col("songs"))
    weighted = corpus.entries.filter(col("songs") < corpus.song_count).withColumn(
        "idf", idf
    )
    norms = weighted.groupBy("song_code").agg(expr("sqrt(sum(idf * idf)) AS norm"))
    return lookup_join(weighted, norms, "song_code").selectExpr(
        "song_code", "word_no", "idf / norm AS weight"
    )


def _squared_distances_to_centroids(
    entries: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute the squared distance of each unit vector x to its centroid m as 1 - 2 x.m + m.m."""
    entries = materialize(lookup_join(entries, clusters, "song_code"))
    sums = entries.groupBy("cluster_id", "word_no").agg(F.sum("weight").alias("total"))
    means = lookup_join(
        sums, clusters.groupBy("cluster_id").count(), "cluster_id"
    ).selectExpr("cluster_id", "word_no", "total / count AS mean")
    means, mean_count = materialize_counted(means)
    squared_norms = means.groupBy("cluster_id").agg(expr("sum(mean * mean) AS square"))
    dot_products = (
        lookup_join(
            entries, broadcast_if_small(means, mean_count), ["cluster_id", "word_no"]
        )
        .groupBy("song_code", "cluster_id")
        .agg(expr("sum(weight * mean) AS product"))
    )
    return lookup_join(dot_products, squared_norms, "cluster_id").selectExpr(
        "song_code",
        "cluster_id",
        "greatest(1 - 2 * product + square, 0) AS squared_distance",
    )


def _k_means(vectors: DataFrame, k: int) -> DataFrame:
    """Assign each song a `cluster_id`, capping `k` at the number of distinct vectors."""
    # On sparse vectors, k-means|| initialisation picks outliers and produces singleton clusters.
    # Random initialisation avoids this; collapsing duplicates into weights keeps seeds distinct.
    distinct, count = materialize_counted(vectors.groupBy("features").count())
    if min(k, count) == 1:
        return vectors.selectExpr("song_code", "0 AS cluster_id")
    kmeans = KMeans(k=min(k, count), initMode="random", seed=SEED, weightCol="count")
    return (
        kmeans.fit(distinct)
        .transform(vectors)
        .selectExpr("song_code", "prediction cluster_id")
    )


def _fill_empty_clusters(clusters: DataFrame, k: int) -> DataFrame:
    """Reassign one song to each empty cluster where possible without emptying another."""
    top_songs = top_per_group(
        clusters, "cluster_id", ["song_code"], k, "place"
    ).collect()
    empty_ids = sorted(set(range(k)) - {song.cluster_id for song in top_songs})
    candidates = sorted(
        (song.place, song.song_code) for song in top_songs if song.place > 1
    )
    updates = [
        when(col("song_code") == code, i) for i, (_, code) in zip(empty_ids, candidates)
    ]
    return clusters.withColumn("cluster_id", coalesce(*updates, "cluster_id"))


def cluster_songs(corpus: Corpus, k: int = 12) -> DataFrame:
    entries, count = materialize_counted(_normalized_tfidf_entries(corpus))
    if not count:
        return corpus.spark.createDataFrame([], _CLUSTER_DDL)
    clusters = _fill_empty_clusters(
        materialize(_k_means(corpus.model_input(entries), k)), k
    )
    return _squared_distances_to_centroids(entries, clusters)


def _top_topic_words(
    corpus: Corpus, model: LDAModel, words_per_topic: int
) -> DataFrame:
    """Return each topic's most distinctive words and their probabilities within the topic."""
    counts = model.topicsMatrix().toArray().T
    probability = counts / counts.sum(axis=1, keepdims=True)
    distinctiveness = probability * np.log(
        probability / (counts.sum(axis=0) / counts.sum())
    )
    top_words = [
        (topic, int(word), float(probability[topic, word]))
        for topic, words in enumerate(np.argsort(-distinctiveness)[:, :words_per_topic])
        for word in words
    ]
    words = corpus.spark.createDataFrame(
        top_words, "topic_id int, word_no bigint, weight double"
    )
    return words.join(corpus.words, "word_no")


def fit_topic_model(
    corpus: Corpus, k: int = 12, words_per_topic: int = 15
) -> DataFrame:
    """Fit topics with online latent Dirichlet allocation. Counts are log-scaled and IDF-weighted
    so that repeated choruses and stop words do not form topics."""
    if not corpus.vocabulary_size:
        return corpus.spark.createDataFrame([], _TOPIC_DDL)
    tfidf = log1p("word_count") * log10((corpus.song_count + 1) / col("songs"))
    vectors = corpus.model_input(corpus.entries.withColumn("weight", tfidf))
    model = LDA(
        k=k, seed=SEED, maxIter=10, subsamplingRate=1.0, learningOffset=0.1
    ).fit(vectors)
    words = _top_topic_words(corpus, model, words_per_topic).selectExpr(
        "topic_id", "'word' AS item_type", "word_code AS item_code", "weight"
    )
    mixture = posexplode(vector_to_array("topicDistribution")).alias(
        "topic_id", "weight"
    )
    songs = model.transform(vectors).select("song_code", mixture)
    return words.union(songs.selectExpr("topic_id", "'song'", "song_code", "weight"))


def song_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs into twelve clusters by vocabulary using k-means."""
    return cluster_songs(
        Corpus(
            partition_and_sort_by_song(History.from_sources(spark, data_dir).facts())
        )
    )


def lyric_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve topics and return each topic's top words and each song's topic distribution.

    For `item_type` `word`, `weight` is the word's probability in the topic. For `song`, it is the
    topic's proportion of the song; each song's weights sum to 1.
    """
    return fit_topic_model(Corpus(History.from_sources(spark, data_dir).facts()))
