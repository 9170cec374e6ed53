"""Genre classification from song lyrics."""

from __future__ import annotations

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, lit, log1p

from cdcmart.plans.history.current import History
from cdcmart.plans.mining.corpus import Corpus
from cdcmart.schema import UNKNOWN_CODE, Table
from cdcmart.scratch import materialize
from cdcmart.storage.warehouse import Stage, Warehouse

logger = logging.getLogger(__name__)

PREDICTIONS = Table(
    "genre_predictions", "song_code string, genre_code string, predicted_genre string"
)

_HAS_GENRE = f"genre_code != '{UNKNOWN_CODE}'"
# Deterministic train/test split: hold out 3/16 of the labelled songs by a hash of the song code.
_IS_TRAINING = f"{_HAS_GENRE} AND left(sha2(song_code, 256), 1) NOT IN ('0', '1', '2')"


def predict_genres(facts: DataFrame) -> DataFrame:
    """Return a `predicted_genre` for each held-out or unlabelled song.

    Uses complement naive Bayes on log-scaled counts (Rennie et al., 2003), which handles class
    imbalance. Songs without a positive word count fall back to the most frequent genre.
    """
    corpus = Corpus(facts, keep=["genre_code"])
    songs = materialize(corpus.stored.select("song_code", "genre_code").distinct())
    training = songs.filter(_IS_TRAINING)
    to_predict = songs.filter(f"NOT ({_IS_TRAINING})")
    genre_counts = training.groupBy("genre_code").count()
    majority_class = genre_counts.orderBy(desc("count"), "genre_code").first()
    fallback = lit(majority_class and majority_class.genre_code).cast("string")
    if corpus.facts.filter(_IS_TRAINING).isEmpty():
        return to_predict.withColumn("predicted_genre", fallback)
    vectors = corpus.model_input(
        corpus.entries.withColumn("weight", log1p("word_count"))
    )
    # Predictions are indices into the genres seen in training, so fit the indexer on those only.
    examples = vectors.join(training, "song_code")
    indexer = StringIndexer(inputCol="genre_code", outputCol="label").fit(examples)
    model = NaiveBayes(modelType="complement").fit(indexer.transform(examples))
    decoder = IndexToString(
        inputCol="prediction", outputCol="guess", labels=indexer.labels
    )
    scored = decoder.transform(
        model.transform(vectors.join(to_predict, "song_code", "left_semi"))
    )
    return to_predict.join(scored, "song_code", "left").select(
        "song_code", "genre_code", coalesce("guess", fallback).alias("predicted_genre")
    )


def predict_missing_genres(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store genre predictions for unlabelled songs and for a held-out test set.

    Test accuracy is written to the audit table and the Python log.
    """
    history = History.from_sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction(Stage("predict_genres", (PREDICTIONS,))) as tx:
        tx.truncate(PREDICTIONS)
        metrics = tx.append(
            PREDICTIONS,
            predict_genres(history.facts(history.songs_with_genre())),
            held_out=f"count_if({_HAS_GENRE})",
            correct="count_if(genre_code = predicted_genre)",
        )
        accuracy = metrics["correct"] / max(metrics["held_out"], 1)
        message = f"Held-out accuracy: {accuracy:.3f} on {metrics['held_out']} songs"
        tx.log.add(message)
        logger.info(message)
    return warehouse.read(PREDICTIONS)
