"""The operators as jobs on a folder with `documents.parquet` and, for some, `labels.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, log2

from cdcmart.llm.columns import word_count
from cdcmart.llm.language_id import identify_languages, learn_profiles
from cdcmart.llm.line_dedup import remove_repeated_runs
from cdcmart.llm.mixing import cyclic_weights, mix_sources
from cdcmart.llm.near_duplicates import Similarity, group_near_duplicates
from cdcmart.llm.packing import pack_documents
from cdcmart.llm.quality_classifier import QualityClassifier
from cdcmart.llm.quality_rules import apply_quality_rules, learn_references
from cdcmart.llm.toxicity import ToxicityClassifier
from cdcmart.schema import Table
from cdcmart.scratch import materialize
from cdcmart.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# Training mix: source weights (assigned round-robin) and target size relative to the corpus.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_COPIES = 2
# Sequence packing: sequence length and end-of-document token id.
SEQUENCE_TOKENS = 2048
END_ID = 1


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, LABELS).filter(~_is_held_out(5, 0))
    return labels.select("doc_id", col(label_column).alias("label"))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(5, 0), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    labels = _training_labels(spark, data_dir, "quality")
    classifier = QualityClassifier.train(
        docs, labels, {"length": floor(log2("n_chars"))}
    )
    return _predictions(classifier.score(docs), threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    classifier = ToxicityClassifier.train(
        docs, _training_labels(spark, data_dir, "toxic")
    )
    return _predictions(classifier.score(docs), threshold=0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language with profiles trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    predictions = identify_languages(
        docs, learn_profiles(docs.filter(~_is_held_out(3, 1)))
    )
    return predictions.select(
        "doc_id", _is_held_out(3, 1), "lang_pred", "score", "accepted"
    )


def training_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Run `mix_sources` with the training mix's weights and limits."""
    return mix_sources(
        docs, cyclic_weights(docs, MIX_WEIGHTS), size, MIX_SHARE, MIX_MAX_COPIES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return training_mix(doc_sizes, col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, DOCUMENTS), END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the base rules and language references built from the corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return apply_quality_rules(
        docs.select("doc_id", "text"), learn_references(docs)
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose four-word shingles have Jaccard similarity >= 80%."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    grouped = group_near_duplicates(docs, Similarity(shingle_words=4, percent=80))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that appear earlier in the corpus."""
    deduplicated = remove_repeated_runs(read_table(spark, data_dir, DOCUMENTS))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")
