"""A five-stage pipeline that turns a raw corpus into training sequences.

Every stage takes `(spark, docs, sf_dir)` but uses only `docs`. All but the last return the columns
of the documents table and drop any others. Every stage accepts null or duplicate `doc_id` values,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from cdcmart.llm.columns import WORD, word_count
from cdcmart.llm.language_id import identify_languages, learn_profiles
from cdcmart.llm.line_dedup import remove_repeated_runs
from cdcmart.llm.mixing import repeat_rows
from cdcmart.llm.near_duplicates import drop_near_duplicates
from cdcmart.llm.packing import pack_documents
from cdcmart.llm.queries import DOCUMENTS, END_ID, SEQUENCE_TOKENS, training_mix
from cdcmart.scratch import materialize
from cdcmart.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language profiles from the labelled documents and set `lang` to the prediction.

    Drop documents whose text is null, contains no letters or matches no known language.
    """
    identified_df = identify_languages(docs, learn_profiles(docs)).filter("accepted")
    return identified_df.withColumn("lang", col("lang_pred")).select(*DOCUMENTS.columns)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus and update `n_chars` for changed documents.

    Documents that lose all their words are dropped. Null and empty texts pass through unchanged.
    """
    has_removed_lines = col("n_removed_lines") > 0
    return (
        remove_repeated_runs(docs)
        .filter(~has_removed_lines | col("text").rlike(WORD))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENTS.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster.

    Documents without words are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def resample_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that word counts match the target source weights.

    Copies keep their `doc_id`. Documents without words are dropped, and a null source is treated
    as a separate source.
    """
    return repeat_rows(training_mix(docs, word_count("text"))).select(
        *DOCUMENTS.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the chunks with their token IDs and positions.

    Null text is treated as empty.
    """
    return pack_documents(docs, END_ID, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", resample_to_source_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
