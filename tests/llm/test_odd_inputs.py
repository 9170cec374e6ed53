"""Test column-adding operators on edge-case rows, column name conflicts and empty tables."""

import pytest
from pyspark.sql.functions import col, lit

from cdcmart.llm.columns import word_count
from cdcmart.llm.factorization import TrainingConfig
from cdcmart.llm.fingerprints import with_fingerprints
from cdcmart.llm.language_id import identify_languages, learn_profiles
from cdcmart.llm.line_dedup import remove_repeated_runs
from cdcmart.llm.mixing import cyclic_weights, mix_sources
from cdcmart.llm.near_duplicates import group_near_duplicates
from cdcmart.llm.quality_classifier import QualityClassifier
from cdcmart.llm.quality_rules import apply_quality_rules, learn_references
from cdcmart.llm.toxicity import ToxicityClassifier
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    edge_case_rows,
    table,
    with_conflicting_columns,
)

FAST_TRAINING = TrainingConfig(rank=2, mixings=1, min_steps=2, batch_rows=4)


def make_labels(docs):
    return docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS label")


def score_quality(docs):
    metadata = {"source": col("source")}
    return QualityClassifier.train(
        docs, make_labels(docs), metadata, training=FAST_TRAINING
    ).score(docs)


def score_toxicity(docs):
    return ToxicityClassifier.train(
        docs, make_labels(docs), training=FAST_TRAINING
    ).score(docs)


def run_language_id(docs):
    return identify_languages(docs, learn_profiles(docs))


def run_quality_rules(docs):
    return apply_quality_rules(docs, learn_references(docs))


def run_source_mixing(docs):
    return mix_sources(docs, cyclic_weights(docs, [5, 2, 1]), word_count("text"), 1.5)


# Maps each operator to the conflicting columns it is expected to overwrite.
OPERATORS = {
    score_quality: {"score"},
    score_toxicity: {"score"},
    run_language_id: {"score", "lang_pred"},
    run_quality_rules: {"kept", "n_words"},
    run_source_mixing: {"copies", "target"},
    group_near_duplicates: {"kept", "component_id"},
    with_fingerprints: {"anchors"},
    remove_repeated_runs: {"removed_runs"},
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, operator):
    docs = with_conflicting_columns(table(spark, edge_case_rows()))
    rows = [row.asDict() for row in operator(docs).collect()]
    passthrough_values = [
        (row["doc_id"], row["source"], row["n_chars"]) for row in rows
    ]
    assert sorted(passthrough_values, key=repr) == sorted(
        to_sorted_rows(docs.select("doc_id", "source", "n_chars")), key=repr
    )
    overwritten = {
        name for name in CONFLICTING_COLUMN_NAMES for row in rows if row[name] != "mine"
    }
    assert overwritten == OPERATORS[operator]
    assert all(
        row[name] is not None for name in overwritten - {"component_id"} for row in rows
    )
    assert "score" not in overwritten or all(0 <= row["score"] <= 1 for row in rows)
    first, *duplicates = [row for row in rows if row["doc_id"] == 0]
    assert duplicates == [first, first]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result(spark, operator):
    result_df = operator(table(spark, []))
    assert result_df.collect() == [] and OPERATORS[operator] <= set(result_df.columns)


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_all_null_rows(spark, operator):
    assert len(operator(table(spark, [(None, None)] * 2)).collect()) == 2


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_invalid_utf8(spark, operator):
    invalid_utf8 = lit(b"a \xff b \xed\xa0\x80\n" * 9 + b"\xe4").cast("string")
    docs = table(spark, [(0, "", "aa"), (1, "", "aa")]).withColumn("text", invalid_utf8)
    assert len(operator(docs).drop("text").collect()) == 2
