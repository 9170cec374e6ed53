"""Tests for the factorisation machine, label model and classifiers. Abusive text is synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from cdcmart.llm import factorization
from cdcmart.llm.factorization import (
    HASHED_FEATURES,
    Features,
    FactorizationMachine,
    TrainingConfig,
)
from cdcmart.llm.label_model import fit_label_model
from cdcmart.llm.quality_classifier import QualityClassifier
from cdcmart.llm.queries import DOCUMENTS, LABELS, quality_scores, toxicity_scores
from cdcmart.llm.toxicity import ToxicityClassifier
from cdcmart.llm.voters import CONTEMPT, DEHUMANISING, NAME_CALLING, mine_voters
from cdcmart.sources.tables import read_table
from tests.compare import to_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text, table, write_corpus


def collect_scores(scored_df) -> np.ndarray:
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def create_labels_df(spark, labels):
    return spark.createDataFrame(
        list(enumerate(map(int, labels))), "doc_id bigint, label int"
    )


def insert_cue_words(rng, text, cues, count):
    words = text.split() + rng.sample(cues, count)
    return " ".join(rng.sample(words, len(words)))


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        rng.normal(0, 0.3, (5, HASHED_FEATURES + 3)), np.zeros(2), np.ones(2)
    )
    hashed_indices = rng.integers(HASHED_FEATURES, size=9)
    values = rng.random(9)
    features = Features(
        np.array([[0.5, -1.0]]), np.zeros(9, int), hashed_indices, values
    )
    entries = [*zip(hashed_indices, values), *enumerate([1, 0.5, -1], HASHED_FEATURES)]
    weights = model.table[0]
    factors = model.table[1:].T
    logit = sum(weights[i] * x for i, x in entries)
    logit += sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    assert model.probabilities(features) == pytest.approx([1 / (1 + np.exp(-logit))])


def test_factors_learn_word_metadata_interaction(spark, monkeypatch):
    monkeypatch.setattr(factorization, "_SHARD_VALUES", 3000)
    rows = [(i, ["abcd", "efgh"][i % 2], None, "xy"[i // 2 % 2]) for i in range(400)]
    y_true = np.array([i % 2 != i // 2 % 2 for i in range(400)])
    docs = table(spark, rows)
    labels_df = create_labels_df(spark, y_true[:300])

    def compute_held_out_accuracy(rank: int) -> float:
        config = TrainingConfig(rank=rank, factor_rate=0.2)
        metadata = {"site": col("source")}
        classifier = QualityClassifier.train(docs, labels_df, metadata, training=config)
        return ((collect_scores(classifier.score(docs)) > 0.5) == y_true)[300:].mean()

    assert compute_held_out_accuracy(4) == 1 and compute_held_out_accuracy(0) <= 0.75


def test_scores_default_to_one_half_without_training_labels(spark):
    docs = create_documents_df(spark, ["some text", "", None])
    classifier = QualityClassifier.train(docs, create_labels_df(spark, []))
    assert list(collect_scores(classifier.score(docs))) == [0.5] * 3


@pytest.mark.parametrize(
    "job, column, threshold",
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_job_is_accurate_without_label_or_metadata_leakage(
    spark, medium_dir, tmp_path, job, column, threshold
):
    labels_df = read_table(spark, medium_dir, LABELS)
    labels_by_id = dict(labels_df.select("doc_id", column).collect())
    scored_rows = to_sorted_rows(job(spark, medium_dir))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    held_out_pairs = [
        (labels_by_id[i], pred)
        for i, held_out, _, pred in scored_rows
        if held_out and i in labels_by_id
    ]
    assert np.mean([label == pred for label, pred in held_out_pairs]) > 0.95
    assert all(
        np.mean([pred == y for label, pred in held_out_pairs if label == y]) > 0.6
        for y in (0, 1)
    )

    docs = read_table(spark, medium_dir, DOCUMENTS)
    perturbed_dir = write_corpus(
        tmp_path, docs.withColumns({"lang": lit("?"), "source": lit("?")})
    )
    flipped_label = expr(f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {column}, {column})")
    labels_df.withColumn(column, flipped_label).write.parquet(
        f"{perturbed_dir}/labels.parquet"
    )
    rescored_rows = to_sorted_rows(job(spark, perturbed_dir))
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows], abs=1e-4
    )


def test_label_model_estimates_accuracies_and_discounts_duplicate_voters(spark):
    rng = np.random.default_rng(2)
    y_true = rng.random(40_000) < 0.25
    recalls = np.array([0.8, 0.6, 0.5, 0.7])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.15])
    votes = rng.random((len(y_true), 4)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]]).astype(int)
    bitmasks = (votes @ (1 << np.arange(6))).tolist()
    votes_df = spark.createDataFrame(bitmasks, "bigint").selectExpr(
        "value votes", "double(NULL) label"
    )
    model = fit_label_model(votes_df, 6)
    assert model.recalls[:4] == pytest.approx(recalls, abs=0.05)
    assert model.precisions == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.05
    )
    edges = [
        {voter, parent} for voter, parent in enumerate(model.parents) if voter != parent
    ]
    assert len(edges) == 2 and set.union(*edges) == {3, 4, 5}
    duplicate_posterior, independent_posterior = model.posteriors(
        np.array([[0, 0, 0, 1, 1, 1], [1, 0, 1, 0, 0, 0]])
    )
    assert duplicate_posterior < 0.2 < 0.9 < independent_posterior
    spark_posteriors = (
        votes_df.limit(50).select(model.posterior(col("votes"))).collect()
    )
    assert [p for (p,) in spark_posteriors] == pytest.approx(
        model.posteriors(votes[:50])
    )


def test_learns_toxicity_without_labels_and_detects_it_at_end_of_long_text(spark):
    rng = random.Random(3)
    toxic_words = [*NAME_CALLING, *CONTEMPT, *DEHUMANISING]
    y_true = np.arange(600) % 6 == 0
    texts = [
        insert_cue_words(
            rng, generate_text(rng, rng.choice([40, 200, 900])), toxic_words, 4 * y
        )
        for y in y_true
    ]
    classifier = ToxicityClassifier.train(create_documents_df(spark, texts))
    long_text = generate_text(rng, 50_000)
    unseen_texts = [long_text + " You are a stupid idiot, scum!", long_text, "", None]
    y_pred = (
        collect_scores(
            classifier.score(create_documents_df(spark, texts + unseen_texts))
        )
        > 0.5
    )
    assert list(y_pred) == [*y_true, True, False, False, False]


def test_learns_toxicity_in_unknown_language_from_few_labels(spark):
    rng = random.Random(4)
    toxic_words = [f"жу{letter}ба" for letter in "бвгдзклм"]
    y_true = np.arange(900) % 6 == 0
    docs = create_documents_df(
        spark,
        [
            insert_cue_words(rng, generate_text(rng, 80, "cc"), toxic_words, 3 * y)
            for y in y_true
        ],
    )
    classifier = ToxicityClassifier.train(docs, create_labels_df(spark, y_true[:300]))
    assert ((collect_scores(classifier.score(docs)) > 0.5) == y_true)[
        300:
    ].mean() > 0.99


def test_voter_mining_ignores_benign_words_in_duplicated_toxic_text(spark):
    rng = random.Random(5)
    rows = [("harmless words beside a cue grrr", True)] * 50
    rows += [(generate_text(rng, 20) + " grrr" * (i < 9), i < 9) for i in range(90)]
    voters = mine_voters(spark.createDataFrame(rows, "text string, is_toxic boolean"))
    assert "grrr" in voters[0].entries and "harmless" not in voters[0].entries
