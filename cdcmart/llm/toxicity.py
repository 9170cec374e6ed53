"""A toxicity classifier trained by weak supervision.

Lexicon and regex voters (labeling functions) vote on every document. A label model estimates the
voters' accuracies and correlations from those votes and produces a probability per document. A
linear classifier is trained on these posterior labels. It uses the voters' hit rates as continuous
features, and also learns from words that no voter covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline

from cdcmart.llm.columns import with_struct_fields
from cdcmart.llm.factorization import (
    FEATURES_DDL,
    Features,
    FactorizationMachine,
    TrainingConfig,
    fit,
    with_labels,
)
from cdcmart.llm.label_model import LabelModel, fit_label_model
from cdcmart.llm.text import text_udf
from cdcmart.llm.voters import BUILT_IN_VOTERS, TokenizedTexts, Voter, mine_voters
from cdcmart.operators.joins import lookup_join
from cdcmart.scratch import materialize


def _compute_votes(texts: pa.Array, voters: Sequence[Voter]) -> dict:
    tokenized = TokenizedTexts(texts)
    votes = np.column_stack([voter.assess(tokenized)[1] for voter in voters])
    return {"votes": votes @ (1 << np.arange(len(voters)))}


def _extract_features(texts: pa.Array, voters: Sequence[Voter]) -> Features:
    """Extract word features, plus each voter's vote and log-scaled hit rate."""
    tokenized = TokenizedTexts(texts)
    hits, votes = zip(*[voter.assess(tokenized) for voter in voters])
    dense = np.vstack([votes, np.log1p(100 * np.array(hits) / tokenized.sizes)]).T
    return Features.of_words(dense, tokenized.terms)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained model: the `voters`, the fitted `label_model` and the `linear` classifier."""

    voters: Sequence[Voter]
    label_model: LabelModel
    linear: FactorizationMachine

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = BUILT_IN_VOTERS,
        max_labels: int = 50_000,
        training: TrainingConfig = TrainingConfig(rank=0),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicityClassifier:
        """Fit the label model to all documents, and the classifier to up to `max_labels` of them.

        Ground-truth `labels` (`doc_id`, `label`) are optional. Additional lexicons are mined from
        up to `max_labels` of them, and all of them supervise the label model. Null labels count as
        unknown, multiple labels for one id are averaged, and rows with a null id only contribute
        votes. If there are no training documents, every score is 0.5.
        """
        docs = docs.select(
            col(id_column).alias("doc_id"), col(text_column).alias("text")
        )
        if labels is None:
            labels = docs.limit(0).selectExpr("doc_id", "0 AS label")
        else:
            labeled_docs, label_column = with_labels(docs, labels, max_labels, "doc_id")
            mined = mine_voters(
                labeled_docs.selectExpr("text", f"{label_column} >= 0.5 AS is_toxic")
            )
            voters = [*voters, *mined]

        votes_udf = text_udf(
            lambda texts: _compute_votes(texts, voters), "votes bigint"
        )
        known_labels = labels.groupBy("doc_id").agg(expr("avg(double(label)) AS label"))
        votes = docs.select("doc_id", votes_udf("text")["votes"].alias("votes"))
        votes_with_labels = materialize(
            lookup_join(votes, known_labels, "doc_id", "left")
        )
        label_model = fit_label_model(votes_with_labels, len(voters))

        posterior = coalesce("label", label_model.posterior(col("votes")))
        posteriors = votes_with_labels.withColumn("label", posterior)
        training_docs, target_column = with_labels(
            docs, posteriors, max_labels, "doc_id"
        )
        features_udf = text_udf(
            lambda texts: _extract_features(texts, voters).columns(), FEATURES_DDL
        )
        examples = training_docs.select(
            col("doc_id").alias("id"),
            col(target_column).alias("target"),
            inline(array(features_udf("text"))),
        )
        return cls(voters, label_model, fit(examples, 2 * len(voters), training))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score`, the probability that the whole text is toxic, without a shuffle.

        Null text is treated as empty. Rows are scored independently, so duplicate rows get the same
        score.
        """

        def predict(texts: pa.Array) -> dict:
            return {
                "score": self.linear.probabilities(
                    _extract_features(texts, self.voters)
                )
            }

        return with_struct_fields(docs, text_udf(predict, "score double")(text_column))
