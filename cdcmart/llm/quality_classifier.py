"""Quality classifier: a factorisation machine over word, structural and metadata features.

The pairwise terms capture feature interactions. For example, a low distinct-word ratio is normal in
a long text but suspicious in a short one, and uppercase is only normal alongside certain words.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, concat, inline, lit

from cdcmart.llm.columns import with_struct_fields
from cdcmart.llm.factorization import (
    FEATURES_DDL,
    Features,
    FactorizationMachine,
    TrainingConfig,
    fit,
    with_labels,
)
from cdcmart.llm.quality_rules import class_counts, line_counts
from cdcmart.llm.text import Words, text_udf


def structure_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute per-text features: square roots of ratios (to spread small values) and log sizes."""
    char_counts = class_counts(texts)
    n_chars = char_counts.sum(axis=1).clip(1)
    n_words = words.count().clip(1)
    n_lines, n_dup_lines = line_counts(texts)
    text_idx, _, counts = words.bag()
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, text_idx, counts)
    bigram_starts = words.window_starts(2)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.code]
    ratios = [
        *(char_counts.T / n_chars),
        np.bincount(text_idx, minlength=len(texts)) / n_words,
        max_word_freq / n_words,
        words.count(
            bigram_starts[words.code[bigram_starts] == words.code[bigram_starts + 1]]
        )
        / n_words,
        words.count((word_lengths > 1) & (word_lengths <= 3)) / n_words,
        n_dup_lines / n_lines.clip(1),
    ]
    sizes = [n_words, n_chars / n_words, n_words / n_lines.clip(1)]
    return np.column_stack([*np.sqrt(ratios), *np.log(sizes)])


def _extract_features(texts: pa.Array, tags: pa.Array) -> Features:
    words = Words.of(texts)
    return Features.of_words(
        structure_statistics(texts, words), words.terms()
    ).with_names(tags)


def _metadata_tags(metadata: Mapping[str, Column]) -> Column:
    """Build a "name value" tag per non-null value. The space prevents collisions with words."""
    tags = [
        concat(lit(f"{name} "), value.cast("string"))
        for name, value in metadata.items()
    ]
    return array_compact(array(*tags).cast("array<string>"))


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model and its `metadata` features, as named categorical column expressions."""

    machine: FactorizationMachine
    metadata: Mapping[str, Column]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Mapping[str, Column] | None = None,
        max_labels: int = 50_000,
        training: TrainingConfig = TrainingConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityClassifier:
        """Train on the documents matching up to `max_labels` of the `labels` (`doc_id`, `label`).

        Null labels and ids are ignored, multiple labels for an id are averaged, and duplicate rows
        count once. With no training examples, every score is 0.5.
        """
        metadata = metadata or {}
        labelled, label_column = with_labels(docs, labels, max_labels, id_column)
        features_udf = text_udf(
            lambda texts, tags: _extract_features(texts, tags).columns(), FEATURES_DDL
        )
        examples = labelled.select(
            col(id_column).alias("id"),
            col(label_column).alias("target"),
            inline(array(features_udf(text_column, _metadata_tags(metadata)))),
        )
        empty_text = pa.array([""])
        n_statistics = structure_statistics(empty_text, Words.of(empty_text)).shape[1]
        return cls(fit(examples, n_statistics, training), metadata)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score`, the probability of label 1, computed from the full text without a shuffle.

        Null text is treated as empty, and null metadata is ignored. Rows are scored independently,
        so duplicate rows get the same score.
        """
        model = self.machine

        def predict(texts: pa.Array, tags: pa.Array) -> dict:
            return {"score": model.probabilities(_extract_features(texts, tags))}

        score_udf = text_udf(predict, "score double")
        return with_struct_fields(
            docs, score_udf(text_column, _metadata_tags(self.metadata))
        )
