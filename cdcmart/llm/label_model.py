"""A generative label model for weak supervision (based on Ratner et al., 2016).

The true label is a latent variable that generates the votes. Voters (labeling functions) are not
assumed to be independent: in a Chow-Liu forest, each may depend on the voter it is most correlated
with given the label, so similar voters are not overcounted. Expectation maximization estimates the
forest and all accuracies from the frequency of each vote pattern, with or without known labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, getbit, lit, tanh

# Distinct vote patterns are collected to the driver; this limit caps them at 2 ** 24.
MAX_VOTERS = 24

# Additive smoothing for each joint count of two votes and a label.
_SMOOTHING = 0.05
# Minimum normalized mutual information needed to link two voters, per EM iteration. Early
# iterations link only near-duplicate voters; otherwise the edges would explain away the label.
_MIN_DEPENDENCES = [0.9] * 30 + [0.1] * 10


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    `joint[y, i, a, j, b]` is the probability of label y, vote a by voter i and vote b by voter j.
    `parents` holds each voter's parent in the forest; a root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def _single(self) -> np.ndarray:
        return np.einsum("yiaib->yia", self.joint)

    @property
    def precisions(self) -> np.ndarray:
        """Each voter's precision: P(label = 1 | vote = 1)."""
        return self._single[1, :, 1] / self._single[:, :, 1].sum(axis=0)

    @property
    def recalls(self) -> np.ndarray:
        """Each voter's recall: P(vote = 1 | label = 1)."""
        return self._single[1, :, 1] / self._single[1].sum(axis=1)

    def _log_odds(self) -> np.ndarray:
        """Return each voter's log-odds term, indexed by its own vote and its parent's.

        The prior is split evenly across voters.
        """
        voters = np.arange(len(self.parents))
        pair_probs = self.joint[:, voters, :, self.parents, :]
        is_root = self.parents == voters
        pair_probs[is_root] = self._single.swapaxes(0, 1)[is_root, :, :, None]
        conditional_probs = pair_probs / pair_probs.sum(axis=2, keepdims=True)
        prior = np.log(self.joint[1].sum() / self.joint[0].sum())
        return np.log(conditional_probs[:, 1] / conditional_probs[:, 0]) + prior / len(
            voters
        )

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes."""
        terms = self._log_odds()[
            np.arange(len(self.parents)), votes, votes[:, self.parents]
        ]
        return (1 + np.tanh(terms.sum(axis=1) / 2)) / 2

    def posterior(self, votes: Column) -> Column:
        """Return the probability of label 1 for a bitmask column where bit i is voter i's vote."""
        terms = [
            lit(logits.ravel().tolist())[
                2 * getbit(votes, lit(i)) + getbit(votes, lit(j))
            ]
            for (i, j), logits in zip(
                enumerate(self.parents.tolist()), self._log_odds()
            )
        ]
        return (1 + tanh(sum(terms) / 2)) / 2


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, using Prim's algorithm.

    Only edges with positive weight are included.
    """
    parents = np.arange(len(weights))
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights.max() > 0 else child
        ), True
    return parents


def _fit_max_likelihood(
    votes: np.ndarray, label_counts: np.ndarray, min_dependence: float
) -> LabelModel:
    """Fit by maximum likelihood to vote patterns seen `label_counts[y]` times with label y."""
    num_voters = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_voters)
    counts = (
        np.stack([(one_hot.T * weights) @ one_hot for weights in label_counts])
        + _SMOOTHING
    )
    joint = counts.reshape(2, num_voters, 2, num_voters, 2) / (
        label_counts.sum() + 8 * _SMOOTHING
    )
    p_yi, p_yj, p_y = (joint.sum(axis=axes, keepdims=True) for axes in (4, 2, (2, 4)))
    mutual_info = (joint * np.log(joint * p_y / (p_yi * p_yj))).sum(axis=(0, 2, 4))
    entropy = mutual_info.diagonal()
    is_dependent = mutual_info > min_dependence * np.minimum.outer(entropy, entropy)
    return LabelModel(joint, _max_spanning_forest(mutual_info * is_dependent))


def _initial_label_counts(votes: np.ndarray, pattern_counts: np.ndarray) -> np.ndarray:
    """Initialize posteriors so that two votes imply label 1. Overlapping voters share one vote."""
    cooccurrence = (votes.T * pattern_counts) @ votes + _SMOOTHING
    overlap = cooccurrence**2 / np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    return (votes @ (1 / overlap.sum(axis=1)) / 2).clip(max=1) ** 2


def fit_label_model(votes_df: DataFrame, num_voters: int) -> LabelModel:
    """Fit a label model to rows of `votes` (one bit per voter) and a nullable `label` in [0, 1]."""
    if not 0 < num_voters <= MAX_VOTERS:
        raise ValueError(f"between 1 and {MAX_VOTERS} voters are supported")
    pattern_counts = (
        votes_df.groupBy("votes")
        .agg(
            expr("nvl(sum(1 - label), 0d) AS zeros"),
            expr("nvl(sum(label), 0d) AS ones"),
            expr("count_if(label IS NULL) AS unknown"),
        )
        .toArrow()
        .sort_by("votes")
    )
    bitmasks, negatives, positives, unlabeled = (
        column.to_numpy() for column in pattern_counts.columns
    )
    votes = (bitmasks[:, None] >> np.arange(num_voters) & 1).astype(np.int8)
    posteriors = _initial_label_counts(votes, negatives + positives + unlabeled)
    for min_dependence in _MIN_DEPENDENCES:
        expected_counts = np.stack(
            [
                negatives + unlabeled * (1 - posteriors),
                positives + unlabeled * posteriors,
            ]
        )
        model = _fit_max_likelihood(votes, expected_counts, min_dependence)
        posteriors = model.posteriors(votes)
    return model
