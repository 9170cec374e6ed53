"""A factorization machine classifier (Rendle, 2010) with distributed training on Spark.

Each feature has a weight and a short vector of latent factors, and the interaction of two features
is the dot product of their factors. Summing over all pairs takes linear time, using
(square of the sum - sum of the squares) / 2. With no factors, this is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    size,
    stddev_pop,
    xxhash64,
)

from cdcmart.llm.columns import unused_column_name
from cdcmart.llm.text import Words, lengths_to_offsets, string_hashes
from cdcmart.operators.joins import broadcast_if_small, lookup_join
from cdcmart.operators.sparse import concat_ranges, task_count
from cdcmart.scratch import materialize, materialize_counted

# Number of hash buckets for words and other named features. This fixes the model size.
HASHED_FEATURES = 1 << 18
FEATURES_DDL = "dense array<float>, hashed array<int>, values array<float>"

# Approximate number of feature values per training task.
_SHARD_VALUES = 2_000_000
# Dense features are standardized with a floor on the standard deviation, then clipped.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 5


@dataclass(frozen=True)
class Features:
    """Features for a batch of texts: a `dense` row per text and sparse `hashed` feature `values`."""

    dense: np.ndarray
    text_no: np.ndarray
    hashed: np.ndarray
    values: np.ndarray

    @classmethod
    def of_words(cls, dense: np.ndarray, words: Words) -> Features:
        """Build an L2-normalized bag-of-words vector per text from log-scaled word counts."""
        text_idx, word_idx, counts = words.bag()
        weights = np.log1p(counts)
        norms = np.sqrt(np.bincount(text_idx, weights**2))
        return cls(
            dense,
            text_idx,
            _hash_features(words.vocabulary)[word_idx],
            weights / norms[text_idx],
        )

    @classmethod
    def of_columns(cls, table: pa.Table) -> Features:
        dense, hashed, values = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("dense", "hashed", "values")
        )
        text_idx = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["hashed"]).to_numpy()
        )
        return cls(dense.reshape(len(table), -1), text_idx, hashed, values)

    def with_names(self, names: pa.Array) -> Features:
        """Return a copy with a hashed indicator feature added for each name in each text's list."""
        text_idx = np.repeat(
            np.arange(len(names)), pc.list_value_length(names).to_numpy()
        )
        return Features(
            self.dense,
            np.concatenate([self.text_no, text_idx]),
            np.concatenate([self.hashed, _hash_features(names.flatten())]),
            np.concatenate([self.values, np.ones(len(text_idx))]),
        )

    def columns(self) -> dict:
        """Convert to Arrow columns with the `FEATURES_DDL` schema, one row per text."""
        num_texts, width = self.dense.shape
        sort_order = np.argsort(self.text_no, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.text_no, minlength=num_texts))
        to_lists = pa.ListArray.from_arrays
        return {
            "dense": to_lists(
                np.arange(num_texts + 1) * width, self.dense.ravel().astype(np.float32)
            ),
            "hashed": to_lists(offsets, self.hashed[sort_order].astype(np.int32)),
            "values": to_lists(offsets, self.values[sort_order].astype(np.float32)),
        }


def _hash_features(names: pa.Array) -> np.ndarray:
    return (string_hashes(names) % np.uint64(HASHED_FEATURES)).astype(np.intp)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _forward(
    table: np.ndarray,
    num_rows: int,
    row: np.ndarray,
    feature: np.ndarray,
    value: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each example's logit and its gradient with respect to each entry's parameters.

    The gradients are returned as one array per row of `table`.
    """
    logits = np.bincount(row, table[0, feature] * value, num_rows)
    grads = [value]
    for factors in table[1:]:
        terms = factors[feature] * value
        sums = np.bincount(row, terms, num_rows)
        logits += (sums**2 - np.bincount(row, terms**2, num_rows)) / 2
        grads.append(value * (sums[row] - terms))
    return logits, grads


@dataclass(frozen=True)
class FactorizationMachine:
    """A trained model. Row 0 of `table` holds the linear weights; the rest hold latent factors.

    Its columns are the hashed features, a bias term and the dense features, which are standardized
    using `centre` (mean) and `spread` (standard deviation).
    """

    table: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def entries(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all features in COO format: row indices, `table` column indices and values."""
        num_texts = len(features.dense)
        scaled = ((features.dense - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        dense = np.column_stack([np.ones(num_texts), scaled])
        row, column = np.indices(dense.shape).reshape(2, -1)
        return (
            np.concatenate([features.text_no, row]),
            np.concatenate([features.hashed, column + HASHED_FEATURES]),
            np.concatenate([features.values, dense.ravel()]),
        )

    def probabilities(self, features: Features) -> np.ndarray:
        return _sigmoid(
            _forward(self.table, len(features.dense), *self.entries(features))[0]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each shard runs enough epochs to reach `min_steps` steps."""

    rank: int = 8
    mixings: int = 3
    min_steps: int = 200
    batch_rows: int = 32
    weight_rate: float = 0.3
    factor_rate: float = 0.02
    decay: float = 0.003
    seed: int = 0


def _train_shard(
    model: FactorizationMachine, shard: pa.Table, training: TrainingConfig
) -> pa.Table:
    """Minimize log loss on one shard with AdaGrad. Return parameter deltas for its features."""
    shard = shard.sort_by("order")
    targets = shard["target"].to_numpy()
    row, feature, value = model.entries(Features.of_columns(shard))
    sort_order = np.argsort(row, kind="stable")
    lengths = np.bincount(row)
    offsets = lengths_to_offsets(lengths)
    table = model.table.copy()
    grad_sq_sums = np.ones_like(model.table)
    learning_rates = np.array(
        [training.weight_rate] + [training.factor_rate] * training.rank
    )[:, None]
    epochs = -(-training.min_steps * training.batch_rows // len(shard))
    shuffled_idx = np.random.default_rng(training.seed).permutation(
        epochs * len(shard)
    ) % len(shard)
    for batch in np.array_split(shuffled_idx, len(shuffled_idx) // training.batch_rows):
        entry_idx = sort_order[concat_ranges(offsets[batch], lengths[batch])]
        batch_row = np.repeat(np.arange(len(batch)), lengths[batch])
        active_idx, batch_column = np.unique(feature[entry_idx], return_inverse=True)
        parameters = table[:, active_idx]
        logits, logit_grads = _forward(
            parameters, len(batch), batch_row, batch_column, value[entry_idx]
        )
        errors = (_sigmoid(logits) - targets[batch])[batch_row]
        gradient = np.stack(
            [np.bincount(batch_column, errors * grad) for grad in logit_grads]
        )
        gradient += training.decay * parameters
        grad_sq_sums[:, active_idx] = active_sq_sums = (
            grad_sq_sums[:, active_idx] + gradient**2
        )
        table[:, active_idx] = parameters - learning_rates * gradient / np.sqrt(
            active_sq_sums
        )
    active_idx = np.flatnonzero(np.bincount(feature))
    deltas = (table[:, active_idx] - model.table[:, active_idx]).astype(np.float32)
    return pa.table(
        {"feature": active_idx} | {f"line_{i}": delta for i, delta in enumerate(deltas)}
    )


def _init_model(
    examples: DataFrame, dense_width: int, training: TrainingConfig
) -> FactorizationMachine:
    dense = [col("dense")[i] for i in range(dense_width)]
    means, stddevs = examples.agg(
        array(*[coalesce(avg(value), lit(0.0)) for value in dense]),
        array(*[greatest(stddev_pop(value), lit(_MIN_STDDEV)) for value in dense]),
    ).first()
    table = np.zeros((1 + training.rank, HASHED_FEATURES + 1 + dense_width), np.float32)
    return FactorizationMachine(
        table, np.array(means, np.float32), np.array(stddevs, np.float32)
    )


def _train_round(
    model: FactorizationMachine,
    sharded: DataFrame,
    shards: int,
    training: TrainingConfig,
) -> FactorizationMachine:
    delta_columns = [f"line_{i}" for i in range(len(model.table))]
    schema = ", ".join(["feature bigint", *[f"{name} float" for name in delta_columns]])
    deltas = (
        sharded.groupBy("shard")
        .applyInArrow(lambda shard: _train_shard(model, shard, training), schema)
        .groupBy("feature")
        .agg(
            *[
                (F.sum(name) / shards).cast("float").alias(name)
                for name in delta_columns
            ]
        )
        .toArrow()
    )
    table = model.table.copy()
    table[:, deltas["feature"].to_numpy()] += [
        deltas[name].to_numpy() for name in delta_columns
    ]
    return replace(model, table=table)


def fit(
    examples: DataFrame, dense_width: int, training: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on deduplicated rows of `id`, features and a `target` in [0, 1].

    Uses iterative parameter mixing (McDonald et al., 2010): bounded-size shards train in parallel
    from the same model, and their updates are averaged. Only the fixed-size model is broadcast and
    collected. The result is independent of row order. With no examples, all scores are 0.5.
    """
    row_hash = xxhash64("id", "dense", "hashed", "target")
    examples = materialize(
        examples.withColumn("order", row_hash).dropDuplicates(["order"])
    )
    model = _init_model(examples, dense_width, training)
    (num_values,) = examples.agg(F.sum(size("hashed") + dense_width + 1)).first()
    if not num_values:
        return model
    rng = np.random.default_rng(training.seed)
    model.table[1:] = rng.normal(0, 0.01, model.table[1:].shape)
    shards = num_values // _SHARD_VALUES + 1
    sharded = examples.withColumn("shard", pmod("order", lit(shards)).cast("int"))
    sharded = sharded.repartitionById(
        task_count(examples.sparkSession, shards), "shard"
    ).persist()
    try:
        for seed in rng.integers(1 << 31, size=training.mixings).tolist():
            model = _train_round(model, sharded, shards, replace(training, seed=seed))
    finally:
        sharded.unpersist()
    return model


def with_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int,
    id_column: str,
    how: str = "inner",
) -> tuple[DataFrame, str]:
    """Join up to `max_labels` of the `labels` (`doc_id`, `label`) to `docs`.

    Labels are sampled by id hash. Nulls are dropped and multiple labels for one id are averaged.
    Returns the joined DataFrame and the name of its label column.
    """
    label_column = unused_column_name(docs)
    sampled, count = materialize_counted(
        labels.dropna(subset=["doc_id", "label"])
        .groupBy(col("doc_id").alias(f"{label_column}_id"))
        .agg(avg(col("label").cast("double")).alias(label_column))
        .orderBy(xxhash64(f"{label_column}_id"))
        .limit(max_labels)
    )
    keyed = docs.withColumn(f"{label_column}_id", col(id_column))
    return (
        lookup_join(
            keyed, broadcast_if_small(sampled, count), f"{label_column}_id", how
        ),
        label_column,
    )
