"""Build sparse vectors in Spark and process them as NumPy arrays in bounded shards or tiles."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Maximum matrix entries a task holds in memory, and the minimum that justifies the task overhead.
MAX_SHARD_ENTRIES = 4_000_000
MIN_SHARD_ENTRIES = 50_000

_DENSE_COLUMNS = 4096


def shard_count(spark: SparkSession, num_entries: int) -> int:
    """Return a shard count that bounds shard size and uses all cores if there is enough data."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_entries // MIN_SHARD_ENTRIES
    )
    return max(num_entries // MAX_SHARD_ENTRIES + 1, parallelism)


def task_count(spark: SparkSession, num_shards: int) -> int:
    """Return one task per shard, capped at 32 per core. Above the cap, tasks run several shards."""
    return min(num_shards, 32 * spark.sparkContext.defaultParallelism)


def sparse_vectors(entries: DataFrame, *key: str) -> DataFrame:
    """Aggregate `feature`, `weight` rows into `features` and `weights` arrays, sorted by feature.

    A vector has one entry per feature, so its length is bounded by vocabulary size, not input size.
    """
    return (
        entries.groupBy(*key)
        .agg(
            expr(
                "sort_array(collect_list(struct(feature, double(weight) AS weight))) AS cells"
            )
        )
        .selectExpr(*key, "cells.feature AS features", "cells.weight AS weights")
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def dictionary_encode(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return each value's zero-based dictionary index, and the dictionary of distinct values."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Derive independent 64-bit hashes for the given `seed` using the SplitMix64 finaliser."""
    mixed = hashes + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def stable_hashes(values: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across tasks."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


class SparseRows:
    """Sparse matrix view of an Arrow table's `features` and `weights`. Weights default to 1."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        self.lengths = (
            pc.list_value_length(table["features"]).to_numpy().astype(np.int64)
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.columns, self.features = dictionary_encode(
            pc.list_flatten(table["features"])
        )
        if "weights" in table.column_names:
            self.weights = pc.list_flatten(table["weights"]).to_numpy()
        else:
            self.weights = np.ones(len(self.columns), np.float32)

    def dot(self, left: Sequence[int], right: Sequence[int]) -> np.ndarray:
        """Compute the pairwise dot products of the `left` and `right` rows.

        Only features present on both sides are converted to dense form, in bounded chunks.
        """
        entry_indices = [
            concat_ranges(self.starts[rows], self.lengths[rows])
            for rows in (left, right)
        ]
        shared_columns = np.intersect1d(
            self.columns[entry_indices[0]], self.columns[entry_indices[1]]
        )
        products = np.zeros((len(left), len(right)))
        for offset in range(0, len(shared_columns), _DENSE_COLUMNS):
            columns = shared_columns[offset : offset + _DENSE_COLUMNS]
            dense_left = self._dense(left, entry_indices[0], columns)
            products += dense_left @ self._dense(right, entry_indices[1], columns).T
        return products

    def cosines(self, left: Sequence[int], right: Sequence[int]) -> np.ndarray:
        """Compute pairwise cosine similarity of `left` and `right` rows. Rows must be non-zero."""
        norms = np.sqrt(np.add.reduceat(self.weights**2, self.starts))
        return (self.dot(left, right) / np.outer(norms[left], norms[right])).clip(-1, 1)

    def _dense(
        self, rows: Sequence[int], entry_indices: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        col_indices = np.searchsorted(columns, self.columns[entry_indices]).clip(
            max=len(columns) - 1
        )
        mask = columns[col_indices] == self.columns[entry_indices]
        row_indices = np.repeat(np.arange(len(rows)), self.lengths[rows])
        dense = np.zeros((len(rows), len(columns)), self.weights.dtype)
        dense[row_indices[mask], col_indices[mask]] = self.weights[entry_indices[mask]]
        return dense
