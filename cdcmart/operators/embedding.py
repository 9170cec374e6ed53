"""Dense embeddings for the columns of a large sparse matrix, by subspace iteration (Halko, 2011).

Row and column vectors are stored as DataFrames, and matrix multiplication is a join and a sum. Only
a Gram matrix, as wide as one vector, is ever collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cdcmart.operators.joins import broadcast_if_small, lookup_join
from cdcmart.operators.sparse import shard_count
from cdcmart.scratch import materialize


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _weighted_sums(entries: DataFrame, group_column: str, dimensions: int) -> DataFrame:
    sums = ", ".join(f"sum(weight * vector[{i}])" for i in range(dimensions))
    return entries.groupBy(group_column).agg(expr(f"array({sums}) AS vector"))


def _inner_products(df: DataFrame, vector: Column) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _as_matrix(batch[0])
            products = (block.T @ block).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    cells = df.select(vector).mapInArrow(
        compute_partial_sums, "cell bigint, product double"
    )
    sums = [
        total for _, total in sorted(cells.groupBy("cell").sum("product").collect())
    ]
    return np.reshape(sums, [round(len(sums) ** 0.5)] * 2)


def _orthonormalize(vectors: DataFrame, ignored: DataFrame) -> DataFrame:
    """Project out the `ignored` direction and orthonormalize, ordering by descending eigenvalue."""
    joined = materialize(vectors.join(ignored, "feature"))
    augmented = expr("array(ignored) || vector")
    gram = _inner_products(joined, augmented)
    if not gram.size:
        return joined.drop("ignored")
    coefficients = gram[0, 1:] / (gram[0, 0] or 1)
    projection = np.vstack([-coefficients, np.eye(len(coefficients))])
    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ gram @ projection)
    is_nonzero = eigenvalues > 1e-12 * np.trace(gram[1:, 1:])
    scales = is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    transform = (projection @ eigenvectors * scales)[:, ::-1]

    def change_basis(batch: pa.Array) -> pa.Array:
        return pa.array(list(_as_matrix(batch) @ transform))

    orthonormal = arrow_udf(change_basis, "array<double>")(augmented)
    return joined.select("feature", orthonormal.alias("vector"))


def column_vectors(
    entries: DataFrame, features: DataFrame, dimensions: int, passes: int, seed: int = 0
) -> DataFrame:
    """Embed each `feature` as a `vector` along the matrix's top singular directions, largest first.

    `entries` has `row`, `feature` and `weight`. `features` has one row per `feature`, and its
    `ignored` column defines a direction to project out: the vectors are kept orthogonal to it.

    The matrix is partitioned by row once and cached for all passes.
    """
    random_vector = f"transform(sequence(1, {dimensions}), i -> xxhash64(feature, i, {seed}) / 9e18)"
    vectors = features.selectExpr("feature", f"{random_vector} AS vector")
    feature_count = features.count()
    shards = shard_count(entries.sparkSession, entries.count())
    matrix = entries.repartition(shards, "row").sortWithinPartitions("row").persist()
    try:
        # Populate the cache first: Spark only uses its partitioning once it is materialized.
        matrix.count()
        for _ in range(passes):
            basis = broadcast_if_small(
                _orthonormalize(vectors, features), feature_count
            )
            row_vectors = _weighted_sums(
                lookup_join(matrix, basis, "feature"), "row", dimensions
            )
            joined = matrix.join(row_vectors.hint("merge"), "row")
            vectors = _weighted_sums(joined, "feature", dimensions)
        return materialize(vectors)
    finally:
        matrix.unpersist()
