from cdcmart.operators.embedding import column_vectors
from tests.volume.meter import (
    FACT_ROW_COUNT,
    count_fact_shuffle_passes,
    collect_shuffles,
)


def test_matrix_is_not_reshuffled_per_iteration(spark, write_shuffles):
    entries = spark.range(FACT_ROW_COUNT).selectExpr(
        "id DIV 20 row", "id % 20 feature", "sqrt(id) weight"
    )
    features = spark.range(20).selectExpr("id AS feature", "0d AS ignored")
    vectors = column_vectors(entries, features, dimensions=2, passes=2)
    assert count_fact_shuffle_passes(collect_shuffles(vectors) + write_shuffles) <= 1
    assert vectors.count() == 20
