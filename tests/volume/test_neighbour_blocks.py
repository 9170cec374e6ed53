from cdcmart.operators.neighbours import approximate_neighbours
from tests.volume.meter import collect_shuffles


def test_replicated_vectors_use_integer_encoded_features(spark):
    vectors = spark.range(40).selectExpr(
        "string(id) AS id",
        "array('a', 'b' || id % 5) AS features",
        "array(1d, id) AS weights",
    )
    shuffles = collect_shuffles(
        approximate_neighbours(vectors, 2, block_vectors=8, hub_count=2)
    )
    (replica_shuffle,) = [
        s for s in shuffles if {"order_no", "features"} <= s.columns.keys()
    ]
    assert (
        replica_shuffle.rows > 40
        and replica_shuffle.columns["features"] == "array<int>"
    )
