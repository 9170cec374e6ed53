from cdcmart.operators.set_similarity import similar_sets
from tests.compare import assert_rows
from tests.volume.meter import collect_shuffles


def test_sets_in_singleton_buckets_are_not_shuffled_per_band(spark, write_shuffles):
    features_expr = (
        "transform(sequence(10, 29), i -> greatest(id, 1) || '-' || i) AS features"
    )
    sets = spark.range(300).selectExpr(
        "string(id) AS id", "string(id) AS owner", features_expr
    )
    pairs = similar_sets(sets, 0.8)
    assert (
        max(
            s.rows
            for s in collect_shuffles(pairs) + write_shuffles
            if "owner" in s.columns
        )
        <= 300
    )
    assert_rows(pairs, [("0", "1", 20, 1.0)])
