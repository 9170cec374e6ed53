from cdcmart.operators.codebook import Codebook
from cdcmart.operators.layout import SALT, repartition_with_salt, find_skewed_keys
from tests.compare import assert_rows


def test_round_trip_preserves_values_missing_from_codebook(spark):
    rows = (
        [("a", 1)] * 3
        + [(None, 1)] * 2
        + [("a", 2), ("b", None), ("", 1), (None, None)]
    )
    df = spark.createDataFrame(rows, "word string, n bigint")
    codebook = Codebook(df, df.columns, size=2)
    assert_rows(codebook.decode(codebook.encode(df)), rows)


def test_only_skewed_keys_are_salted(spark):
    df = spark.range(450).selectExpr(
        "IF(id < 400, 'large', 'small') AS owner", "id AS word"
    )
    salted_df = repartition_with_salt(
        df, df.columns, find_skewed_keys(df.select("owner"), 100)
    )
    salt_counts = salted_df.select("owner", SALT).distinct().groupBy("owner").count()
    assert_rows(salt_counts, [("large", 4), ("small", 1)])
