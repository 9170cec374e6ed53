import random

from cdcmart import jobs
from cdcmart.operators.versions import value_set_changes
from tests.compare import assert_rows
from tests.volume.meter import collect_shuffles


def test_history_with_reverts_uses_one_shuffle_and_no_scratch_table(
    spark, reloads_dir, write_shuffles
):
    assert (
        len(collect_shuffles(jobs.history_lyrics_with_reverts(spark, reloads_dir))) == 1
    )
    assert not write_shuffles


def test_value_set_changes_match_brute_force_with_more_than_64_loads(spark):
    rng = random.Random(2)
    loads = range(130)
    rows = []
    expected = []
    for word in ("", "a", "b", "cc", "ddd"):
        previous_values = None
        for load in sorted(rng.sample(loads, 60)):
            values = rng.choice([[1], [1], [1], [2], [1, 2], [1, 3]]) + [9] * (
                word == "a"
            )
            delivered_rows = [("song", word, load, value) for value in values]
            rows += delivered_rows * 2
            expected += delivered_rows * (values != previous_values)
            previous_values = values
    df = spark.createDataFrame(
        rows, "song string, word string, load bigint, value bigint"
    )
    timestamped_df = df.selectExpr(
        "song", "word", "value", "timestamp_micros(load) AS insert_dt"
    )
    changes = value_set_changes(timestamped_df, ["song", "word"], "value", loads)
    assert_rows(
        changes.selectExpr("song", "word", "unix_micros(insert_dt)", "value"), expected
    )
