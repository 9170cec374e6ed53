"""Test the physical plan properties that the jobs rely on at scale."""

import inspect
import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cdcmart import jobs
from cdcmart.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_join
from cdcmart.plans.mart import stages
from cdcmart.schema import T_LYRICS, T_SONGS
from cdcmart.storage.warehouse import Stage, Warehouse

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REPORTS = [
    name
    for name in jobs.__all__
    if "warehouse_dir" not in inspect.signature(getattr(jobs, name)).parameters
    and ".mining." not in getattr(jobs, name).__module__
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_broadcasts_cross_joins_and_python_udfs(
    spark, small_dir, settings, name
):
    settings(NO_BROADCAST)
    plan = get_executed_plan(getattr(jobs, name)(spark, small_dir))
    assert not [
        node for node in ("Broadcast", "Cartesian", "BatchEvalPython") if node in plan
    ]


def test_lookup_between_aggregations_uses_skew_join(spark, settings):
    settings(
        NO_BROADCAST
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(300_000).groupBy((col("id") % 200_000).alias("key")).count()
    totals_df = (
        lookup_join(df, lookup_df, "key")
        .groupBy("key")
        .agg(expr("sum(id * count) AS total"))
    )
    hot_keys_df = totals_df.filter("total > 1e9")
    assert [row.key for row in hot_keys_df.collect()] == [0]
    assert "skew=true" in get_executed_plan(hot_keys_df)


def test_broadcast_hint_applies_only_within_row_threshold(spark, settings):
    settings(NO_BROADCAST)
    for max_rows, expected in ((BROADCAST_ROWS, True), (BROADCAST_ROWS + 1, False)):
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(3), max_rows), "id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == expected


@pytest.mark.parametrize(
    "name",
    [
        "top_songs_per_word",
        "top_words_per_artist",
        "top_words_per_genre",
        "song_keywords",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_dir, settings, name
):
    settings(NO_BROADCAST)
    lines = get_executed_plan(getattr(jobs, name)(spark, small_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_point_in_time_filter_is_pushed_down_to_every_scan(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    lines = get_executed_plan(jobs.facts_as_of_time(spark, small_dir)).splitlines()
    scans = [line for line in lines if "FileScan" in line]
    assert len(scans) == 4 and all("LessThanOrEqual(load_ts" in scan for scan in scans)


@pytest.mark.parametrize("name", ["lyrics_version_intervals", "top_words_per_genre"])
def test_plan_reuses_lyrics_shuffle_exchange(spark, small_dir, name):
    result_df = getattr(jobs, name)(spark, small_dir)
    result_df.collect()
    final_plan = (
        get_executed_plan(result_df).split("== Initial Plan ==")[0].splitlines()
    )
    assert (
        len(
            [line for line in final_plan if "FileScan" in line and "word_count" in line]
        )
        == 1
    )


def test_key_lookup_and_song_update_avoid_full_shuffle_after_upserts(
    spark, settings, monkeypatch
):
    settings(NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "2000"})
    mart, stage = Warehouse(spark), Stage("test")
    lyrics_df = spark.range(BROADCAST_ROWS + 1).selectExpr(
        "id DIV 10 song_id", "id % 10 word_id"
    )
    for batch in (1, 2, 3):
        with mart.transaction(stage, batch) as tx:
            counts_df = lyrics_df.selectExpr(
                "*", f"least({batch}L, 2) word_count", "1L first_batch"
            )
            tx.upsert(T_LYRICS, counts_df)
            song_exprs = (
                f"'T' song_code, 't' song_title, 1L artist_id, {batch}L genre_id"
            )
            tx.upsert(T_SONGS, spark.sql(f"SELECT {song_exprs}"))

    matched_df = mart.read_narrowed(
        T_LYRICS, lyrics_df.filter("song_id * 10 + word_id = 73"), 1
    )
    nodes = re.findall(
        r"(?:\w*Join|Exchange|FileScan).*", get_executed_plan(matched_df)
    )
    parents = [
        parent for parent, node in pairwise(nodes) if node.startswith("FileScan")
    ]
    assert len(parents) == 2 and all(
        re.match("BroadcastHashJoin.*LeftSemi", node) for node in parents
    )
    assert [row.word_count for row in matched_df.collect()] == [2]

    def capture_plan_and_count(df: DataFrame) -> tuple[DataFrame, int]:
        plans.append(get_executed_plan(df))
        return df, df.count()

    plans = []
    monkeypatch.setattr(stages, "materialize_counted", capture_plan_and_count)
    assert stages.FACT_UPDATER.work(mart.as_of(3)).waiting_rows == 20
    (plan,) = plans
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "t_lyrics" in line
    ]
    assert len(scans) == 2 and all("EqualTo(song_id," in scan for scan in scans)
