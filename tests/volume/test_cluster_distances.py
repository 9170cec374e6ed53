import pytest

from cdcmart.plans.mining.corpus import Corpus, partition_and_sort_by_song
from cdcmart.plans.mining.themes import _squared_distances_to_centroids
from tests.volume.meter import (
    FACT_ROW_COUNT,
    SONGS,
    WORDS_PER_SONG,
    count_fact_shuffle_passes,
    collect_shuffles,
)


def test_corpus_can_store_each_song_sorted_by_word(spark):
    facts = spark.range(50).selectExpr(
        "'s' song_code", "string(99 - id) word_code", "1 word_count"
    )
    stored_rows = Corpus(partition_and_sort_by_song(facts)).stored.collect()
    assert [row.word_code for row in stored_rows] == [
        str(word) for word in range(50, 100)
    ]


def test_entries_join_centroids_without_extra_shuffle(spark, write_shuffles):
    entries = spark.range(FACT_ROW_COUNT).selectExpr(
        f"string(id DIV {WORDS_PER_SONG}) AS song_code",
        f"id % {WORDS_PER_SONG} AS word_no",
        f"1 / sqrt({WORDS_PER_SONG}) AS weight",
    )
    clusters = spark.range(SONGS).selectExpr(
        "string(id) AS song_code", "id % 2 AS cluster_id"
    )
    distances = _squared_distances_to_centroids(entries, clusters)
    assert count_fact_shuffle_passes(collect_shuffles(distances) + write_shuffles) == 1
    assert [row.squared_distance for row in distances.collect()] == pytest.approx(
        [0] * SONGS
    )
