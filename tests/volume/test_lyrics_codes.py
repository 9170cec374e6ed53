from cdcmart.plans.normalize.jobs import normalize_lyrics
from tests.volume.meter import FACT_ROW_COUNT, collect_shuffles


def test_code_lookup_shuffles_counts_once_without_string_columns(spark, reloads_dir):
    lyrics = normalize_lyrics(spark, reloads_dir)
    large_shuffles = [
        shuffle
        for shuffle in collect_shuffles(lyrics)
        if shuffle.rows >= FACT_ROW_COUNT
    ]
    assert [set(shuffle.columns.values()) for shuffle in large_shuffles] == [{"bigint"}]
    assert lyrics.count() == FACT_ROW_COUNT
