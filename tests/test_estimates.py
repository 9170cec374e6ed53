"""Check the error bounds of approximate jobs against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cdcmart import jobs
from cdcmart.plans.history.current import History
from cdcmart.plans.mining.similarity import find_similar_artists
from cdcmart.schema import SOURCES
from tests.compare import as_matrix, to_sorted_rows, select


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_tracks_per_word_is_within_tolerance_and_reuses_sketches(
    spark, data_dir, tmp_path
):
    query = "SELECT word, count(DISTINCT track_id) FROM valid_lyrics GROUP BY word"
    expected = dict(select(data_dir, query))
    actual = dict(
        to_sorted_rows(jobs.approx_tracks_per_word(spark, data_dir, str(tmp_path)))
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=1)
    assert (
        dict(
            to_sorted_rows(jobs.approx_tracks_per_word(spark, data_dir, str(tmp_path)))
        )
        == actual
    )
    assert len(list(tmp_path.glob("data/*/*"))) == 1


def test_source_cardinalities(spark, data_dir):
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_rows(jobs.approx_source_cardinalities(spark, data_dir))
    }
    for source in SOURCES:
        for column in source.columns:
            count_exprs = f"count({column}), count(DISTINCT {column})"
            query = f"SELECT load_ts, {count_exprs} FROM {source.delivered.name} GROUP BY ALL"
            for load_ts, non_null_count, distinct_count in select(data_dir, query):
                estimate = pytest.approx(distinct_count, rel=0.05, abs=2)
                assert actual.pop((source.name, load_ts, column)) == (
                    non_null_count,
                    estimate,
                )
    assert not actual


def test_song_length_quantiles(spark, data_dir):
    query = """SELECT genre_code, list(total ORDER BY total) FROM (
        SELECT genre_code, sum(word_count) AS total FROM genre_facts GROUP BY genre_code, song_code
    ) GROUP BY ALL"""
    lengths = dict(select(data_dir, query))
    actual = to_sorted_rows(jobs.approx_song_length_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (g, p) for g in lengths for p in (25, 50, 75, 90, 99)
    }
    for genre, percentile, song_count, length in actual:
        assert song_count == len(lengths[genre]) and length in lengths[genre]
        assert (
            100 * bisect_left(lengths[genre], length) <= (percentile + 1) * song_count
        )
        assert (
            100 * bisect_right(lengths[genre], length) >= (percentile - 1) * song_count
        )


def test_frequent_words(spark, data_dir):
    exact_counts = Counter(select(data_dir, "SELECT load_ts, word FROM valid_lyrics"))
    load_sizes = Counter(load_ts for load_ts, _ in exact_counts.elements())
    actual = to_sorted_rows(jobs.approx_frequent_words(spark, data_dir))
    for load_ts, word, frequency, size in actual:
        assert (
            size == load_sizes[load_ts] and exact_counts[load_ts, word] >= 0.001 * size
        )
        assert abs(frequency - exact_counts[load_ts, word]) <= 0.001 * size
    required = {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * load_sizes[key[0]]
    }
    assert required <= {row[:2] for row in actual}


def test_cover_songs(spark, data_dir):
    query = """SELECT song_code, artist_code, list(word_code) FROM positive_facts
               GROUP BY ALL HAVING count(*) >= 10"""
    songs = [
        (code, artist, set(words))
        for code, artist, words in sorted(select(data_dir, query))
    ]
    expected = {
        (code_a, code_b, len(a & b), len(a & b) / len(a | b))
        for (code_a, artist_a, a), (code_b, artist_b, b) in combinations(songs, 2)
        if artist_a != artist_b and 5 * len(a & b) >= 4 * len(a | b)
    }
    actual = to_sorted_rows(jobs.approx_cover_songs(spark, data_dir))
    assert expected and set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)


def run_multi_block_similarity(spark, data_dir):
    facts = History.from_sources(spark, data_dir).facts()
    return find_similar_artists(facts, block_vectors=8, hub_count=2)


@pytest.mark.parametrize(
    "search", [jobs.approx_similar_artists, run_multi_block_similarity]
)
def test_similar_artists(spark, data_dir, search):
    query = "SELECT artist_code, word_code, count(*) FROM positive_facts GROUP BY ALL"
    song_counts = as_matrix(select(data_dir, query))
    tfidf = song_counts * np.log(len(song_counts) / (song_counts > 0).sum())
    tfidf = tfidf[tfidf.any(axis=1)]
    normalized = tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0)
    cosines = normalized @ normalized.T
    actual = to_sorted_rows(search(spark, data_dir))
    neighbour_counts = Counter(a for a, b in {row[:2] for row in actual} if a != b)
    assert neighbour_counts == dict.fromkeys(
        normalized.index, min(5, len(normalized) - 1)
    )
    assert all(cosine == pytest.approx(cosines.loc[a, b]) for a, b, cosine in actual)
    assert sum(row[2] for row in actual) >= 0.8 * np.sort(cosines)[:, -6:-1].sum()
