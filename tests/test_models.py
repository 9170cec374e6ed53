"""Evaluate the ML models on held-out songs and synthetic songs with known themes."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cdcmart import jobs
from cdcmart.plans.history.current import History
from cdcmart.plans.mining.associations import (
    find_nearest_words,
    compute_word_embeddings,
)
from cdcmart.plans.mining.corpus import Corpus
from cdcmart.storage.warehouse import Warehouse
from tests.compare import as_matrix, assert_rows, to_sorted_rows, select
from tests.samples import load_timestamp, make_song_row, write_tables


def is_held_out(song_code: str) -> bool:
    return hashlib.sha256(song_code.encode()).hexdigest()[0] in "012"


def write_songs(
    data_dir, lyrics: dict[str, dict[str, int]], genres: dict[str, str]
) -> str:
    return write_tables(
        data_dir,
        src_songs=[
            make_song_row(code, "Ann", "One", load_timestamp(1)) for code in lyrics
        ],
        src_words=[
            (word, word, load_timestamp(1))
            for counts in lyrics.values()
            for word in counts
        ],
        src_genres=[(code, genre, load_timestamp(1)) for code, genre in genres.items()],
        src_lyrics=[
            (c, w, str(n), load_timestamp(1))
            for c in lyrics
            for w, n in lyrics[c].items()
        ],
    )


@pytest.fixture(scope="module")
def themed_lyrics() -> dict[str, dict[str, int]]:
    """Generate lyrics for three themes with disjoint vocabularies, using the theme as a prefix."""
    rng = random.Random(7)
    return {
        f"{theme}{i}": {
            f"{theme}{word}": rng.randint(1, 4) for word in rng.sample(range(30), 12)
        }
        for theme in "abc"
        for i in range(200)
    }


def test_held_out_genre_accuracy_beats_majority_class_baseline(
    spark, medium_dir, tmp_path
):
    songs = select(medium_dir, "SELECT DISTINCT song_code, genre_code FROM genre_facts")
    scoring_set = [
        (code, genre) for code, genre in songs if genre == "ND" or is_held_out(code)
    ]
    predictions = to_sorted_rows(
        jobs.predict_missing_genres(spark, medium_dir, str(tmp_path))
    )
    assert [row[:2] for row in predictions] == scoring_set
    assert {row[2] for row in predictions} <= {
        genre for _, genre in set(songs) - set(scoring_set)
    }

    held_out = [
        (genre, predicted) for _, genre, predicted in predictions if genre != "ND"
    ]
    accuracy = sum(genre == predicted for genre, predicted in held_out) / len(held_out)
    assert (
        accuracy
        >= max(Counter(genre for genre, _ in held_out).values()) / len(held_out) + 0.1
    )
    audit_messages = [
        row.message for row in Warehouse(spark, str(tmp_path)).audit().collect()
    ]
    assert (
        f"Held-out accuracy: {accuracy:.3f} on {len(held_out)} songs" in audit_messages
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, themed_lyrics):
    genres = {
        code: "secret" if is_held_out(code) else code[0] for code in themed_lyrics
    }
    data_dir = write_songs(tmp_path, themed_lyrics | {"silent": {"a1": 0}}, genres)
    predictions = dict(
        jobs.predict_missing_genres(spark, data_dir).drop("genre_code").collect()
    )
    assert predictions.pop("silent") in ("A", "B", "C")
    assert predictions == {
        code: code[0].upper() for code in themed_lyrics if is_held_out(code)
    }


def test_genre_with_only_zero_word_counts_does_not_shift_labels(
    spark, tmp_path, themed_lyrics
):
    zero_count_lyrics = {f"s{i}": {"a1": 0} for i in range(400)}
    genres = {code: code[0] for code in themed_lyrics | zero_count_lyrics}
    data_dir = write_songs(tmp_path, themed_lyrics | zero_count_lyrics, genres)
    result_df = jobs.predict_missing_genres(spark, data_dir)
    assert_rows(
        result_df,
        [(c, g.upper(), g.upper()) for c, g in genres.items() if is_held_out(c)],
    )


def test_rare_words_in_large_vocabulary_have_no_feature_collisions(spark, tmp_path):
    train_codes = [code for code in map(str, range(20)) if not is_held_out(code)][:2]
    lyrics = {code: {f"{code}-{i}": 1 for i in range(35_000)} for code in train_codes}
    lyrics |= {f"new{code}": {f"{code}-9999": 1} for code in train_codes}
    data_dir = write_songs(tmp_path, lyrics, {code: code for code in train_codes})
    corpus = Corpus(History.from_sources(spark, data_dir).facts())
    vectors = corpus.model_input(
        corpus.entries.selectExpr("*", "1 AS weight")
    ).collect()
    assert len({index for row in vectors for index in row.features.indices}) == 70_000
    expected = [(f"new{code}", "ND", code) for code in train_codes]
    assert_rows(jobs.predict_missing_genres(spark, data_dir), expected)


def test_prediction_is_null_without_training_labels(spark, tmp_path):
    data_dir = write_songs(tmp_path, {"a": {"w": 1}}, {})
    assert_rows(jobs.predict_missing_genres(spark, data_dir), [("a", "ND", None)])


def test_single_training_class_is_always_predicted(spark, tmp_path):
    data_dir = write_songs(tmp_path, {"a": {"w": 1}, "b": {"w": 2}}, {"b": "Pop"})
    assert_rows(jobs.predict_missing_genres(spark, data_dir), [("a", "ND", "POP")])


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory, themed_lyrics) -> str:
    duplicates = {f"copy{i}": themed_lyrics["a0"] for i in range(300)}
    return write_songs(
        tmp_path_factory.mktemp("copies"), themed_lyrics | duplicates, {}
    )


@pytest.mark.parametrize("tables", ["medium_dir", "copies_dir", "odd_dir"])
def test_clusters_are_compact_with_exact_centroid_distances(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    binary_tf = as_matrix(
        select(data_dir, "SELECT song_code, word_code, 1 FROM positive_facts")
    )
    tfidf = binary_tf * np.log(len(binary_tf) / binary_tf.sum())
    tfidf = tfidf[tfidf.any(axis=1)]
    normalized = tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0)
    actual = (
        jobs.song_clusters(spark, data_dir)
        .toPandas()
        .set_index("song_code")
        .sort_index()
    )
    assert list(actual.index) == list(normalized.index) and set(
        actual.cluster_id
    ) == set(range(12))

    centroids = normalized.groupby(actual.cluster_id).mean().to_numpy()
    sq_distances = (
        1 - 2 * normalized.to_numpy() @ centroids.T + (centroids**2).sum(axis=1)
    )
    sq_errors = sq_distances[np.arange(len(normalized)), actual.cluster_id]
    assert actual.squared_distance.to_numpy() == pytest.approx(sq_errors, abs=1e-9)
    assert (sq_distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.9
    assert (
        sq_errors.sum()
        <= 0.98 * ((normalized - normalized.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "word_sets, songs, clusters",
    [(["a"], 0, 0), (["a", "ab"], 1, 1), ("abcde", 5, 5), ("abcdefgh" * 75, 600, 12)],
    ids=["one song", "one vector", "five songs", "eight word sets"],
)
def test_clustering_handles_few_distinct_songs(
    spark, tmp_path, word_sets, songs, clusters
):
    lyrics = {str(i): dict.fromkeys(words, 1) for i, words in enumerate(word_sets)}
    actual = jobs.song_clusters(spark, write_songs(tmp_path, lyrics, {})).collect()
    assert {row.cluster_id for row in actual} == set(range(clusters))
    assert [row.squared_distance for row in actual] == pytest.approx([0] * songs)


def test_topic_model_recovers_synthetic_themes(spark, tmp_path, themed_lyrics):
    actual = jobs.lyric_topics(
        spark, write_songs(tmp_path, themed_lyrics, {})
    ).toPandas()
    songs = actual[actual.item_type == "song"]
    words = actual[actual.item_type == "word"]
    weight_sums = songs.groupby("item_code").weight.sum().to_dict()
    assert weight_sums == pytest.approx(dict.fromkeys(themed_lyrics, 1))
    theme_by_topic = (
        words.sort_values("weight").groupby("topic_id").item_code.last().str[0]
    )
    dominant_topic = songs.sort_values("weight").groupby("item_code").topic_id.last()
    assert (
        dominant_topic.map(theme_by_topic) == dominant_topic.index.str[0]
    ).mean() > 0.95


def test_related_words_share_a_theme(spark, tmp_path, themed_lyrics):
    actual = to_sorted_rows(
        jobs.related_words(spark, write_songs(tmp_path, themed_lyrics, {}))
    )
    assert Counter(rank for _, _, rank, _ in actual) == dict.fromkeys(range(1, 11), 90)
    assert all(
        word != neighbour and word[0] == neighbour[0]
        for word, neighbour, _, _ in actual
    )


def test_related_words_have_high_recall_at_10(spark, medium_dir):
    corpus = Corpus(History.from_sources(spark, medium_dir).facts())
    words, vectors = zip(*compute_word_embeddings(corpus).collect())
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cutoffs = dict(zip(words, np.sort(normalized @ normalized.T)[:, -11]))
    actual = find_nearest_words(corpus).collect()
    assert sum(
        row.cosine > cutoffs[row.word_code] - 1e-6 for row in actual
    ) > 0.97 * 10 * len(words)
