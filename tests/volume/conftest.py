import random

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import load_timestamp, make_song_row, write_tables
from tests.volume.meter import LOADS, SONGS, WORDS_PER_SONG, Shuffle, collect_shuffles


@pytest.fixture(autouse=True)
def no_automatic_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def reloads_dir(tmp_path_factory) -> str:
    """Write synthetic source tables in which every load is a full reload of the same lyrics."""
    rng = random.Random(1)
    load_timestamps = [load_timestamp(load + 1) for load in range(LOADS)]
    words = [f"w{i}" for i in range(200)]
    lyrics = {f"s{i}": rng.sample(words, WORDS_PER_SONG) for i in range(SONGS)}
    return write_tables(
        tmp_path_factory.mktemp("reloads"),
        src_songs=[
            make_song_row(code, f"by {code}", "One", load_timestamps[0])
            for code in lyrics
        ],
        src_words=[(word, word, load_timestamps[0]) for word in words],
        src_genres=[(code, "Pop", load_timestamps[0]) for code in lyrics],
        src_lyrics=[
            (code, word, "1", load_ts)
            for load_ts in load_timestamps
            for code in lyrics
            for word in lyrics[code]
        ],
    )


@pytest.fixture
def write_shuffles(monkeypatch) -> list[Shuffle]:
    """Record shuffle metrics for every Parquet write made during the test."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record_shuffles(writer, *args, **options):
        original_parquet(writer, *args, **options)
        shuffles.extend(collect_shuffles(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffles)
    return shuffles
