"""Views on a stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cdcmart.operators.joins import lookup_join
from cdcmart.schema import (
    ARTIST,
    DIMENSIONS,
    FACT,
    GENRE,
    HISTORY_TABLES,
    NORMALIZED_TABLES,
    SONG,
    SOURCES,
    STAR_TABLES,
    T_LYRICS,
    T_SONGS,
    UNKNOWN_ID,
    WORD,
)
from cdcmart.storage.snapshot import Snapshot

FACT_COLUMNS_WITH_CODES = (
    "song_code",
    "word_code",
    "artist_code",
    "genre_code",
    "word_count",
)


def lyrics_view(snapshot: Snapshot) -> DataFrame:
    """Return the expected fact rows: normalised counts joined to their song's artist and genre."""
    return lookup_join(
        snapshot.read(T_LYRICS), snapshot.read(T_SONGS), "song_id"
    ).select(*FACT.columns)


def resolved_facts(snapshot: Snapshot) -> DataFrame:
    """Return the fact rows with a known genre, as shown on the dashboard."""
    return snapshot.read(FACT).filter(col("genre_id") != UNKNOWN_ID)


def with_dimensions(snapshot: Snapshot, facts: DataFrame | None = None) -> DataFrame:
    """Add the codes and names of all four dimensions to `facts` (default: the whole fact table).

    The result can be passed to any report function. Artists and genres are looked up per song,
    so the facts are shuffled only once for those three dimensions.
    """
    facts = snapshot.read(FACT) if facts is None else facts
    song_dimensions = (SONG, ARTIST, GENRE)
    join_keys = [dimension.id for dimension in song_dimensions]
    songs = facts.select(*join_keys).distinct()
    for dimension in song_dimensions:
        songs = lookup_join(songs, snapshot.read(dimension.table), dimension.id)
    enriched = lookup_join(
        lookup_join(facts, songs, join_keys), snapshot.read(WORD.table), WORD.id
    )
    return enriched.select(
        *facts.columns, *[c for d in DIMENSIONS for c in (d.code, d.label)]
    )


def register_views(snapshot: Snapshot) -> None:
    """Register the current table snapshots and both mart views as temp views for `spark.sql`."""
    source_tables = [source.loaded for source in SOURCES]
    for table in (*source_tables, *HISTORY_TABLES, *NORMALIZED_TABLES, *STAR_TABLES):
        snapshot.read(table).createOrReplaceTempView(table.name)
    lyrics_view(snapshot).createOrReplaceTempView("vw_lyrics")
    resolved_facts(snapshot).createOrReplaceTempView("vw_resolved_word_counts")
