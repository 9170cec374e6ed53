"""Serve the dashboard from the star schema maintained by the refresh pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cdcmart.operators.joins import broadcast_if_small, lookup_join, union_all
from cdcmart.plans.mart.stages import refresh_mart
from cdcmart.plans.mart.views import resolved_facts
from cdcmart.plans.reports.dashboard import (
    SEARCH_WORDS,
    average_occurrences,
    most_used_words,
)
from cdcmart.schema import DIM_GENRES, DIM_WORDS
from cdcmart.storage.snapshot import Snapshot


def dashboard_panels(
    mart: Snapshot, search_words: Sequence[str] = SEARCH_WORDS
) -> DataFrame:
    """Build both panels from one committed snapshot of the fact and dimension tables. Read-only."""
    snapshot = mart.as_of(mart.batch)
    words = broadcast_if_small(snapshot.read(DIM_WORDS), snapshot.row_count(DIM_WORDS))
    facts = lookup_join(resolved_facts(snapshot), words, "word_id")
    averages = average_occurrences(
        facts, search_words, genre="genre_id", song="song_id"
    )
    panels = {
        "avg_word": lookup_join(averages, snapshot.read(DIM_GENRES), "genre_id"),
        "top_words": most_used_words(facts),
    }
    column_mapping = {
        "search_word": "word",
        "word_code": "word",
        "total_count": "occurrences",
        "songs": "songs_with_word",
    }
    return union_all(
        df.withColumnsRenamed(column_mapping).withColumn("panel", lit(panel))
        for panel, df in panels.items()
    ).select(
        "panel",
        "genre_code",
        "word",
        "word_name",
        "word_rank",
        "occurrences",
        "songs_with_word",
        "genre_songs",
        "avg_per_song_with_word",
        "avg_per_genre_song",
    )


def serve_dashboards_from_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the stored mart with any new loads and return both dashboard panels."""
    return dashboard_panels(refresh_mart(spark, data_dir, warehouse_dir))
