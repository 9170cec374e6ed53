"""Graph analysis of the matches between the track and lyrics catalogues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr

from cdcmart.operators.graph import connected_components, nearest_seeds
from cdcmart.operators.joins import lookup_join
from cdcmart.plans.history.current import History, get_latest_genres
from cdcmart.schema import GENRES, SONGS, UNKNOWN_CODE
from cdcmart.scratch import materialize
from cdcmart.sources.tables import read_table


def _with_connected_components(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add each node's `group_code` (its component's minimum node) and component aggregates."""
    labelled_nodes = nodes.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("group_code"), *agg_exprs
    )
    return lookup_join(labelled_nodes, groups, "component")


def group_recordings(matches: DataFrame) -> DataFrame:
    links = (
        matches.selectExpr("msd_track_id AS a", "mxm_track_id AS entry")
        .dropna()
        .distinct()
    )
    # Link each lyrics entry's tracks to its minimum track id to avoid generating all pairs.
    min_tracks = links.groupBy("entry").agg(F.min("a").alias("b"))
    edges = materialize(lookup_join(links, min_tracks, "entry").select("a", "b"))
    tracks = edges.groupBy(col("a").alias("node")).agg(
        expr("count_if(a = b) AS entries_led")
    )
    sizes = count("*").alias("group_tracks"), F.sum("entries_led").alias(
        "group_lyrics_ids"
    )
    return _with_connected_components(tracks, edges, *sizes).selectExpr(
        "node AS song_code", "group_code", "group_tracks", "group_lyrics_ids"
    )


def group_aliases(matches: DataFrame) -> DataFrame:
    pairs = matches.selectExpr(
        "upper(msd_artist_name) AS a", "upper(mxm_artist_name) AS b"
    )
    edges = materialize(pairs.dropna().distinct())
    names = (
        edges.selectExpr("stack(2, a, true, b, false) AS (node, is_artist)")
        .groupBy("node")
        .agg(bool_or("is_artist").alias("is_artist"))
    )
    return _with_connected_components(
        names, edges, count("*").alias("group_size")
    ).selectExpr("node AS alias", "group_code", "group_size", "is_artist")


def propagate_genres(history: History) -> DataFrame:
    genres = get_latest_genres(history.versions(GENRES)).filter(
        col("genre_code") != UNKNOWN_CODE
    )
    links = history.rows(SONGS).selectExpr(
        "msd_track_id AS song_code", "mxm_track_id AS entry"
    )
    links = materialize(
        lookup_join(links.distinct(), genres.drop("genre_dt"), "song_code", "left")
    )
    shared_entries = (
        links.groupBy("entry")
        .agg(count("*").alias("songs"), F.min("genre_code").alias("label"))
        .filter("songs > 1")
    )
    # Entries and songs form a bipartite graph, with ids prefixed to avoid collisions. The search
    # is seeded with the entries of labelled songs, so it never needs to traverse those songs.
    edges = lookup_join(
        links.filter("genre_code IS NULL"), shared_entries, "entry"
    ).selectExpr("'e' || entry AS a", "'s' || song_code AS b")
    seeds = shared_entries.filter("label IS NOT NULL").selectExpr(
        "'e' || entry AS node", "label"
    )
    propagated_labels = (
        nearest_seeds(edges, seeds)
        .filter("node LIKE 's%'")
        .selectExpr("substr(node, 2) AS song_code", "label", "distance")
    )
    return (
        links.select("song_code", "genre_code")
        .distinct()
        .join(propagated_labels, "song_code", "left")
        .selectExpr(
            "song_code",
            f"coalesce(genre_code, label, '{UNKNOWN_CODE}') AS genre_code",
            "IF(genre_code IS NULL, int((distance + 1) DIV 2), 0) AS hops",
        )
    )


def recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks that are connected by shared lyrics entries, directly or transitively."""
    return group_recordings(read_table(spark, data_dir, SONGS.delivered))


def artist_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the artist names that the two catalogues use for the same tracks."""
    return group_aliases(read_table(spark, data_dir, SONGS.delivered))


def spread_genres_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing genres from the nearest labelled song connected by shared lyrics entries."""
    return propagate_genres(History.from_sources(spark, data_dir))
