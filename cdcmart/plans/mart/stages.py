"""Stages 4 and 5: propagate changes from the normalised tables to the dimension and fact tables.

The change feeds include before images, so neither stage has to read its target table, and both
write only changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cdcmart.operators.joins import broadcast_if_small, lookup_join, filter_by_keys
from cdcmart.plans.history.stage import REJECTED_ROWS, append_loads
from cdcmart.plans.normalize.stage import (
    STANDARD_STEPS,
    seed_unknown_members,
    normalizer,
)
from cdcmart.schema import (
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT,
    HISTORY_TABLES,
    NORMALIZED_TABLES,
    STAR_TABLES,
    T_LYRICS,
    T_SONGS,
    Dimension,
)
from cdcmart.scratch import materialize_counted
from cdcmart.sources.tables import read_sources
from cdcmart.storage.audit import CHANGED_ROWS
from cdcmart.storage.snapshot import Snapshot
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Consumer, Stage, Step, Warehouse, PendingWork

# Maximum number of changed songs to push down as an IN predicate, which enables page skipping.
MAX_IN_LIST_SONGS = 1000

_ARTIST_OR_GENRE_CHANGED = (
    "artist_id != before.artist_id OR genre_id != before.genre_id"
)


def _upsert_dimensions(tx: Transaction) -> None:
    def upsert(dimension: Dimension) -> None:
        # The natural key is immutable, so the change feed omits it from the before image.
        before_image = f"struct({dimension.code}, before.{dimension.label})"
        changes = tx.feed(dimension.normalized).selectExpr(
            *dimension.table.columns,
            f"IF(before IS NULL, NULL, {before_image}) AS before",
        )
        counts = tx.apply(dimension.table, changes)
        tx.log.count(dimension.table.name, "affected", counts["affected"])

    tx.concurrently(partial(upsert, d) for d in DIMENSIONS if tx.fed_rows(d.normalized))


def _join_lyrics_changes(lyrics: DataFrame, songs: DataFrame) -> DataFrame:
    songs = songs.selectExpr(
        "song_id", "artist_id", "genre_id", "before AS song_before"
    )
    before_image = "struct(song_before.artist_id, song_before.genre_id, before.word_count, before.first_batch)"
    return lookup_join(lyrics, songs, "song_id").selectExpr(
        *FACT.columns, f"IF(before IS NULL, NULL, {before_image}) AS before"
    )


def _propagate_song_changes(tables: Snapshot) -> DataFrame | None:
    """Return view changes caused only by song artist/genre updates, or None if no song had one."""
    if not (update_count := tables.fed_updates(T_SONGS)):
        return None
    changed_songs = tables.feed(T_SONGS).filter(_ARTIST_OR_GENRE_CHANGED)
    song_ids = [
        song_id
        for (song_id,) in changed_songs.select("song_id").head(MAX_IN_LIST_SONGS + 1)
    ]
    if not song_ids:
        return None
    if len(song_ids) <= MAX_IN_LIST_SONGS:
        song_filter = partial(_filter_by_song_ids, song_ids)
    else:
        song_filter = partial(
            filter_by_keys, keys=changed_songs.select("song_id"), at_most=update_count
        )
    unchanged_lyrics = tables.read_with_before(T_LYRICS, song_filter).filter(
        "NOT changed"
    )
    return _join_lyrics_changes(
        unchanged_lyrics, broadcast_if_small(changed_songs, update_count)
    )


def _filter_by_song_ids(song_ids: Sequence[int], rows: DataFrame) -> DataFrame:
    return rows.filter(
        f"song_id IN ({', '.join(f'{song_id}L' for song_id in song_ids)})"
    )


def _prepare_view_changes(tables: Snapshot) -> PendingWork:
    """Prepare a batch's changes to the view that joins lyrics to their song's artist and genre.

    Artists and genres are never deleted and appear only as ids, so their changes affect no rows.
    """
    changes = _join_lyrics_changes(
        tables.feed(T_LYRICS), tables.read_with_before(T_SONGS)
    )
    image_count = tables.fed_images(T_LYRICS)
    if (propagated_changes := _propagate_song_changes(tables)) is not None:
        propagated_changes, row_count = materialize_counted(propagated_changes)
        changes = changes.union(propagated_changes)
        image_count = image_count + 2 * row_count
    return PendingWork(image_count, [partial(_replace_facts, changes)])


def _replace_facts(changes: DataFrame, tx: Transaction) -> None:
    counts = tx.apply(FACT, changes, moved=f"count_if({_ARTIST_OR_GENRE_CHANGED})")
    rows_written = counts["updated"] + counts["inserted"]
    tx.log.add(CHANGED_ROWS.format(value=rows_written + counts["moved"]))
    for metric, value in (("deleted", counts["updated"]), ("inserted", rows_written)):
        tx.log.count(FACT.name, metric, value)
        tx.log.report(FACT.name, metric, metric)


DIMENSION_UPDATER = Consumer(
    Stage("dimensions", DIMENSION_TABLES, reported="affected"),
    [dimension.normalized for dimension in DIMENSIONS],
    [_upsert_dimensions],
)
FACT_UPDATER = Consumer(
    Stage("fact", (FACT,)), [T_LYRICS, T_SONGS], prepare=_prepare_view_changes
)


def mart_consumers(steps: Sequence[Step] = STANDARD_STEPS) -> list[Consumer]:
    """Return the normalisation, dimension and fact consumers, normalising with `steps`."""
    return [normalizer(steps), DIMENSION_UPDATER, FACT_UPDATER]


def open_mart(spark: SparkSession, warehouse_dir: str | None = None) -> Warehouse:
    """Open a warehouse and seed its normalised tables and dimensions with unknown members."""
    warehouse = Warehouse(spark, warehouse_dir)
    seed_unknown_members(
        warehouse, [t for d in DIMENSIONS for t in (d.normalized, d.table)]
    )
    return warehouse


def compact_mart(warehouse: Warehouse) -> None:
    """Compact fragmented tables. All three consumers must have caught up."""
    warehouse.compact(
        [*HISTORY_TABLES, REJECTED_ROWS, *NORMALIZED_TABLES, *STAR_TABLES]
    )


def refresh_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    steps: Sequence[Step] = STANDARD_STEPS,
) -> Warehouse:
    """Apply new loads from the four source tables to the mart and return the warehouse."""
    warehouse = open_mart(spark, warehouse_dir)
    append_loads(warehouse, read_sources(spark, data_dir), mart_consumers(steps))
    compact_mart(warehouse)
    return warehouse
