"""Stage 3: atomically merge a batch of new history rows into the five normalised tables.

The steps run sequentially in one transaction, so each sees the surrogate keys assigned by earlier
steps. The choice of steps determines how late-arriving dimensions are handled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from cdcmart.operators.joins import broadcast_if_small, lookup_join, filter_by_keys
from cdcmart.operators.layout import repartition_with_salt
from cdcmart.operators.merge import keep_stored
from cdcmart.plans.history.current import (
    get_latest_counts,
    get_latest_names,
    get_latest_songs,
    song_details,
    song_words,
    with_genre,
)
from cdcmart.schema import (
    ARTIST,
    GENRE,
    HISTORY_TABLES,
    MEMBER_DIMENSIONS,
    NORMALIZED_TABLES,
    SONG,
    STG_GENRES,
    STG_LYRICS,
    STG_SONGS,
    T_LYRICS,
    T_SONGS,
    T_WORDS,
    UNKNOWN_CODE,
    UNKNOWN_ID,
    WORD,
    Dimension,
    Table,
)
from cdcmart.scratch import materialize
from cdcmart.storage.constraints import ConstraintViolation
from cdcmart.storage.snapshot import Snapshot
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Consumer, Stage, Step, Warehouse

NORMALIZE_STAGE = Stage("normalize", NORMALIZED_TABLES, reported="affected")
REPAIR_STAGE = Stage("repair", (T_SONGS, T_LYRICS))
PENDING_LYRICS = Table(
    "held_lyrics",
    "song_code string, word_code string, word_count bigint, insert_dt timestamp",
)


def unknown_member(spark: SparkSession, table: Table) -> DataFrame:
    """Build the table's unknown member row: -1 for ids, `ND` for strings and null otherwise."""
    defaults = {"bigint": UNKNOWN_ID, "string": f"'{UNKNOWN_CODE}'"}
    values = [
        f"CAST({defaults.get(data_type, 'NULL')} AS {data_type}) AS {column}"
        for column, data_type in table.types.items()
    ]
    return spark.sql(f"SELECT {', '.join(values)}")


def seed_unknown_members(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Create any missing tables and seed each with its unknown member."""
    missing = tuple(table for table in tables if not warehouse.parts(table))
    if missing:
        with warehouse.transaction(Stage("create_tables", missing)) as tx:
            tx.concurrently(
                partial(tx.append, t, unknown_member(tx.spark, t)) for t in missing
            )


def lookup_surrogate_keys(
    tables: Snapshot, df: DataFrame, *dimensions: Dimension
) -> DataFrame:
    """Add each dimension's surrogate key, or null if the code is not in the normalised table."""
    for dimension in dimensions:
        key_mapping = tables.read(dimension.normalized).select(
            dimension.code, dimension.id
        )
        df = lookup_join(df, key_mapping, dimension.code, "left")
    return df


def _delivered_key_mapping(tables: Snapshot, parent: Dimension) -> DataFrame:
    """Map codes to ids, including the unknown member only if a source has delivered `ND`."""
    versions = tables.read(parent.source.history)
    is_delivered = versions.filter(f"{parent.code_sql} = '{UNKNOWN_CODE}'").exists()
    members = tables.read(parent.normalized).filter((col(parent.id) > 0) | is_delivered)
    return members.select(parent.code, parent.id)


def _lookup_lyrics_keys(tables: Snapshot, df: DataFrame) -> DataFrame:
    """Add word and song ids, nulling out resolved word codes before the shuffle by song."""
    words = broadcast_if_small(
        _delivered_key_mapping(tables, WORD), tables.row_count(T_WORDS)
    )
    df = lookup_join(df, words, WORD.code, "left")
    df = df.withColumn(WORD.code, when(isnull(WORD.id), col(WORD.code)))
    return lookup_join(df, _delivered_key_mapping(tables, SONG), SONG.code, "left")


def get_affected_songs(tables: Snapshot) -> tuple[DataFrame, int]:
    """Return the current state of songs with a new version or genre, and a row count bound."""
    at_most = tables.fed_rows(STG_SONGS) + tables.fed_rows(STG_GENRES)
    tracks = tables.feed(STG_GENRES).select("track_id")
    tracks = tracks.union(tables.feed(STG_SONGS).select("msd_track_id"))
    versions = tables.read_matching(STG_SONGS, tracks.toDF("msd_track_id"), at_most)
    genres = tables.read_matching(STG_GENRES, tracks, at_most)
    return with_genre(get_latest_songs(versions), genres), at_most


def _get_affected_versions(tables: Snapshot, member: Dimension) -> DataFrame:
    """Return all stored versions of the codes present in the batch."""
    history = member.source.history
    code = expr(member.code_sql)
    codes = tables.feed(history).select(code.alias("code"))
    at_most = tables.fed_rows(history)
    return tables.read_where(
        history, lambda df: filter_by_keys(df.withColumn("code", code), codes, at_most)
    )


def _upsert_members(
    tx: Transaction, get_versions: Callable[[Dimension], DataFrame]
) -> None:
    def upsert(member: Dimension) -> None:
        tx.upsert(member.normalized, get_latest_names(member, get_versions(member)))

    tx.concurrently(
        partial(upsert, m) for m in MEMBER_DIMENSIONS if tx.fed_rows(m.source.history)
    )


def _upsert_songs(tx: Transaction, songs: DataFrame, at_most: int | None) -> None:
    resolved = lookup_surrogate_keys(tx, songs, ARTIST, GENRE).fillna(
        UNKNOWN_ID, [ARTIST.id, GENRE.id]
    )
    tx.upsert(T_SONGS, resolved, at_most=at_most)


def _upsert_lyrics(tx: Transaction, resolved: DataFrame, at_most: int | None) -> None:
    matched = resolved.filter("song_id IS NOT NULL AND word_id IS NOT NULL")
    # Duplicate keys are rare, so deduplicating before the shuffle would only add a sort and spill.
    # Incremental batches are stored clustered by song. A full-history merge writes few rows, so it
    # is partitioned for the join with the target table instead.
    matched = (
        matched.repartition(*T_LYRICS.key)
        if at_most is None
        else repartition_with_salt(matched, T_LYRICS.key)
    )
    latest = get_latest_counts(matched, T_LYRICS.key).selectExpr(
        "*", f"{tx.batch}L AS first_batch"
    )
    tx.upsert(T_LYRICS, latest, {"first_batch": keep_stored}, at_most)


def _upsert_or_defer_lyrics(
    tx: Transaction, versions: DataFrame, at_most: int | None
) -> None:
    """Upsert or defer rows using a single key lookup. Only deferred rows retain their codes."""
    is_unmatched = isnull(SONG.id) | isnull(WORD.id)
    song_code = when(is_unmatched, col(SONG.code))
    resolved = materialize(
        _lookup_lyrics_keys(tx, versions).withColumn(SONG.code, song_code)
    )
    words = tx.read(T_WORDS).selectExpr(WORD.id, f"{WORD.code} AS known_code")
    pending = lookup_join(
        resolved.filter(is_unmatched),
        broadcast_if_small(words, tx.row_count(T_WORDS)),
        WORD.id,
        "left",
    ).withColumn(WORD.code, coalesce(WORD.code, "known_code"))
    tx.concurrently(
        [
            partial(_upsert_lyrics, tx, resolved, at_most),
            partial(tx.replace, PENDING_LYRICS, pending),
        ]
    )


def fail_on_key_conflicts(tx: Transaction) -> None:
    """Raise instead of breaking the tie if a key has multiple new values. Optional first step."""
    candidates_by_key = {
        ("song_code",): song_details(tx.feed(STG_SONGS)).distinct(),
        ("song_code", "word_code"): song_words(tx.feed(STG_LYRICS)),
    }
    for key, df in candidates_by_key.items():
        if conflict := df.groupBy(*key).count().filter("count > 1").first():
            raise ConstraintViolation(f"ambiguous merge: {conflict.asDict()}")


def merge_members(tx: Transaction) -> None:
    """Upsert word, artist and genre names using only the versions in the batch."""
    _upsert_members(tx, lambda member: tx.feed(member.source.history))


def remerge_members(tx: Transaction) -> None:
    """Upsert the batch's members from their full history, as the batch may be out of order."""
    _upsert_members(tx, partial(_get_affected_versions, tx))


def merge_songs(tx: Transaction) -> None:
    """Merge the songs that have a new version, each with its latest known genre."""
    if row_count := tx.fed_rows(STG_SONGS):
        versions = tx.feed(STG_SONGS)
        genres = tx.read_narrowed(
            STG_GENRES, versions.selectExpr("msd_track_id AS track_id"), row_count
        )
        _upsert_songs(tx, with_genre(get_latest_songs(versions), genres), row_count)


def remerge_songs(tx: Transaction) -> None:
    """Merge the songs that have a new version or a new genre."""
    songs, at_most = get_affected_songs(tx)
    if at_most:
        _upsert_songs(tx, songs, at_most)


def merge_lyrics(tx: Transaction) -> None:
    """Merge new word counts, permanently dropping rows whose song or word is unknown."""
    if row_count := tx.fed_rows(STG_LYRICS):
        _upsert_lyrics(
            tx, _lookup_lyrics_keys(tx, song_words(tx.feed(STG_LYRICS))), row_count
        )


def merge_or_defer_lyrics(tx: Transaction) -> None:
    """Merge new and pending word counts, deferring rows whose song or word is still unknown."""
    if row_count := tx.fed_rows(STG_LYRICS) + tx.row_count(PENDING_LYRICS):
        versions = song_words(tx.feed(STG_LYRICS)).unionByName(tx.read(PENDING_LYRICS))
        _upsert_or_defer_lyrics(tx, versions, row_count)


def remerge_or_defer_lyrics(tx: Transaction) -> None:
    """Like `merge_or_defer_lyrics`, but consider all stored versions of each (song, word) key."""
    if row_count := tx.fed_rows(STG_LYRICS) + tx.row_count(PENDING_LYRICS):
        versions = tx.feed(STG_LYRICS).select(*STG_LYRICS.columns)
        if tx.row_count(STG_LYRICS) > tx.fed_rows(STG_LYRICS):
            pending_keys = tx.read(PENDING_LYRICS).select("song_code", "word_code")
            affected_keys = versions.select("track_id", "word").union(pending_keys)
            key_filter = partial(filter_by_keys, keys=affected_keys, at_most=row_count)
            existing_versions = tx.read_with_before(STG_LYRICS, key_filter).filter(
                "NOT changed"
            )
            versions = versions.union(existing_versions.select(*STG_LYRICS.columns))
        _upsert_or_defer_lyrics(tx, song_words(versions), row_count)


def remerge_all(tx: Transaction) -> None:
    """Re-merge songs and word counts from the full history, writing only changed rows."""
    _upsert_songs(
        tx, with_genre(get_latest_songs(tx.read(STG_SONGS)), tx.read(STG_GENRES)), None
    )
    _upsert_or_defer_lyrics(tx, song_words(tx.read(STG_LYRICS)), at_most=None)


# For in-order loads. Lyrics with no matching song or word are dropped; late genres are not applied.
STANDARD_STEPS: Sequence[Step] = (merge_members, merge_songs, merge_lyrics)
# For in-order loads with late-arriving keys. The tables match a full rebuild after each load.
LATE_KEY_STEPS: Sequence[Step] = (merge_members, remerge_songs, merge_or_defer_lyrics)
# For out-of-order rows, as in streaming. The tables match a full rebuild after each batch.
OUT_OF_ORDER_STEPS: Sequence[Step] = (
    remerge_members,
    remerge_songs,
    remerge_or_defer_lyrics,
)


def normalizer(steps: Sequence[Step] = STANDARD_STEPS) -> Consumer:
    """Create the consumer that normalises the four history feeds."""
    return Consumer(NORMALIZE_STAGE, HISTORY_TABLES, steps)


def repair_transaction(warehouse: Warehouse) -> AbstractContextManager[Transaction]:
    """Open a transaction to repair the normalised tables between loads.

    The repair is a separate batch that propagates to the star schema.
    """
    return warehouse.transaction(
        REPAIR_STAGE, warehouse.batch_after(NORMALIZE_STAGE, REPAIR_STAGE)
    )
