"""A registry of contiguous song ids, for consumers that use ids as positional indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cdcmart.functions.times import timestamp_from_micros
from cdcmart.operators.keys import assign_row_numbers
from cdcmart.operators.merge import find_new_rows
from cdcmart.plans.history.stage import accepted_rows
from cdcmart.plans.normalize.stage import seed_unknown_members
from cdcmart.schema import SONGS, Table
from cdcmart.sources.tables import read_table
from cdcmart.storage.receipts import DeliveryTracker
from cdcmart.storage.warehouse import Stage, Warehouse

SONG_REGISTRY = Table(
    "song_register", "song_code string, song_id bigint, first_load_ts timestamp"
)
REGISTER_SONGS_STAGE = Stage("register_songs", (SONG_REGISTRY,))


def register_songs(warehouse: Warehouse, source_df: DataFrame) -> None:
    """Assign sequential ids to each load's new songs in code order, after the last stored id."""
    seed_unknown_members(warehouse, [SONG_REGISTRY])
    songs = accepted_rows(SONGS, source_df).withColumnRenamed(
        "msd_track_id", "song_code"
    )
    for load in DeliveryTracker(
        warehouse, REGISTER_SONGS_STAGE, {SONGS.name: source_df}
    ).accept_new():
        with warehouse.transaction(REGISTER_SONGS_STAGE, load) as tx:
            codes = songs.filter(
                col("insert_dt") == timestamp_from_micros(load)
            ).select("song_code")
            new_codes = find_new_rows(codes, tx.read(SONG_REGISTRY))
            # The registry holds ids 1 to n and the unknown member, so its row count is the next id.
            rows, count = assign_row_numbers(
                new_codes, ["song_code"], "song_id", tx.row_count(SONG_REGISTRY)
            )
            if count:
                tx.append(
                    SONG_REGISTRY,
                    rows.withColumn("first_load_ts", timestamp_from_micros(load)),
                )


def assign_song_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign stable, sequential song ids starting at 1, ordered by first load and then by code."""
    warehouse = Warehouse(spark, warehouse_dir)
    register_songs(warehouse, read_table(spark, data_dir, SONGS.delivered))
    return warehouse.read(SONG_REGISTRY)
