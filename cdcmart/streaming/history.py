"""Maintain history tables from streams whose loads may arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from cdcmart.operators.joins import union_all
from cdcmart.operators.layout import SALT, repartition_with_salt, grouping_columns
from cdcmart.operators.versions import deduplicate_versions
from cdcmart.plans.history.stage import REJECTED_ROWS, accepted_rows, quarantine
from cdcmart.schema import LOAD_USER, LYRICS, SOURCES, STG_LYRICS, Source
from cdcmart.sources.tables import stream_table
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Stage, Warehouse
from cdcmart.streaming.runner import Sink, row_count_if_small


def stream_sources(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Source],
    files_per_batch: int | None,
) -> DataFrame:
    """Union the sources into one stream so that they share a batch ID and a transaction."""
    return union_all(
        stream_table(spark, data_dir, source.delivered, files_per_batch).withColumn(
            "source_name", lit(source.name)
        )
        for source in sources
    )


def _merge_versions(tx: Transaction, source: Source, delivered: DataFrame) -> None:
    valid_df = accepted_rows(source, delivered)
    if source is LYRICS:
        valid_df = repartition_with_salt(valid_df, source.key)
    versions_df = deduplicate_versions(
        valid_df, grouping_columns(valid_df, source.history.key)
    ).drop(SALT)
    updates_df = versions_df.withColumn("insert_by", lit(LOAD_USER))
    max_rows = row_count_if_small(tx, source.history, delivered)
    tx.upsert(source.history, updates_df, {"insert_dt": least}, max_rows)


def merge_history(tx: Transaction, delivered: Mapping[Source, DataFrame]) -> None:
    """Upsert versions, keeping the earliest `insert_dt` of each, and quarantine invalid rows."""
    merge_tasks = [
        partial(_merge_versions, tx, *source_batch)
        for source_batch in delivered.items()
    ]
    tx.concurrently([*merge_tasks, partial(quarantine, tx, delivered)])


def merge_sources(
    tx: Transaction, rows: DataFrame, sources: Sequence[Source] = SOURCES
) -> None:
    """Split a `stream_sources` micro-batch by source and merge it into the history tables.

    Each action on a batch rereads all its files, so all but the large lyrics source are cached.
    """
    small_sources_df = rows.filter(col("source_name") != LYRICS.name).persist()
    dfs_by_source = {
        source: (rows if source is LYRICS else small_sources_df).filter(
            col("source_name") == source.name
        )
        for source in sources
    }
    try:
        merge_history(tx, dfs_by_source)
    finally:
        small_sources_df.unpersist()


LYRICS_HISTORY_SINK = Sink(
    Stage("stream_lyrics_history", (STG_LYRICS, REJECTED_ROWS)),
    lambda tx, rows: merge_history(tx, {LYRICS: rows}),
)


def stream_lyrics_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate streamed lyrics reloads into history, keeping each version's first load date."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_df = stream_table(spark, data_dir, LYRICS.delivered, files_per_batch)
    LYRICS_HISTORY_SINK.drain(stream_df, warehouse)
    return warehouse.read(STG_LYRICS)
