"""Failure recovery scenario: inject a failure mid-stage, then restart the refresh."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from cdcmart.operators.joins import union_all
from cdcmart.plans.history.stage import append_loads
from cdcmart.plans.mart.stages import mart_consumers, open_mart
from cdcmart.plans.normalize.stage import merge_lyrics, merge_members, merge_songs
from cdcmart.plans.refresh.chain import resume
from cdcmart.schema import FACT, STG_LYRICS, T_SONGS
from cdcmart.scratch import create_scratch_folder
from cdcmart.sources.tables import collect_load_timestamps, read_sources
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised deliberately to exercise failure recovery."""


def _published_row_counts(
    spark: SparkSession, warehouse_dir: str, phase: str
) -> DataFrame:
    """Return the committed row counts visible to a new reader of the warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{phase}' AS moment",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
        )
        for table in (STG_LYRICS, T_SONGS, FACT)
    )


def refresh_restart_after_failure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fail the latest load between its song and lyrics merges, then restart from stored state only.

    Return row counts after the failure, when only history contains that load, and after restart.
    """
    warehouse_dir = warehouse_dir or create_scratch_folder(spark)
    sources = read_sources(spark, data_dir)
    load_timestamps = collect_load_timestamps(
        union_all(df.select("load_ts") for df in sources.values())
    )

    def fail_on_latest_load(tx: Transaction) -> None:
        if tx.batch == load_timestamps[-1]:
            raise InjectedFailure("recovery drill: stopping between songs and lyrics")

    steps = [merge_members, merge_songs, fail_on_latest_load, merge_lyrics]
    with suppress(InjectedFailure):
        append_loads(open_mart(spark, warehouse_dir), sources, mart_consumers(steps))
    after_failure = _published_row_counts(spark, warehouse_dir, "after_failure")
    resume(Warehouse(spark, warehouse_dir))
    return after_failure.union(
        _published_row_counts(spark, warehouse_dir, "after_restart")
    )
