"""The refresh entry point: from landed CSV lines through all five stages to the dashboard view."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros

from cdcmart.functions.times import DAY_MICROS, timestamp_from_micros, utc_date
from cdcmart.operators.joins import filter_by_keys
from cdcmart.plans.history.stage import HISTORY, append_history
from cdcmart.plans.ingest.landing import land, landed_csv_lines
from cdcmart.plans.ingest.loading import (
    LOAD,
    REJECTED_LINES,
    LoadAborted,
    select_delivery_lines,
    load_delivery,
)
from cdcmart.plans.mart.stages import (
    compact_mart,
    mart_consumers,
    open_mart,
    refresh_mart,
)
from cdcmart.plans.mart.views import resolved_facts, with_dimensions
from cdcmart.plans.normalize.stage import REPAIR_STAGE, STANDARD_STEPS
from cdcmart.schema import DIMENSIONS, SOURCES
from cdcmart.sources.tables import (
    DAILY_DOWNLOADS,
    LANDED_LINES,
    SOURCE_CATALOG,
    read_table,
)
from cdcmart.storage.audit import event_log, stage_outcomes
from cdcmart.storage.receipts import DeliveryTracker
from cdcmart.storage.warehouse import Step, Warehouse


class Delivery(NamedTuple):
    """The landed lines of one full reload and their target batch ID."""

    lines: DataFrame
    batch: int


def _append_load_to_history(warehouse: Warehouse) -> Iterator[int]:
    """Append the current load to history and yield its batch ID, unless already processed."""
    batch = warehouse.position(LOAD)
    if batch is not None and not warehouse.has_consumed(HISTORY, batch):
        source_dfs = {source: warehouse.read(source.loaded) for source in SOURCES}
        row_counts = {source: warehouse.row_count(source.loaded) for source in SOURCES}
        append_history(warehouse, batch, source_dfs, row_counts)
        yield batch


def resume(warehouse: Warehouse, steps: Sequence[Step] = STANDARD_STEPS) -> None:
    """Propagate pending loads and change feeds to the fact table, using only stored state."""
    warehouse.catch_up(mart_consumers(steps), _append_load_to_history(warehouse))


def run_stages(
    warehouse: Warehouse,
    deliveries: Iterable[Delivery],
    steps: Sequence[Step] = STANDARD_STEPS,
) -> None:
    """Complete pending work from earlier runs, then run all stages for each delivery.

    A delivery that the loader aborts is logged and skipped, because the next full reload
    supersedes it. Any other failure is raised, and the next run resumes from the failed stage.
    """

    def ingest_batches() -> Iterator[int]:
        yield from _append_load_to_history(warehouse)
        for lines, batch in deliveries:
            with suppress(LoadAborted):
                load_delivery(warehouse, lines, batch)
            yield from _append_load_to_history(warehouse)

    warehouse.bind_input("refreshes from landed lines")
    warehouse.catch_up(mart_consumers(steps), ingest_batches())


def new_deliveries(warehouse: Warehouse, lines: DataFrame) -> Iterator[Delivery]:
    """Yield deliveries not yet loaded. Raise `DeliveryChanged` if a loaded delivery has changed."""
    for load_ts in DeliveryTracker(
        warehouse, LOAD, {LANDED_LINES.name: lines}
    ).accept_new():
        yield Delivery(select_delivery_lines(lines, load_ts), load_ts)


def forced_deliveries(
    warehouse: Warehouse, lines: DataFrame, load_timestamps: Iterable[int]
) -> Iterator[Delivery]:
    """Yield the given deliveries, changed or not, each with a batch ID above all previous ones."""
    load_timestamps = list(load_timestamps)
    selected_lines = lines.filter(
        col("load_ts").isin([timestamp_from_micros(ts) for ts in load_timestamps])
    )
    tracker = DeliveryTracker(warehouse, LOAD, {LANDED_LINES.name: selected_lines})
    for load_ts in load_timestamps:
        yield Delivery(
            select_delivery_lines(lines, load_ts),
            max(load_ts, warehouse.batch_after(LOAD, REPAIR_STAGE)),
        )
        tracker.accept([load_ts])


def downloaded_deliveries(
    warehouse: Warehouse, downloads: DataFrame, catalog: DataFrame
) -> Iterator[Delivery]:
    """Land and yield one delivery per UTC day with new downloads, timestamped by its last fetch.

    Files are deduplicated within each day, keeping the latest fetch and breaking ties by highest
    `file_id`. The payloads of days that are already loaded are not read.
    """
    fetched_ts = col("fetched_ts")
    by_day = downloads.groupBy(utc_date("fetched_ts"))
    for _, load_ts, file_count in sorted(
        by_day.agg(F.max(unix_micros(fetched_ts)), count("*")).collect()
    ):
        if not warehouse.has_consumed(LOAD, load_ts):
            daily_downloads = downloads.filter(
                fetched_ts.between(
                    timestamp_from_micros(load_ts - load_ts % DAY_MICROS),
                    timestamp_from_micros(load_ts),
                )
            )
            latest_id = expr("max(struct(fetched_ts, file_id)).file_id AS file_id")
            file_ids = (
                daily_downloads.groupBy("source_name", "file_name")
                .agg(latest_id)
                .select("file_id")
            )
            land(
                warehouse,
                filter_by_keys(daily_downloads, file_ids, file_count),
                catalog,
            )
            yield Delivery(landed_csv_lines(warehouse, load_ts), load_ts)


def refresh(
    warehouse: Warehouse,
    deliveries: Iterable[Delivery],
    steps: Sequence[Step] = STANDARD_STEPS,
) -> None:
    """Call `run_stages`, then compact fragmented tables."""
    run_stages(warehouse, deliveries, steps)
    compact_mart(warehouse)
    warehouse.compact([REJECTED_LINES])


def dashboard_view(warehouse: Warehouse) -> DataFrame:
    """Return facts with a known genre, enriched with dimension codes and names."""
    return with_dimensions(warehouse, resolved_facts(warehouse)).select(
        *[dimension.code for dimension in DIMENSIONS],
        *[dimension.label for dimension in DIMENSIONS],
        "word_count",
    )


def _refresh_from_landed_lines(
    spark: SparkSession, data_dir: str, path: str | None
) -> Warehouse:
    warehouse = open_mart(spark, path)
    refresh(
        warehouse, new_deliveries(warehouse, read_table(spark, data_dir, LANDED_LINES))
    )
    return warehouse


def refresh_all_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all five stages for every new delivery of landed lines; return the dashboard view."""
    return dashboard_view(_refresh_from_landed_lines(spark, data_dir, warehouse_dir))


def refresh_event_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh from landed lines and return each stage's start, row count, end and error events."""
    stages = [LOAD, HISTORY, *[consumer.stage for consumer in mart_consumers()]]
    audit = _refresh_from_landed_lines(spark, data_dir, warehouse_dir).audit()
    return event_log(audit, [stage.name for stage in stages])


def refresh_from_downloads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land each day's downloads as CSV, run all five stages and return the dashboard view."""
    warehouse = open_mart(spark, warehouse_dir)
    downloads, catalog = (
        read_table(spark, data_dir, t) for t in (DAILY_DOWNLOADS, SOURCE_CATALOG)
    )
    refresh(warehouse, downloaded_deliveries(warehouse, downloads, catalog))
    return dashboard_view(warehouse)


def refresh_stage_gates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh from the source tables and report which stages ran or were skipped for each load."""
    return stage_outcomes(refresh_mart(spark, data_dir, warehouse_dir).audit())
