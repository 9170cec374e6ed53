"""Streaming entry point that incrementally refreshes the whole mart from its four sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcmart.plans.history.stage import REJECTED_ROWS
from cdcmart.plans.mart.stages import mart_consumers, open_mart
from cdcmart.plans.mart.views import FACT_COLUMNS_WITH_CODES, with_dimensions
from cdcmart.plans.normalize.stage import OUT_OF_ORDER_STEPS
from cdcmart.schema import HISTORY_TABLES, SOURCES
from cdcmart.storage.warehouse import Stage
from cdcmart.streaming.history import merge_sources, stream_sources
from cdcmart.streaming.runner import Sink

MART_SINK = Sink(
    Stage("stream_history", (*HISTORY_TABLES, REJECTED_ROWS)),
    merge_sources,
    mart_consumers(OUT_OF_ORDER_STEPS),
)


def stream_refresh_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh the history, dimension and fact tables from the source streams and return the facts.

    Lyrics are deferred until their song and word arrive, so the result matches a full rebuild
    regardless of arrival order.
    """
    warehouse = open_mart(spark, warehouse_dir)
    MART_SINK.drain(
        stream_sources(spark, data_dir, SOURCES, files_per_batch), warehouse
    )
    return with_dimensions(warehouse).select(*FACT_COLUMNS_WITH_CODES)
