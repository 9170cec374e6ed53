"""Running totals: per word, per landed file and per hour of the procedure log."""

from __future__ import annotations

from functools import partial
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

from cdcmart.functions.times import timestamp_from_micros
from cdcmart.operators.merge import find_new_rows
from cdcmart.plans.history.current import get_latest_counts
from cdcmart.plans.history.stage import REJECTED_ROWS
from cdcmart.plans.ingest.loading import LOAD, append_lines
from cdcmart.plans.monitoring.procedure_log import hourly_outcomes
from cdcmart.schema import LYRICS, STG_LYRICS, Table
from cdcmart.sources.csv_files import validate_landed_lines
from cdcmart.sources.tables import LANDED_LINES, LOG_EVENTS, stream_table
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Stage, Warehouse
from cdcmart.streaming.history import merge_history
from cdcmart.streaming.runner import Sink

CURRENT_COUNTS = Table(
    "current_counts",
    "track_id string, word string, word_count bigint",
    ("track_id", "word"),
)
WORD_TOTALS = Table(
    "word_totals", "word string, tracks bigint, total_count bigint", ("word",)
)
FILE_TOTALS = Table(
    "file_totals",
    "file_name string, source_name string, good_lines bigint, bad_lines bigint",
    ("file_name", "source_name"),
)
HOURLY_OUTCOMES = Table(
    "hourly_outcomes",
    "hour_start timestamp, procedure_name string, events bigint, starts bigint, "
    "completions bigint, errors bigint",
    ("hour_start", "procedure_name"),
)


def _increment_totals(tx: Transaction, totals: Table, increments: DataFrame) -> None:
    tx.upsert(totals, increments, dict.fromkeys(totals.values, add))


def _update_word_totals(tx: Transaction, rows: DataFrame) -> None:
    """Update each word's totals by the delta between its new and previous counts."""
    merge_history(tx, {LYRICS: rows})
    if change_count := tx.fed_rows(STG_LYRICS):
        versions_df = tx.read_matching(
            STG_LYRICS, tx.feed(STG_LYRICS).select(*LYRICS.key), change_count
        )
        tx.upsert(
            CURRENT_COUNTS,
            get_latest_counts(versions_df, LYRICS.key),
            at_most=change_count,
        )
        increments = [
            expr("count_if(before IS NULL) AS tracks"),
            expr("sum(word_count - coalesce(before.word_count, 0)) AS total_count"),
        ]
        _increment_totals(
            tx, WORD_TOTALS, tx.feed(CURRENT_COUNTS).groupBy("word").agg(*increments)
        )


def _route_and_count_lines(tx: Transaction, lines: DataFrame) -> None:
    validated_df = validate_landed_lines(lines)
    increments = validated_df.groupBy(*FILE_TOTALS.key).agg(
        expr("count_if(NOT is_header AND reason IS NULL) AS good_lines"),
        expr("count(reason) AS bad_lines"),
    )
    route_lines = partial(append_lines, tx, validated_df, strict=False)
    tx.concurrently(
        [route_lines, partial(_increment_totals, tx, FILE_TOTALS, increments)]
    )


def _update_hourly_outcomes(tx: Transaction, events: DataFrame) -> None:
    """Count new events, deduplicating only against stored events in the batch's time range."""
    event_micros = unix_micros("event_ts")
    min_ts, max_ts = events.agg(F.min(event_micros), F.max(event_micros)).first()
    if min_ts is not None:
        existing_df = tx.read(LOG_EVENTS).filter(
            col("event_ts").between(
                timestamp_from_micros(min_ts), timestamp_from_micros(max_ts)
            )
        )
        tx.append(LOG_EVENTS, find_new_rows(events, existing_df))
        _increment_totals(tx, HOURLY_OUTCOMES, hourly_outcomes(tx.feed(LOG_EVENTS)))


WORD_TOTALS_SINK = Sink(
    Stage(
        "stream_word_totals", (STG_LYRICS, REJECTED_ROWS, CURRENT_COUNTS, WORD_TOTALS)
    ),
    _update_word_totals,
)
LINES_SINK = Sink(
    Stage("stream_landed_lines", (*LOAD.tables, FILE_TOTALS)), _route_and_count_lines
)
LOG_SINK = Sink(
    Stage("stream_log_outcomes", (LOG_EVENTS, HOURLY_OUTCOMES)), _update_hourly_outcomes
)


def stream_word_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the track count and total count per word. Corrections replace previous counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_df = stream_table(spark, data_dir, LYRICS.delivered, files_per_batch)
    WORD_TOTALS_SINK.drain(stream_df, warehouse)
    return warehouse.read(WORD_TOTALS)


def stream_landed_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming CSV lines to their source table or quarantine, and return counts per file."""
    warehouse = Warehouse(spark, warehouse_dir)
    LINES_SINK.drain(
        stream_table(spark, data_dir, LANDED_LINES, files_per_batch), warehouse
    )
    return warehouse.read(FILE_TOTALS)


def stream_log_failures_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count starts, completions and errors per procedure and hour, including all late events."""
    warehouse = Warehouse(spark, warehouse_dir)
    LOG_SINK.drain(
        stream_table(spark, data_dir, LOG_EVENTS, files_per_batch), warehouse
    )
    return warehouse.read(HOURLY_OUTCOMES)
