"""Simulate late-arriving files: refresh without them, then force a reload of every delivery."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros

from cdcmart.operators.joins import lookup_join
from cdcmart.plans.ingest.loading import LOAD, count_stored_source_rows
from cdcmart.plans.mart.stages import compact_mart, open_mart
from cdcmart.plans.refresh.chain import Delivery, forced_deliveries, run_stages
from cdcmart.schema import FACT, SOURCES
from cdcmart.scratch import materialize, create_scratch_folder
from cdcmart.sources.tables import LANDED_LINES, collect_load_timestamps, read_table
from cdcmart.storage.snapshot import BASE_BATCH
from cdcmart.storage.warehouse import Warehouse

_REPORT_DDL = (
    "attempt int, load_ts bigint, table_name string, aborted boolean, source_rows bigint, "
    "rows_inserted bigint, history_rows bigint, fact_rows bigint"
)


def _without_last_files(lines: DataFrame) -> DataFrame:
    last_files = lines.groupBy("load_ts", "source_name").agg(
        F.max("file_name").alias("file_name")
    )
    return lookup_join(lines, materialize(last_files), last_files.columns, "left_anti")


def _reload_and_report(
    warehouse: Warehouse, lines: DataFrame, load_timestamps: Sequence[int]
) -> list[tuple]:
    """Reprocess the loads through all stages and return the row counts per load and source."""
    outcomes = []

    def track_deliveries() -> Iterator[Delivery]:
        for load_ts, delivery in zip(
            load_timestamps,
            forced_deliveries(warehouse, lines, load_timestamps),
            strict=True,
        ):
            yield delivery
            aborted = warehouse.position(LOAD) != delivery.batch
            # A later load may reuse the batch ID of an aborted load.
            committed_batch = warehouse.position(LOAD) if aborted else delivery.batch
            outcomes.append(
                (load_ts, aborted, committed_batch, count_stored_source_rows(warehouse))
            )

    run_stages(warehouse, track_deliveries())
    report = []
    for load_ts, aborted, committed_batch, source_counts in outcomes:
        snapshot = warehouse.as_of(
            BASE_BATCH if committed_batch is None else committed_batch
        )
        for source in SOURCES:
            inserted = 0 if aborted else snapshot.fed_rows(source.history)
            row_counts = snapshot.row_count(source.history), snapshot.row_count(FACT)
            report.append(
                (
                    load_ts,
                    source.name,
                    aborted,
                    source_counts[source],
                    inserted,
                    *row_counts,
                )
            )
    compact_mart(warehouse)
    return report


def force_reload_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh with each source's last file missing, then reload every delivery in full.

    The second attempt reopens the warehouse, and each reload gets a batch ID above all previous
    ones. Return the resulting table row counts per attempt, delivery and source.
    """
    warehouse_dir = warehouse_dir or create_scratch_folder(spark)
    lines = read_table(spark, data_dir, LANDED_LINES)
    load_timestamps = collect_load_timestamps(lines)
    report = [
        (attempt, *row)
        for attempt, input_lines in enumerate([_without_last_files(lines), lines], 1)
        for row in _reload_and_report(
            open_mart(spark, warehouse_dir), input_lines, load_timestamps
        )
    ]
    report_df = spark.createDataFrame(report, _REPORT_DDL)
    return report_df.withColumn("load_ts", timestamp_micros("load_ts"))
