"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cdcmart.operators.joins import BROADCAST_ROWS
from cdcmart.schema import Table
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Consumer, Stage, Warehouse


def row_count_if_small(
    tx: Transaction, table: Table, batch_df: DataFrame
) -> int | None:
    """Return the batch's row count if it can be broadcast to avoid shuffling the stored table.

    Return None if the batch is too large or the table is empty.
    """
    if not tx.row_count(table):
        return None
    row_count = batch_df.limit(BROADCAST_ROWS + 1).count()
    return row_count if row_count <= BROADCAST_ROWS else None


@dataclass(frozen=True)
class Sink:
    """A `foreachBatch` warehouse sink with an ingestion stage and its downstream consumers."""

    stage: Stage
    ingest: Callable[[Transaction, DataFrame], None]
    consumers: Sequence[Consumer] = ()

    def apply_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Commit a micro-batch idempotently, then run downstream consumers and compaction."""
        if not warehouse.has_consumed(self.stage, batch_id):
            with warehouse.transaction(self.stage, batch_id) as tx:
                self.ingest(tx, batch_df)
        warehouse.catch_up(self.consumers)
        stages = [self.stage, *[consumer.stage for consumer in self.consumers]]
        warehouse.compact([table for stage in stages for table in stage.tables])

    def writer(self, stream_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        """Build a stream writer that checkpoints in the warehouse. The caller sets the trigger."""
        warehouse.bind_input(self.stage.name)
        checkpoint = warehouse.folder.url(f"checkpoints/{self.stage.name}")
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(partial(self.apply_batch, warehouse))

    def drain(self, stream_df: DataFrame, warehouse: Warehouse) -> None:
        """Process all available data in the stream, then stop."""
        self.writer(stream_df, warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()
