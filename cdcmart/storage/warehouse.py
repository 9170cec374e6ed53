"""A Parquet warehouse in which each stage commits its writes atomically.

Plain Parquet has no transactions, so a small JSON manifest lists the parts of each table and the
last batch consumed by each stage. A commit creates the next manifest, which updates tables and
change feed positions together. Existing files are never overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import chain
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cdcmart.folder import Folder
from cdcmart.schema import Table
from cdcmart.scratch import create_scratch_folder
from cdcmart.storage import audit
from cdcmart.storage.snapshot import BASE_BATCH, Part, Snapshot
from cdcmart.storage.transaction import Transaction
from cdcmart.threads import submit

MAX_PARTS = 32

Step = Callable[[Transaction], None]


class Stage(NamedTuple):
    """A pipeline stage that consumes batches in order and maintains a set of tables.

    If `reported` names a metric, it is logged as the affected row count for each table.
    """

    name: str
    tables: tuple[Table, ...] = ()
    reported: str | None = None


class PendingWork(NamedTuple):
    """A stage's pending row count and the steps that process those rows."""

    waiting_rows: int
    steps: Sequence[Step]


class Consumer(NamedTuple):
    """A stage that runs its `steps` only for batches with rows in its change `feeds`.

    If set, `prepare` computes the pending row count and supplies the steps instead.
    """

    stage: Stage
    feeds: Sequence[Table]
    steps: Sequence[Step] = ()
    prepare: Callable[[Snapshot], PendingWork] | None = None

    def work(self, snapshot: Snapshot) -> PendingWork:
        if self.prepare:
            return self.prepare(snapshot)
        return PendingWork(sum(map(snapshot.fed_images, self.feeds)), self.steps)


class Warehouse(Snapshot):
    """The committed tables under `path`, which defaults to a new scratch folder.

    Supports one writer at a time. A commit fails if another writer has committed in the meantime.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        folder = Folder(spark, path or create_scratch_folder(spark))
        manifest = json.loads(folder.read_last("manifests/*.json") or "{}")
        tables = manifest.get("tables", {})
        super().__init__(
            folder, {name: [Part(**p) for p in tables[name]] for name in tables}
        )
        self._version: int = manifest.get("version", 0)
        self._positions: dict[str, int] = manifest.get("positions", {})
        self._input: str | None = manifest.get("input")
        self._publishing = Lock()

    def bind_input(self, description: str) -> None:
        """Bind the warehouse to one input, as another would skip batch IDs already consumed."""
        if self._input not in (None, description):
            raise ValueError(
                f"this warehouse is fed by {self._input}, not by {description}"
            )
        self._input = description

    def position(self, stage: Stage) -> int | None:
        """Return the ID of the last batch consumed by the stage."""
        return self._positions.get(stage.name)

    def has_consumed(self, stage: Stage, batch_id: int) -> bool:
        return stage.name in self._positions and batch_id <= self._positions[stage.name]

    def batch_after(self, *stages: Stage) -> int:
        """Return the next batch ID not yet used by any of the stages."""
        return max(self._positions.get(stage.name, BASE_BATCH) for stage in stages) + 1

    def audit(self) -> DataFrame:
        return audit.read_audit(self.folder)

    @contextmanager
    def transaction(
        self, stage: Stage, batch_id: int = BASE_BATCH, pending_rows: int | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction for a stage's batch. Commit on success; log and re-raise on error."""
        log = audit.StageLog(self.folder, stage.name, batch_id)
        log.add(audit.STARTED, metric="pending", value=pending_rows)
        log.flush()
        transaction = Transaction(self, batch_id, log)
        try:
            with transaction.rolled_back_on_error():
                yield transaction
            self._publish(stage, batch_id, transaction.written, log)
            for table in stage.tables if stage.reported else ():
                log.report(table.name, "affected", stage.reported)
            log.add(audit.COMPLETED)
        except Exception as error:
            log.fail(error)
            raise
        finally:
            log.flush()

    def catch_up(
        self, consumers: Sequence[Consumer], new_batch_ids: Iterable[int] = ()
    ) -> None:
        """Run the consumers on the batches in their change feeds, then on `new_batch_ids`.

        Execution is pipelined: each batch passes through the consumers in order and each consumer
        processes batches in order, so a batch can start while downstream stages finish the
        previous one. On failure, earlier batches complete, runs that depend on the failed run do
        not start, and the error is raised.
        """
        feed_batch_ids = {
            part.batch
            for c in consumers
            for feed in c.feeds
            for part in self.parts(feed)
        }
        futures: list[Future] = []
        with ExitStack() as stack:
            pools = [stack.enter_context(ThreadPoolExecutor(1)) for _ in consumers]
            for batch_id in chain(sorted(feed_batch_ids - {BASE_BATCH}), new_batch_ids):
                previous_futures, futures = futures, []
                for i, consumer in enumerate(consumers):
                    dependencies = previous_futures[i : i + 1] + futures[-1:]
                    consume = partial(self._consume, consumer, batch_id, dependencies)
                    futures.append(submit(self.spark, pools[i], consume))
                if any(
                    future.done() and future.exception() for future in previous_futures
                ):
                    break
        for future in futures:
            future.result()

    def compact(self, tables: Sequence[Table], max_parts: int = MAX_PARTS) -> None:
        """Compact tables with more than `max_parts` parts or more superseded rows than live rows.

        Compaction discards a table's change feed, so every stage must have consumed it first.
        """
        fragmented = [
            table
            for table in tables
            if len(self.parts(table)) > max_parts
            or sum(part.updates for part in self.parts(table)) > self.row_count(table)
        ]
        if fragmented:
            with self.transaction(Stage("compact", tuple(fragmented))) as tx:
                tx.concurrently(
                    partial(tx.replace, t, self.read(t)) for t in fragmented
                )

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted data folders for a retention job to delete.

        Call only while no stage is running, and let readers of older snapshots finish before
        deleting.
        """
        live_folders = {
            part.path.split("/")[2]
            for parts in self.parts_by_table.values()
            for part in parts
        }
        return [
            url
            for url in self.folder.glob("data/*/*")
            if url.rpartition("/")[2] not in live_folders
        ]

    def _consume(
        self, consumer: Consumer, batch_id: int, dependencies: Sequence[Future]
    ) -> None:
        """Run a consumer on a batch exactly once, skipping the batch if it has no pending rows."""
        for future in dependencies:
            future.result()
        if self.has_consumed(consumer.stage, batch_id):
            return
        pending_rows, steps = consumer.work(self.as_of(batch_id))
        if pending_rows:
            with self.transaction(consumer.stage, batch_id, pending_rows) as tx:
                for step in steps:
                    step(tx)
        else:
            log = audit.StageLog(self.folder, consumer.stage.name, batch_id)
            log.add(audit.SKIPPED, "DEBUG", metric="pending", value=0)
            self._publish(consumer.stage, batch_id, {}, log)
            log.flush()

    def _publish(
        self,
        stage: Stage,
        batch_id: int,
        written_parts: dict[str, list[Part]],
        log: audit.StageLog,
    ) -> None:
        with self._publishing:
            version = self._version + 1
            parts = {**self.parts_by_table, **written_parts}
            positions = {**self._positions, stage.name: batch_id}
            tables = {
                name: [part._asdict() for part in parts[name]] for name in sorted(parts)
            }
            manifest = dict(
                version=version, input=self._input, positions=positions, tables=tables
            )
            self.folder.create(f"manifests/{version:012d}.json", json.dumps(manifest))
            self._version, self._positions, self.parts_by_table = (
                version,
                positions,
                parts,
            )
        for table in stage.tables:
            log.count(table.name, "stored", self.row_count(table))
