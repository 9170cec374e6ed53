"""Transactional table writes for a single stage and batch."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from cdcmart.operators.joins import BROADCAST_ROWS, split_by_keys
from cdcmart.operators.keys import with_surrogate_ids
from cdcmart.operators.merge import Combine, is_new_or_changed, match
from cdcmart.schema import Table
from cdcmart.scratch import materialize
from cdcmart.storage.audit import StageLog
from cdcmart.storage.snapshot import Part, Snapshot
from cdcmart.threads import concurrently


class Transaction(Snapshot):
    """Write to new folders, visible only to this transaction until the warehouse publishes them.

    Row counts are observed in the final Spark stage of each write, where retried tasks are counted
    only once.
    """

    def __init__(self, snapshot: Snapshot, batch: int, log: StageLog):
        self.written: dict[str, list[Part]] = {}
        super().__init__(
            snapshot.folder, ChainMap(self.written, snapshot.parts_by_table), batch
        )
        self.log = log
        self._new_folders: list[str] = []

    @contextmanager
    def rolled_back_on_error(self) -> Iterator[None]:
        """Delete the folders written by this transaction if the block raises."""
        try:
            yield
        except Exception:
            for path in self._new_folders:
                self.folder.discard(path)
            raise

    def append(self, table: Table, df: DataFrame, **metrics: str) -> dict[str, int]:
        """Append rows and return their count plus any extra `metrics`, given as SQL aggregates."""
        df, observation = _observe(
            df, rows_written="count(*)", **_id_metric(table), **metrics
        )
        path = self._write(table.name, _apply_sort_order(table, df), table.columns)
        stats = observation.get
        self._add_part(
            table, Part(path, self.batch, stats["rows_written"], 0, stats["last_id"])
        )
        self.log.count(table.name, "inserted", stats["rows_written"])
        return stats

    def truncate(self, *tables: Table) -> None:
        self.written.update({table.name: [] for table in tables})

    def replace(self, table: Table, df: DataFrame) -> None:
        self.truncate(table)
        self.append(table, df)

    def route(
        self, df: DataFrame, tables: Sequence[Table], **metrics: str
    ) -> dict[str, int]:
        """Append each row to the table named in its `target` column, in a single pass."""
        count_exprs = {
            table.name: f"count_if(target = '{table.name}')" for table in tables
        }
        df, observation = _observe(df, **count_exprs, **metrics)
        columns = list(
            dict.fromkeys(column for table in tables for column in table.columns)
        )
        path = self._write("routed", df, [*columns, "target"], partition_by="target")
        stats = observation.get
        for table in tables:
            self._add_part(
                table,
                Part(f"{path}/target={table.name}", self.batch, stats[table.name]),
            )
            self.log.count(table.name, "inserted", stats[table.name])
        return stats

    def match(
        self,
        table: Table,
        df: DataFrame,
        combine: Mapping[str, Combine] | None = None,
        at_most: int | None = None,
    ) -> DataFrame:
        """Join incoming rows (one per key) to the stored rows and populate the surrogate ID.

        `at_most` is an optional upper bound on the incoming row count, which allows matching
        against a large table without shuffling all of it.
        """
        is_large = self.row_count(table) > BROADCAST_ROWS
        if is_large and at_most is not None and not self.are_few(table, at_most):
            df, new_df, stored_df = self._screened(table, df)
        else:
            new_df = None
            stored_df = self.read_narrowed(table, df.select(*table.key), at_most)
        # Hint a sort-merge join: IDs compress so well that millions of rows look small to Spark.
        changes_df = match(
            df, stored_df.hint("merge") if is_large else stored_df, table.key, combine
        )
        if new_df is not None:
            changes_df = changes_df.unionByName(new_df, allowMissingColumns=True)
        if not table.id_column:
            return changes_df
        last_id = max((part.last_id for part in self.parts(table)), default=0)
        stored_id = col(f"before.{table.id_column}")
        return with_surrogate_ids(
            changes_df, table.id_column, table.key, stored_id, last_id
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        combine: Mapping[str, Combine] | None = None,
        at_most: int | None = None,
    ) -> None:
        """Insert new keys and update existing ones. See `match` for the arguments."""
        stats = self.apply(table, self.match(table, df, combine, at_most))
        for metric in ("affected", "inserted", "matched", "updated"):
            self.log.count(table.name, metric, stats[metric])

    def apply(
        self, table: Table, changes_df: DataFrame, **metrics: str
    ) -> dict[str, int]:
        """Write changes that already have a `before` image, skipping unchanged rows."""
        changes_df, observation = _observe(
            changes_df.withColumn("_changed", is_new_or_changed(table.values)),
            affected="count(*)",
            inserted="count_if(before IS NULL)",
            matched="count(before)",
            updated="count_if(before IS NOT NULL AND _changed)",
            **_id_metric(table),
            **metrics,
        )
        old_values = ", ".join(f"before.{column}" for column in table.values)
        before_sql = f"IF(before IS NULL, NULL, struct({old_values})) AS before"
        output_df = _apply_sort_order(table, changes_df.filter("_changed"))
        path = self._write(table.name, output_df, [*table.columns, before_sql])
        stats = observation.get
        row_count = stats["inserted"] + stats["updated"]
        self._add_part(
            table, Part(path, self.batch, row_count, stats["updated"], stats["last_id"])
        )
        return stats

    def concurrently(self, writes: Iterable[Callable[[], object]]) -> None:
        """Run independent writes concurrently."""
        concurrently(self.spark, writes)

    def _screened(
        self, table: Table, df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Split incoming rows at the maximum stored value of the leading key column.

        Return the rows that may have a match, the rows known to be new, and the stored rows that
        are candidate matches.
        """
        df, leading_key = materialize(df), table.key[0]
        max_key = materialize(self.greatest(table, leading_key)).scalar()
        in_range = (col(leading_key) <= max_key).eqNullSafe(True)
        keys_df = df.filter(in_range).select(
            *[col(c).cast(table.types[c]) for c in table.key]
        )
        stored_df = self.read_where(
            table, lambda scan_df: split_by_keys(scan_df, keys_df)[0]
        )
        return df.filter(in_range), df.filter(~in_range), stored_df

    def _add_part(self, table: Table, part: Part) -> None:
        if part.rows:
            existing_parts = list(self.parts_by_table.get(table.name, []))
            self.written.setdefault(table.name, existing_parts).append(part)

    def _write(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str],
        partition_by: str | None = None,
    ) -> str:
        path = self.folder.new_name(f"data/{name}/")
        self._new_folders.append(path)
        df = df.selectExpr(*columns, f"{self.batch}L AS batch")
        df.write.parquet(self.folder.url(path), partitionBy=partition_by)
        return path


def _apply_sort_order(table: Table, df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(table.sorted_by) if table.sorted_by else df


def _id_metric(table: Table) -> dict[str, str]:
    return {"last_id": f"greatest(max({table.id_column or 0}), 0)"}


def _observe(df: DataFrame, /, **metrics: str) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    return df.observe(observation, *aggregates), observation
