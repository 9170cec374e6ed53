"""Read stored tables and their change feeds.

A table is a list of immutable Parquet directories called *parts*. Each holds the changes from one
*batch*: either a load, identified by its timestamp in epoch microseconds, or a streaming
micro-batch. A load therefore writes only changed rows, and the same directory serves as the change
feed for the downstream stage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cdcmart.folder import Folder
from cdcmart.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    split_by_keys,
    filter_by_keys,
)
from cdcmart.schema import Table

# Batch ID for rows outside any change feed: initial rows and compacted tables.
BASE_BATCH = -(2**62)

# Filters on key columns only, so all versions of a key are kept or dropped together.
KeyFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


class Part(NamedTuple):
    path: str
    batch: int
    rows: int
    updates: int = 0
    last_id: int = 0


class Snapshot:
    """A view of the current tables or, given a `batch`, their state and changes as of that batch.

    Point-in-time reads give a lagging stage the same result as an up-to-date one. A table that was
    never written reads as empty.
    """

    def __init__(
        self, folder: Folder, parts: Mapping[str, list[Part]], batch: int | None = None
    ):
        self.spark = folder.spark
        self.folder = folder
        self.parts_by_table = parts
        self.batch = batch

    def as_of(self, batch: int | None) -> Snapshot:
        return Snapshot(self.folder, self.parts_by_table, batch)

    def parts(self, table: Table) -> tuple[Part, ...]:
        parts = self.parts_by_table.get(table.name, [])
        return tuple(
            part for part in parts if self.batch is None or part.batch <= self.batch
        )

    def locations(self, table: Table) -> list[str]:
        return [self.folder.url(part.path) for part in self.parts(table)]

    def row_count(self, table: Table) -> int:
        return sum(part.rows - part.updates for part in self.parts(table))

    def read(self, table: Table) -> DataFrame:
        return _read_current_rows(self.folder, table, self.parts(table)).selectExpr(
            *table.columns
        )

    def read_where(self, table: Table, key_filter: KeyFilter) -> DataFrame:
        """Read the rows that pass `key_filter`, which is applied before deduplicating versions."""
        return _read_latest_rows(
            self.folder, table, self.parts(table), key_filter
        ).selectExpr(*table.columns)

    def read_matching(self, table: Table, keys: DataFrame, at_most: int) -> DataFrame:
        """Read the rows matching `keys`, which holds up to `at_most` values of some key columns."""
        return self.read_where(table, lambda rows: filter_by_keys(rows, keys, at_most))

    def read_narrowed(
        self, table: Table, keys: DataFrame, at_most: int | None
    ) -> DataFrame:
        """Read the table for a join with `keys`, prefiltering only if the key set is small."""
        should_prefilter = at_most is not None and self.are_few(table, at_most)
        return (
            self.read_matching(table, keys, at_most)
            if should_prefilter
            else self.read(table)
        )

    def are_few(self, table: Table, keys: int) -> bool:
        """Return whether the key count is low enough to justify a broadcast filter on the scan."""
        return keys <= min(BROADCAST_ROWS, self.row_count(table) // 10)

    def greatest(self, table: Table, key_column: str) -> DataFrame:
        """Return a single row with the maximum value of a key column.

        No deduplication is needed, since superseded rows have the same keys as their replacements.
        """
        return _scan_parts(self.folder, table, self.parts(table)).agg(
            F.max(key_column).alias("greatest")
        )

    def read_with_before(
        self, table: Table, key_filter: KeyFilter = _no_filter
    ) -> DataFrame:
        """Read rows with their pre-batch values in `before` and a `changed` flag for this batch."""
        return _read_latest_rows(
            self.folder, table, self.parts(table), key_filter
        ).selectExpr(
            *table.columns,
            f"batch = {self.batch} AS changed",
            f"IF(batch = {self.batch}, before, struct({', '.join(table.values)})) AS before",
        )

    def feed(self, table: Table) -> DataFrame:
        """Read the batch's change feed, with previous values in `before` (null for inserts)."""
        return _scan_parts(self.folder, table, self._fed_parts(table))

    def fed_rows(self, table: Table) -> int:
        """Return the number of rows the batch inserted or updated."""
        return sum(part.rows for part in self._fed_parts(table))

    def fed_updates(self, table: Table) -> int:
        return sum(part.updates for part in self._fed_parts(table))

    def fed_images(self, table: Table) -> int:
        """Return the change feed size, counting each update as a before and an after image."""
        return self.fed_rows(table) + self.fed_updates(table)

    def _fed_parts(self, table: Table) -> tuple[Part, ...]:
        return tuple(part for part in self.parts(table) if part.batch == self.batch)


# Parts are immutable, so stages can share a cached plan and avoid repeated file listing.
@lru_cache(maxsize=64)
def _scan_parts(folder: Folder, table: Table, parts: tuple[Part, ...]) -> DataFrame:
    types = {**table.types, "batch": "bigint"}
    if table.key and table.values:
        types["before"] = (
            f"struct<{', '.join(f'{c}: {types[c]}' for c in table.values)}>"
        )
    if not parts:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {column}"
            for column, data_type in types.items()
        ]
        return folder.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
    ddl = ", ".join(f"{column} {data_type}" for column, data_type in types.items())
    return folder.spark.read.schema(ddl).parquet(
        *[folder.url(part.path) for part in parts]
    )


@lru_cache(maxsize=64)
def _read_current_rows(
    folder: Folder, table: Table, parts: tuple[Part, ...]
) -> DataFrame:
    return _read_latest_rows(folder, table, parts, _no_filter)


def _read_latest_rows(
    folder: Folder, table: Table, parts: tuple[Part, ...], key_filter: KeyFilter
) -> DataFrame:
    """Read the stored rows that have not been superseded by a later batch.

    Small update sets are broadcast to avoid shuffling the table. For larger ones, only the rows
    that may match an update are shuffled.
    """
    versions_df = key_filter(_scan_parts(folder, table, parts))
    parts_with_updates = tuple(part for part in parts if part.updates)
    if not parts_with_updates:
        return versions_df
    updates_df = key_filter(
        _scan_parts(folder, table, parts_with_updates).filter("before IS NOT NULL")
    )
    newer_df = updates_df.selectExpr(
        *[f"{c} AS newer_{c}" for c in (*table.key, "batch")]
    )
    key_condition = " AND ".join(f"{column} = newer_{column}" for column in table.key)
    is_superseded = expr(f"{key_condition} AND batch < newer_batch")
    update_count = sum(part.updates for part in parts_with_updates)
    if update_count <= BROADCAST_ROWS or key_filter is not _no_filter:
        return versions_df.join(
            broadcast_if_small(newer_df, update_count), is_superseded, "left_anti"
        )
    candidates_df, unaffected_df = split_by_keys(
        versions_df, updates_df.select(*table.key)
    )
    return unaffected_df.union(candidates_df.join(newer_df, is_superseded, "left_anti"))
