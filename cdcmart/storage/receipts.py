"""Record a receipt (checksum marker file) for each load a stage accepts to detect later changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros

from cdcmart.operators.joins import union_all
from cdcmart.storage.warehouse import Stage, Warehouse


class DeliveryChanged(Exception):
    """Raised when rows were added, updated or removed at or before the last consumed load."""


class DeliveryTracker:
    """Track per-load row counts and checksums for named tables with a `load_ts` column.

    The input is scanned once and only aggregates are shuffled. `sizes` maps each load timestamp
    (epoch microseconds, ascending) to the row count of each table with rows in that load. Only the
    given rows are read, so old loads that need no validation can be omitted from the input.
    """

    def __init__(
        self, warehouse: Warehouse, stage: Stage, tables: Mapping[str, DataFrame]
    ):
        self._warehouse, self._stage = warehouse, stage
        totals_df = union_all(
            df.groupBy(
                unix_micros("load_ts").alias("load"), lit(name).alias("name")
            ).agg(
                count("*").alias("rows"),
                F.sum(F.hash(*df.columns) % 2**24).alias("checksum"),
            )
            for name, df in tables.items()
        )
        self.sizes: dict[int, dict[str, int]] = {}
        self._contents: dict[int, str] = {}
        for load, name, row_count, checksum in sorted(totals_df.collect()):
            self.sizes.setdefault(load, {})[name] = row_count
            self._contents[load] = (
                f"{self._contents.get(load, '')} {name} {row_count} {checksum}"
            )

    def _receipt(self, load: int) -> str:
        return (
            f"{load}-{sha256(self._contents.get(load, '').encode()).hexdigest()[:16]}"
        )

    def _without_receipt(self, loads: Iterable[int]) -> list[int]:
        receipt_urls = self._warehouse.folder.glob(f"receipts/{self._stage.name}/*")
        receipt_names = {url.rpartition("/")[2] for url in receipt_urls}
        return [load for load in loads if self._receipt(load) not in receipt_names]

    def accept(self, loads: Iterable[int]) -> None:
        """Write a receipt for the current contents of each load, unless one already exists."""
        for load in self._without_receipt(loads):
            self._warehouse.folder.create(
                f"receipts/{self._stage.name}/{self._receipt(load)}", ""
            )

    def accept_new(self) -> list[int]:
        """Accept and return the stage's unconsumed loads. Raise if any other load has changed."""
        new = [
            load
            for load in self.sizes
            if not self._warehouse.has_consumed(self._stage, load)
        ]
        if changed := self._without_receipt(sorted(self.sizes.keys() - new)):
            epoch = datetime.fromtimestamp(0, UTC)
            timestamps = ", ".join(
                str(epoch + timedelta(microseconds=load)) for load in changed
            )
            raise DeliveryChanged(
                f"late or corrected rows for {timestamps}: reload, or deliver them in a newer load"
            )
        self.accept(new)
        return new
