"""Stage 2: incrementally append each load's new rows to the typed history tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cdcmart.functions.times import timestamp_from_micros
from cdcmart.functions.values import to_positional_fields, is_complete, is_valid
from cdcmart.operators.codebook import CODE, Codebook
from cdcmart.operators.joins import union_all
from cdcmart.operators.layout import find_skewed_keys
from cdcmart.operators.merge import find_new_rows
from cdcmart.schema import (
    FIELDS,
    HISTORY_TABLES,
    LOAD_USER,
    LYRICS,
    Source,
    Table,
    text_ddl,
)
from cdcmart.scratch import materialize
from cdcmart.storage.receipts import DeliveryTracker
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Consumer, Stage, Warehouse
from cdcmart.threads import concurrently

REJECTED_ROWS = Table(
    "rejected_rows",
    f"table_name string, load_ts timestamp, reason string, {text_ddl(FIELDS)}",
)
HISTORY = Stage("history", HISTORY_TABLES, reported="inserted")

# Number of pending lyrics rows at which a smaller shuffle outweighs the extra scans for encoding.
LARGE_BACKLOG = 200_000


def accepted_rows(source: Source, delivered: DataFrame) -> DataFrame:
    """Return the valid rows cast to the history table's schema, with `load_ts` as `insert_dt`."""
    types = source.history.types
    cast_exprs = [
        f"TRY_CAST({column} AS {types[name]}) AS {name}"
        for column, name in zip(source.columns, source.history.key)
    ]
    return delivered.filter(is_valid(source)).selectExpr(
        *cast_exprs, "load_ts AS insert_dt"
    )


def rejected_rows(source: Source, delivered: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values and the rejection reason."""
    return delivered.filter(~is_valid(source)).select(
        lit(source.name).alias("table_name"),
        "load_ts",
        when(is_complete(source), "bad_count").otherwise("null_value").alias("reason"),
        *to_positional_fields(source.columns),
    )


def quarantine(tx: Transaction, delivered: Mapping[Source, DataFrame]) -> None:
    rejected = union_all(rejected_rows(source, df) for source, df in delivered.items())
    count_exprs = {
        source.name: f"count_if(table_name = '{source.name}')" for source in delivered
    }
    counts = tx.append(REJECTED_ROWS, rejected, **count_exprs)
    for source in delivered:
        tx.log.count(source.history.name, "rejected", counts[source.name])


def _find_new_versions(
    warehouse: Warehouse, source: Source, delivered: DataFrame
) -> DataFrame:
    """Return the versions not yet in the history table, each with its earliest load timestamp."""
    incoming = accepted_rows(source, delivered)
    existing = warehouse.read(source.history)
    return find_new_rows(
        incoming, existing, "insert_dt", source.key if source is LYRICS else ()
    )


def _find_new_encoded_lyrics(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Variant of `_find_new_versions` for large lyrics backlogs.

    Co-locates each track's rows and dictionary-encodes word and count to reduce shuffle size.
    """
    incoming = accepted_rows(LYRICS, delivered)
    existing = warehouse.read(LYRICS.history)
    track_column, *value_columns = LYRICS.history.key
    skewed_tracks = find_skewed_keys(
        delivered.select(track_column).union(existing.select(track_column))
    )
    codebook, skewed_keys = concurrently(
        warehouse.spark,
        [
            partial(Codebook, incoming, value_columns),
            partial(materialize, skewed_tracks),
        ],
    )
    new_rows = find_new_rows(
        codebook.encode(incoming),
        codebook.encode(existing),
        "insert_dt",
        (track_column, CODE),
        skewed_keys,
    )
    return codebook.decode(new_rows)


def append_history(
    warehouse: Warehouse,
    load: int,
    delivered: Mapping[Source, DataFrame],
    row_counts: Mapping[Source, int],
    get_backlog: Callable[[Source], DataFrame] | None = None,
) -> None:
    """Append one load's new rows and quarantine its invalid rows, atomically across all sources.

    When multiple loads are pending, `get_backlog` returns a source's new versions in all of them.
    """

    def append_versions(tx: Transaction, source: Source) -> None:
        if get_backlog:
            new_rows = get_backlog(source).filter(
                col("insert_dt") == timestamp_from_micros(load)
            )
        else:
            new_rows = _find_new_versions(warehouse, source, delivered[source])
        audit_columns = {
            "insert_dt": timestamp_from_micros(load),
            "insert_by": lit(LOAD_USER),
        }
        tx.append(source.history, new_rows.withColumns(audit_columns))

    with warehouse.transaction(HISTORY, load, sum(row_counts.values())) as tx:
        for source, row_count in row_counts.items():
            tx.log.count(source.history.name, "read", row_count)
        append_tasks = [partial(append_versions, tx, source) for source in delivered]
        tx.concurrently([*append_tasks, partial(quarantine, tx, delivered)])


def _append_pending_loads(
    warehouse: Warehouse, sources: Mapping[Source, DataFrame]
) -> Iterator[int]:
    """Append pending loads in order, reusing a single comparison against the existing history."""
    tracker = DeliveryTracker(
        warehouse, HISTORY, {s.name: df for s, df in sources.items()}
    )
    loads = tracker.accept_new()

    @cache
    def get_backlog(source: Source) -> DataFrame:
        pending = sources[source].filter(
            col("load_ts") >= timestamp_from_micros(loads[0])
        )
        row_count = sum(tracker.sizes[load].get(source.name, 0) for load in loads)
        if source is LYRICS and row_count >= LARGE_BACKLOG:
            return materialize(_find_new_encoded_lyrics(warehouse, pending))
        return materialize(_find_new_versions(warehouse, source, pending))

    for load in loads:
        in_load, counts_by_name = (
            col("load_ts") == timestamp_from_micros(load),
            tracker.sizes[load],
        )
        row_counts = {
            source: counts_by_name[source.name]
            for source in sources
            if source.name in counts_by_name
        }
        delivered = {source: sources[source].filter(in_load) for source in row_counts}
        append_history(
            warehouse,
            load,
            delivered,
            row_counts,
            get_backlog if len(loads) > 1 else None,
        )
        yield load


def append_loads(
    warehouse: Warehouse,
    sources: Mapping[Source, DataFrame],
    consumers: Sequence[Consumer] = (),
) -> None:
    """Resume any incomplete previous run, then process each new load through all stages.

    Raises `DeliveryChanged` for late-arriving or corrected rows behind the history watermark.
    """
    warehouse.bind_input(
        f"loads of {', '.join(sorted(source.name for source in sources))}"
    )
    warehouse.catch_up(consumers, _append_pending_loads(warehouse, sources))
