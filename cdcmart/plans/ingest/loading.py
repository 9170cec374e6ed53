"""Stage 1: load one batch of landed CSV lines into the four string-typed source tables."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, expr, isnull, lit, when

from cdcmart.functions.times import timestamp_from_micros
from cdcmart.functions.values import to_positional_fields
from cdcmart.operators.joins import union_all
from cdcmart.schema import SOURCES, Source, Table
from cdcmart.sources.csv_files import validate_landed_lines, with_source_columns
from cdcmart.sources.tables import LANDED_LINES, collect_load_timestamps, read_table
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Stage, Warehouse
from cdcmart.threads import concurrently

REJECTED_LINES = Table(
    "rejected_lines",
    "file_name string, line_no bigint, load_ts timestamp, source_name string, reason string, "
    "line_text string",
)
SOURCE_TABLES = tuple(source.loaded for source in SOURCES)
LOAD = Stage("load", (*SOURCE_TABLES, REJECTED_LINES))

QUARANTINED_LINES = Table("quarantined_lines", REJECTED_LINES.ddl)
QUARANTINE = Stage("quarantine_lines", (QUARANTINED_LINES,))

# Repartition in runs of this many consecutive lines, because adjacent lines compress well together.
RUN_LINES = 1024

_STRICT_NAMES = ", ".join(f"'{source.name}'" for source in SOURCES if source.strict)
_ABORTS_LOAD = f"reason IS NOT NULL AND source_name IN ({_STRICT_NAMES})"


class LoadAborted(Exception):
    """Raised when a load contains an invalid line from a strict source."""

    # Standard SQLSTATE code for a data exception.
    sql_state = "22000"


def append_lines(tx: Transaction, checked: DataFrame, strict: bool) -> None:
    """Append valid lines to their source table and invalid lines to the reject table.

    The lines are read and parsed once. If `strict` is set, an invalid line from a strict source
    raises `LoadAborted`.
    """
    when_clauses = " ".join(
        f"WHEN '{source.name}' THEN '{source.loaded.name}'" for source in SOURCES
    )
    source_table = expr(f"CASE source_name {when_clauses} END")
    routing_columns = {
        "target": when(isnull("reason"), source_table).otherwise(REJECTED_LINES.name),
        "line_text": expr("IF(reason IS NULL, NULL, line_text)"),
    }
    error_detail = "file_name || ':' || line_no || ' (' || reason || ')'"
    metrics = tx.route(
        with_source_columns(checked.filter("NOT is_header")).withColumns(
            routing_columns
        ),
        LOAD.tables,
        fatal=f"count_if({_ABORTS_LOAD})",
        example=f"min(IF({_ABORTS_LOAD}, {error_detail}, NULL))",
    )
    if strict and metrics["fatal"]:
        raise LoadAborted(
            f"{metrics['fatal']} bad line(s), such as {metrics['example']}"
        )


def select_delivery_lines(lines: DataFrame, load_micros: int) -> DataFrame:
    """Select one load's lines and repartition for parsing, as they may span only a few splits."""
    load_lines = lines.filter(col("load_ts") == timestamp_from_micros(load_micros))
    return load_lines.repartition("file_name", expr(f"line_no DIV {RUN_LINES}"))


def load_delivery(
    warehouse: Warehouse, lines: DataFrame, batch: int, keep_replaced: bool = False
) -> None:
    """Overwrite the source tables with one load's lines, or roll back and raise `LoadAborted`.

    Unless `keep_replaced` is set, replaced files written by this run are deleted. Files from
    earlier runs are left to `Warehouse.obsolete_folders`.
    """
    replaced_paths = [
        part.path for table in SOURCE_TABLES for part in warehouse.parts(table)
    ]
    with warehouse.transaction(LOAD, batch) as tx:
        tx.truncate(*SOURCE_TABLES)
        append_lines(tx, validate_landed_lines(lines), strict=True)
    for path in [] if keep_replaced else replaced_paths:
        warehouse.folder.discard(path)


def count_stored_source_rows(warehouse: Warehouse) -> dict[Source, int]:
    """Count the rows in all stored files of each source table, including unpublished files."""

    def count_rows(source: Source) -> int:
        folders = warehouse.folder.glob(f"data/*/*/target={source.loaded.name}")
        reader = warehouse.spark.read.schema(source.loaded.ddl)
        return reader.parquet(*folders).count() if folders else 0

    return dict(
        zip(
            SOURCES,
            concurrently(warehouse.spark, [partial(count_rows, s) for s in SOURCES]),
        )
    )


def _read_loaded_rows(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(source.loaded).select(
            "file_name",
            "line_no",
            "load_ts",
            lit(source.name).alias("source_name"),
            *to_positional_fields(source.columns),
        )
        for source in SOURCES
    )


def load_source_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run every load, even if already processed, and return the table contents after each one.

    An aborted load is logged and contributes no rows; later loads are still processed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.bind_input("landed lines without history")
    lines = read_table(spark, data_dir, LANDED_LINES)
    snapshots = []
    for load_micros in collect_load_timestamps(lines):
        with suppress(LoadAborted):
            load_delivery(
                warehouse,
                select_delivery_lines(lines, load_micros),
                load_micros,
                keep_replaced=True,
            )
            snapshots.append(_read_loaded_rows(warehouse))
    return union_all(snapshots) if snapshots else _read_loaded_rows(warehouse).limit(0)


def load_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines from all loads, aborted or not, with their location and reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated_lines = validate_landed_lines(read_table(spark, data_dir, LANDED_LINES))
    with warehouse.transaction(QUARANTINE) as tx:
        tx.replace(QUARANTINED_LINES, validated_lines.filter("reason IS NOT NULL"))
    return warehouse.read(QUARANTINED_LINES)


def validate_landed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loader: count invalid lines per load and source, and flag loads that abort."""
    lines = read_table(spark, data_dir, LANDED_LINES)
    file_counts = (
        validate_landed_lines(lines)
        .groupBy("load_ts", "source_name", "file_name")
        .agg(
            expr("count_if(NOT is_header) AS data_lines"),
            expr("count(reason) AS bad_lines"),
            expr(f"bool_or({_ABORTS_LOAD}) AS fatal"),
        )
    )
    zero_counts = (
        lines.select("load_ts")
        .distinct()
        .selectExpr("load_ts", "0L AS data_lines", "0L AS bad_lines", "false AS fatal")
        .withColumn("source_name", explode(lit([source.name for source in SOURCES])))
    )
    return (
        union_all([file_counts, zero_counts])
        .groupBy("load_ts", "source_name")
        .agg(
            count("file_name").alias("files"),
            F.sum("data_lines").alias("data_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            bool_or(bool_or("fatal"))
            .over(Window.partitionBy("load_ts"))
            .alias("load_aborts"),
        )
    )
