"""Landing: convert downloaded files into one set of standardised CSV files per source."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from cdcmart.functions.times import timestamp_from_micros
from cdcmart.functions.values import to_positional_fields
from cdcmart.schema import FIELDS, SOURCES, Table
from cdcmart.sources.archives import CHUNK_BYTES, unpack
from cdcmart.sources.csv_files import write_csv
from cdcmart.sources.delimited import read_delimited, validate_catalog
from cdcmart.sources.folders import folder_name, read_numbered_lines
from cdcmart.sources.tables import SOURCE_CATALOG, SOURCE_FILES, read_table
from cdcmart.storage.exports import export_folder, replace_export
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Stage, Warehouse

FILE_CONTENTS = Table(
    "file_contents",
    "file_id bigint, source_name string, status string, member_name string, content_bytes bigint, "
    "content_sha256 string, chunk_no bigint, chunk binary",
)
REJECTED_ARCHIVES = Table(
    "rejected_archives", "file_id bigint, source_name string, status string"
)
UNPACK = Stage("unpack", (FILE_CONTENTS, REJECTED_ARCHIVES))

_LINE_LOCATION_DDL = "file_id bigint, line_no bigint, source_name string"
LANDED_RECORDS = Table("landed_records", f"{_LINE_LOCATION_DDL}, fields array<string>")
OVERFULL_LINES = Table("overfull_lines", f"{_LINE_LOCATION_DDL}, line_text string")
FAILED_FILES = Table(
    "failed_files", "file_id bigint, source_name string, status string"
)
LAND = Stage("land", (LANDED_RECORDS, OVERFULL_LINES, FAILED_FILES))
LANDING_EXPORT = "landing"


def land(warehouse: Warehouse, downloads: DataFrame, catalog: DataFrame) -> None:
    """Overwrite the landed records and the CSV files in `exports/landing/<source>`.

    Failed files and lines with too many fields are quarantined.
    Catalogue entries with a duplicate name or an unsupported format are logged as warnings.
    """
    entries = validate_catalog(catalog).collect()
    lines = read_delimited(downloads, catalog).filter(
        "line_no IS NOT NULL OR status != 'landed'"
    )
    routing_columns = {
        "target": when(col("status") != "landed", FAILED_FILES.name)
        .when(col("rejected"), OVERFULL_LINES.name)
        .otherwise(LANDED_RECORDS.name),
        "line_text": when(col("rejected"), col("line_text")),
    }
    with warehouse.transaction(LAND) as tx:
        tx.truncate(*LAND.tables)
        tx.route(lines.withColumns(routing_columns), LAND.tables)
        with replace_export(warehouse.folder, LANDING_EXPORT) as url:
            tx.concurrently(partial(_write_source, tx, url, entry) for entry in entries)


def _write_source(tx: Transaction, landing_url: str, entry: Row) -> None:
    if entry.entry_status != "usable":
        message = f"Entry {entry.entry_no} ({entry.source_name}) is ignored: {entry.entry_status}"
        tx.log.add(message, "WARN")
        return
    records = tx.read(LANDED_RECORDS).filter(col("source_name") == entry.source_name)
    field_exprs = [
        f"get(fields, {i}) AS value_{i}" for i in range(len(entry.column_names))
    ]
    is_safe_name = re.fullmatch(r"[a-z][a-z0-9_]{0,63}", entry.source_name)
    name = entry.source_name if is_safe_name else f"entry-{entry.entry_no}"
    rows_written = write_csv(
        records.selectExpr(*field_exprs), f"{landing_url}/{name}", entry.column_names
    )
    tx.log.count(name, "exported", rows_written)


def landed_csv_lines(warehouse: Warehouse, load_micros: int) -> DataFrame:
    """Read the CSV files that `land` exported for the four sources as a single load."""
    landing = export_folder(warehouse.folder, LANDING_EXPORT)
    folders = [
        landing.url(source.name) for source in SOURCES if landing.exists(source.name)
    ]
    lines = read_numbered_lines(warehouse.spark, folders)
    return lines.withColumns(
        {
            "source_name": folder_name("file_name"),
            "load_ts": timestamp_from_micros(load_micros),
        }
    )


def land_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land all downloads according to the source catalogue and return the landed records."""
    warehouse = Warehouse(spark, warehouse_dir)
    downloads = read_table(spark, data_dir, SOURCE_FILES)
    land(warehouse, downloads, read_table(spark, data_dir, SOURCE_CATALOG))
    field_columns = to_positional_fields(
        [f"get(fields, {i})" for i in range(len(FIELDS))]
    )
    return warehouse.read(LANDED_RECORDS).select(
        "file_id", "line_no", "source_name", *field_columns
    )


def landing_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the landing stage and return each file's status and landed/rejected line counts."""
    downloads = read_table(spark, data_dir, SOURCE_FILES)
    lines = read_delimited(downloads, read_table(spark, data_dir, SOURCE_CATALOG))
    return lines.groupBy("file_id", "source_name", "status").agg(
        expr("count(line_no) - count_if(rejected) AS lines_landed"),
        expr("count_if(rejected) AS lines_rejected"),
    )


def unpack_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Store file contents in chunks, quarantine invalid archives and return sizes and checksums."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = when(isnull("chunk"), REJECTED_ARCHIVES.name).otherwise(FILE_CONTENTS.name)
    files = unpack(read_table(spark, data_dir, SOURCE_FILES), chunk_bytes)
    with warehouse.transaction(UNPACK) as tx:
        tx.truncate(*UNPACK.tables)
        tx.route(files.withColumn("target", target), UNPACK.tables)
    return (
        warehouse.read(FILE_CONTENTS)
        .filter("chunk_no = 0")
        .unionByName(warehouse.read(REJECTED_ARCHIVES), allowMissingColumns=True)
        .select("file_id", "status", "member_name", "content_bytes", "content_sha256")
    )
