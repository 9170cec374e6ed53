"""Input tables of a data folder, each stored as a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cdcmart.schema import SOURCES, Source, Table

SOURCE_CATALOG = Table(
    "source_catalog",
    "entry_no bigint, source_name string, url string, file_format string, sep string, "
    "skiprows int, header_row string, column_names array<string>",
)
SOURCE_FILES = Table(
    "source_files",
    "file_id bigint, source_name string, fetched_ts timestamp, content_type string, payload binary",
)
DAILY_DOWNLOADS = Table("daily_downloads", f"{SOURCE_FILES.ddl}, file_name string")
LANDED_LINES = Table(
    "landed_lines",
    "file_name string, line_no bigint, line_text string, source_name string, load_ts timestamp",
)
LOG_EVENTS = Table(
    "log_events",
    "call_id bigint, event_ts timestamp, deployment string, procedure_name string, "
    "severity string, message string",
)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_sources(
    spark: SparkSession, data_dir: str, sources: Iterable[Source] = SOURCES
) -> dict[Source, DataFrame]:
    """Read all delivered loads of each source, with values as raw strings."""
    return {source: read_table(spark, data_dir, source.delivered) for source in sources}


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream that processes each file once."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source needs a glob pattern to accept a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def collect_load_timestamps(df: DataFrame) -> list[int]:
    """Return the distinct `load_ts` values (one per load) in epoch microseconds, ascending."""
    loads_df = df.select("load_ts").distinct().selectExpr("unix_micros(load_ts)")
    return sorted(load_ts for (load_ts,) in loads_df.collect())
