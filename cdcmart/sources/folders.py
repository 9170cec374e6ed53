"""Read raw folders and files into DataFrames that match the input table schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    lit,
    posexplode,
    regexp_extract,
    substring,
    substring_index,
    when,
    xxhash64,
)

from cdcmart.folder import Folder
from cdcmart.functions.times import DAY_MICROS
from cdcmart.operators.joins import broadcast_if_small, lookup_join
from cdcmart.scratch import materialize, materialize_counted
from cdcmart.sources.archives import ZIP_CONTENT_TYPE
from cdcmart.sources.tables import DAILY_DOWNLOADS, LANDED_LINES, SOURCE_CATALOG

# Schema of the source catalog JSON file.
CATALOG_JSON_DDL = (
    "sources array<struct<name: string, url: string, format: string, sep: string, "
    "skiprows: int, header: string, column_names: array<string>>>"
)
# Magic bytes of a non-empty and an empty zip archive, respectively.
ZIP_SIGNATURES = (b"PK\x03\x04", b"PK\x05\x06")


def folder_name(path_column: str) -> Column:
    """Extract the parent folder name. A regex would backtrack over the whole path for every row."""
    return substring_index(substring_index(path_column, "/", -2), "/", 1)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the `sources` list of a JSON file as `source_catalog` rows."""
    raw_df = spark.read.json(path, CATALOG_JSON_DDL, multiLine=True, mode="FAILFAST")
    entries_df = raw_df.select(posexplode("sources"))
    return entries_df.selectExpr("pos + 1L", "col.*").toDF(*SOURCE_CATALOG.columns)


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `<path>/<source name>/<any name>` as `daily_downloads` rows."""
    is_archive = substring("content", 1, 4).isin(*ZIP_SIGNATURES)
    files_df = spark.read.format("binaryFile").load(f"{path}/*")
    return files_df.select(
        xxhash64("path"),
        folder_name("path"),
        "modificationTime",
        when(is_archive, ZIP_CONTENT_TYPE),
        "content",
        "path",
    ).toDF(*DAILY_DOWNLOADS.columns)


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read LF- or CRLF-terminated lines with their `file_name` and 1-based `line_no`.

    A large file is read by many tasks. Each numbers its own split, and a per-split offset then
    makes the numbers consecutive. The offsets are broadcast when small enough, which avoids
    shuffling the lines.
    """
    df = materialize(
        spark.read.text(list(paths), lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    splits_df = df.groupBy("file_name", "split").agg(
        (running_count - F.max("place")).alias("shift")
    )
    offsets_df = broadcast_if_small(*materialize_counted(splits_df))
    return lookup_join(df, offsets_df, ["file_name", "split"]).selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )


def midnight_micros(day: str) -> int:
    """Return the load timestamp for the date folder `day`: midnight UTC in epoch microseconds."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_MICROS


def read_landing_folder(
    spark: SparkSession,
    path: str,
    load_filter: Callable[[int], bool] = lambda load_ts: True,
) -> DataFrame:
    """Read the files at `<path>/<yyyy-mm-dd>/<source name>[-<part>].csv` as `landed_lines` rows.

    Each date folder is one load, timestamped at midnight UTC. Only loads whose timestamp passes
    `load_filter` are read.
    """
    folder = Folder(spark, path)
    dir_names = [date_dir.name for date_dir in folder.files("????-??-??")]
    urls = [
        folder.url(name) for name in dir_names if load_filter(midnight_micros(name))
    ]
    load_date = folder_name("file_name")
    metadata = {
        "source_name": regexp_extract("file_name", "/([^/.-]+)[^/]*$", 1),
        "load_ts": concat(load_date, lit("T00:00:00Z")).cast("timestamp"),
    }
    return (
        read_numbered_lines(spark, urls)
        .withColumns(metadata)
        .select(*LANDED_LINES.columns)
    )
