"""Parse downloaded delimited text files using the settings in the source catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from cdcmart.operators.joins import lookup_join
from cdcmart.sources.archives import CHUNK_BYTES, unpack


def validate_catalog(catalog_df: DataFrame) -> DataFrame:
    """Add each entry's `entry_status`: `usable`, `repeated_name` or `unsupported_format`."""
    first_entry_no = F.min("entry_no").over(Window.partitionBy("source_name"))
    return catalog_df.withColumn(
        "entry_status",
        when(col("entry_no") > first_entry_no, "repeated_name")
        .when(col("file_format") != "csv", "unsupported_format")
        .otherwise("usable"),
    )


def _text_chunks(
    files_df: DataFrame, catalog_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return each chunk with its catalog entry, file `status` and, for landed files, its `text`.

    Chunks are repartitioned so that only a file's decompression runs in a single task.
    """
    entries_df = validate_catalog(catalog_df).filter("entry_status != 'repeated_name'")
    status_sql = """CASE WHEN entry_status IS NULL THEN 'unknown_source'
                     WHEN entry_status != 'usable' THEN entry_status
                     WHEN content_bytes IS NULL THEN 'bad_archive'
                     WHEN NOT is_utf8 THEN 'bad_encoding'
                     ELSE 'landed' END"""
    return (
        lookup_join(
            unpack(files_df, chunk_bytes, as_text=True),
            entries_df,
            "source_name",
            "left",
        )
        .withColumn("status", expr(status_sql))
        .filter("status = 'landed' OR chunk_no = 0")
        .withColumn("text", expr("IF(status = 'landed', string(chunk), NULL)"))
        .repartition("file_id", "chunk_no")
    )


def read_delimited(
    files_df: DataFrame, catalog_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split the data lines of all downloads into `fields`, converting empty strings to null.

    The preamble, empty lines and header are dropped but still count toward `line_no`. The
    separator is matched literally, with no quote handling, trimming or casting. A line with more
    fields than its catalog entry has columns is flagged as `rejected`. A failed file, or a chunk
    without data lines, yields one row with a null `line_no` so every file's `status` is reported.
    """
    numbered = (
        "transform(lines, (text, i) -> struct(lines_before + i + 1 AS number, text))"
    )
    non_empty = (
        f"filter({numbered}, line -> line.number > skiprows AND line.text != '')"
    )
    has_header = "header_row <=> '0' AND last_filled_line <= greatest(skiprows, 0)"
    data_lines = f"slice(lines, IF({has_header}, 2, 1), size(lines))"
    separator = regexp_replace("sep", r"([\\^$.|?*+()\[\]{}])", r"\\$1")
    return (
        _text_chunks(files_df, catalog_df, chunk_bytes)
        .withColumn("lines", split(replace("text", lit("\r\n"), lit("\n")), "\n"))
        .withColumns(
            {
                "lines": expr(non_empty),
                "separator": separator,
                "width": size("column_names"),
            }
        )
        .selectExpr("*", f"inline_outer({data_lines}) AS (line_no, line_text)")
        .withColumn("fields", split("line_text", col("separator")))
        .selectExpr(
            "file_id",
            "source_name",
            "status",
            "line_no",
            "line_text",
            "transform(fields, field -> IF(field = '', NULL, field)) AS fields",
            "line_no IS NOT NULL AND size(fields) > width AS rejected",
        )
    )
