"""Lossless CSV reader and writer for the landing folder's dialect."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    get,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    size,
    when,
)

from cdcmart.folder import Folder
from cdcmart.functions.csv_dialect import decode_field, encode_field, split_line
from cdcmart.operators.keys import row_index_in_partition
from cdcmart.schema import FIELDS, MAX_TEXT_LENGTH, SOURCES

# Encoded values never contain this sequence, so files stay splittable even with multiline values.
RECORD_END = "\r\n"

_FILE_NAME = "part-{:05d}.csv"


def _format_header(names: Sequence[str]) -> str:
    def encode_name(name: str) -> str:
        escaped = name.replace("\\", "\\\\").replace('"', '""').replace("\n", "\\\n")
        return name if re.fullmatch(r"\w+", name) else f'"{escaped}"'

    return ",".join(encode_name(name or "") for name in names)


def write_csv(
    df: DataFrame, path: str, header_names: Sequence[str] | None = None
) -> int:
    """Write string columns to a new folder as `part-<number>.csv` and return the row count.

    Each task writes one file and prepends the header to its first row, which avoids a shuffle.
    An empty DataFrame produces a single header-only file.
    """
    record = concat_ws(",", *[encode_field(df[column]) for column in df.columns])
    header = _format_header(header_names or df.columns)
    observation = Observation()
    folder = Folder(df.sparkSession, path)
    staging_dir = folder.new_name("_draft-")
    (
        df.select(
            concat_ws(RECORD_END, when(row_index_in_partition() == 0, header), record)
        )
        .observe(observation, expr("count(*) AS rows"))
        .write.option("maxRecordsPerFile", 0)
        .text(folder.url(staging_dir), lineSep=RECORD_END)
    )
    non_empty_files = [
        file for file in folder.files(f"{staging_dir}/part-*") if file.size
    ]
    for index, file in enumerate(non_empty_files):
        folder.rename(f"{staging_dir}/{file.name}", _FILE_NAME.format(index))
    if not non_empty_files:
        folder.create(_FILE_NAME.format(0), header + RECORD_END)
    folder.discard(staging_dir)
    return observation.get["rows"]


def _with_raw_fields(lines_df: DataFrame, text_column: str) -> DataFrame:
    """Add `raw_fields`. Using `explode` stops Spark from inlining the split into later filters."""
    return lines_df.withColumn(
        "raw_fields", explode(array(split_line(col(text_column))))
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read folders written by `write_csv` into the given string `columns` plus `file_path`.

    A malformed record fails the read.
    """
    df = spark.read.text(list(paths), lineSep=RECORD_END).select(
        "*", "_metadata.file_path"
    )
    df = _with_raw_fields(df.filter(col("value") != _format_header(columns)), "value")
    fields = when(size("raw_fields") == len(columns), col("raw_fields")).otherwise(
        raise_error(concat(lit("malformed CSV record: "), "value"))
    )
    values = [decode_field(fields[i]).alias(column) for i, column in enumerate(columns)]
    return df.select(*values, "file_path")


def validate_landed_lines(lines_df: DataFrame) -> DataFrame:
    """Split and validate lines from the four known sources, dropping lines from any other source.

    `reason` is null for a valid line, otherwise `quoting`, `field_count` or `too_long`. Header
    lines are kept, flagged with `is_header` and always treated as valid.
    """
    width_cases = " ".join(
        f"WHEN '{source.name}' THEN {len(source.columns)}" for source in SOURCES
    )
    is_too_long = (octet_length("line_text") > MAX_TEXT_LENGTH) & exists(
        "raw_fields", lambda field: length(decode_field(field)) > MAX_TEXT_LENGTH
    )
    is_header = col("line_no") == 1
    reason = (
        when(is_header, None)
        .when(isnull("raw_fields"), "quoting")
        .when(
            expr(f"size(raw_fields) != CASE source_name {width_cases} END"),
            "field_count",
        )
        .when(is_too_long, "too_long")
    )
    filtered_df = lines_df.filter(
        col("source_name").isin([source.name for source in SOURCES])
    )
    validation_columns = {"is_header": is_header, "reason": reason}
    return _with_raw_fields(filtered_df, "line_text").withColumns(validation_columns)


def with_source_columns(validated_df: DataFrame) -> DataFrame:
    """Add every source's columns, decoding each valid line into the columns of its own source."""
    decoded_df = validated_df.withColumns(
        {field: decode_field(get("raw_fields", i)) for i, field in enumerate(FIELDS)}
    )
    cases_by_column: dict[str, list[Column]] = {}
    for source in SOURCES:
        is_valid_line = expr(f"source_name = '{source.name}' AND reason IS NULL")
        for column, field in zip(source.columns, FIELDS):
            cases_by_column.setdefault(column, []).append(
                when(is_valid_line, col(field))
            )
    columns = {column: coalesce(*cases) for column, cases in cases_by_column.items()}
    return decoded_df.withColumns(columns).drop(*FIELDS)
