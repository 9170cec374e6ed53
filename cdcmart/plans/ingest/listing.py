"""List the files in the landing folder with their sizes and checksums."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cdcmart.sources.tables import LANDED_LINES, read_table

BLOCK_LINES = 1024

_FILE_KEY_COLUMNS = ("file_name", "source_name", "load_ts")
_LISTING_DDL = (
    "file_name string, source_name string, load_ts timestamp, line_count bigint, "
    "size_bytes bigint, md5 string"
)
_FILES_PER_BATCH = 1024


def _describe_file(file_key: tuple, blocks: Iterator[dict]) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    line_count = 0
    size_bytes = 0
    for block in blocks:
        digest.update(block["content"])
        line_count += block["line_count"]
        size_bytes += len(block["content"])
    return dict(
        zip(_FILE_KEY_COLUMNS, file_key),
        line_count=line_count,
        size_bytes=size_bytes,
        md5=digest.hexdigest(),
    )


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    file_stats = (
        _describe_file(key, group)
        for key, group in groupby(blocks, itemgetter(*_FILE_KEY_COLUMNS))
    )
    while rows := list(islice(file_stats, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def describe_files(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Compute each file's line count, size and MD5 from its ordered, LF-terminated lines.

    MD5 must process a file sequentially. Lines are sorted and concatenated into blocks in
    parallel, and the blocks are then streamed through the digest, so no task has to hold an
    entire file in memory.
    """
    text_expr = "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\\n')"
    return (
        lines.groupBy(
            *_FILE_KEY_COLUMNS, expr(f"line_no DIV {block_lines} AS block_no")
        )
        .agg(
            expr("count(*) AS line_count"),
            expr(f"binary({text_expr} || '\\n') AS content"),
        )
        .repartition(*_FILE_KEY_COLUMNS)
        .sortWithinPartitions(*_FILE_KEY_COLUMNS, "block_no")
        .mapInArrow(_digest_files, _LISTING_DDL)
    )


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its line count, size in bytes and MD5 checksum."""
    return describe_files(read_table(spark, data_dir, LANDED_LINES))
