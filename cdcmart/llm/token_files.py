"""Write flat token files, and count tokens per document by scanning for separators.

A token file contains only little-endian ids, with an end-of-document id after each document. It has
no index and may be of any size. The scan splits the files into blocks, searches each block for the
separator independently, and resolves documents that span blocks with a prefix scan over one summary
row per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    least,
    make_valid_utf8,
    size,
)

from cdcmart.llm.text import release_memory, iter_slices
from cdcmart.llm.tokenizing import ENCODE_BYTES, ENCODE_ROWS, broadcast_encoder
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.sparse import task_count
from cdcmart.schema import Table
from cdcmart.scratch import materialize, materialize_counted

# The id of <|endoftext|> in the default vocabulary.
END_OF_TEXT = 50256

_BLOCKS = Table("blocks", "file string, tokens bigint, first bigint, beyond bigint")


def write_token_files(
    docs: DataFrame,
    path: str,
    separator: int = END_OF_TEXT,
    id_bytes: int = 2,
    vocabulary: str | None = None,
    partition_columns: Sequence[str] = (),
    order_by: Sequence[str | Column] = ("doc_id",),
    text_column: str = "text",
) -> None:
    """Tokenise the texts and write them to a new directory, without a shuffle.

    Each task writes one file per value of `partition_columns`, sorted by `order_by`. Every row is a
    document, and a null or empty text produces only the separator. Special token strings in a text
    are encoded as plain text, so they cannot be mistaken for a separator.
    """
    get_encoder = broadcast_encoder(
        docs.sparkSession, vocabulary, id_bytes, special_as_text=True
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(texts, ENCODE_BYTES, ENCODE_ROWS):
                yield get_encoder().encode(texts[rows]).cast(pa.binary())
            release_memory()

    # The text writer copies bytes unchanged, and Latin-1 can represent any separator as `lineSep`.
    ids = arrow_udf(encode, "binary")(make_valid_utf8(text_column)).cast("string")
    (
        docs.sortWithinPartitions(*partition_columns, *order_by)
        .select(*partition_columns, ids)
        .write.partitionBy(*partition_columns)
        .options(encoding="ISO-8859-1", compression="none", maxRecordsPerFile=0)
        .text(path, lineSep=separator.to_bytes(id_bytes, "little").decode("latin-1"))
    )


def _list_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """List each file's blocks with their token range [`first`, `beyond`) and lazily read `data`."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    error_expr = "raise_error(path || ' ends in the middle of an id')"
    data_expr = f"substring(content, int(first * {id_bytes} + 1), {block_tokens * id_bytes}) AS data"
    return (
        files.selectExpr(
            "*",
            f"IF(length % {id_bytes} = 0, length DIV {id_bytes}, {error_expr}) tokens",
        )
        .filter("tokens > 0")
        .selectExpr("*", f"explode(sequence(0L, tokens - 1, {block_tokens}L)) AS first")
        .withColumn("beyond", least(col("first") + block_tokens, "tokens"))
        .selectExpr("path AS file", "tokens", "first", "beyond", data_expr)
    )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return filesystem.open_input_file(path)


def _distribute_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks without `data`, or return them unchanged if Arrow cannot open the files."""
    block_ranges, n_blocks = materialize_counted(blocks.drop("data"))
    try:
        for block in block_ranges.head(1):
            _open(block.file).close()
    except (OSError, pa.ArrowException):
        return blocks
    return block_ranges.repartition(
        task_count(blocks.sparkSession, n_blocks + 1), "file", "first"
    )


def _read_block_ids(block: dict, id_bytes: int) -> np.ndarray:
    n_tokens = block["beyond"] - block["first"]
    data = block.get("data")
    if data is None:
        with _open(block["file"]) as source:
            data = source.read_at(n_tokens * id_bytes, block["first"] * id_bytes)
    return np.frombuffer(data, f"<u{id_bytes}", n_tokens)


def scan_token_counts(
    spark: SparkSession,
    path: str,
    separator: int = END_OF_TEXT,
    id_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Index the token files under `path`, returning one row per document.

    The columns are `file`, `doc_no` (zero-based within the file), `start` (token offset in the file),
    `n_tokens` (excluding the separator) and `terminated`. Consecutive separators delimit an empty
    document. Ids after a file's last separator form a document that is not `terminated`. Empty
    files produce no rows, and a file truncated in the middle of an id raises an error.

    A task reads only a block's byte range, regardless of file or document size. If Arrow cannot open
    the filesystem, Spark reads each file in full instead and rejects files over 2 GB.
    """

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                ids = _read_block_ids(block, id_bytes)
                ends = np.flatnonzero(ids == separator) + block["first"]
                if block["beyond"] == block["tokens"] and ids[-1] != separator:
                    ends = np.append(ends, block["tokens"])
                yield batch.select(_BLOCKS.columns)[i : i + 1].append_column(
                    "ends", [ends]
                )

    blocks = _distribute_blocks(_list_blocks(spark, path, id_bytes, block_tokens))
    scanned = materialize(
        blocks.mapInArrow(find_document_ends, f"{_BLOCKS.ddl}, ends array<bigint>")
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        "file",
        "first",
        F.sum(size("ends")).over(preceding_blocks).alias("docs_before"),
        F.max(array_max("ends")).over(preceding_blocks).alias("last_end"),
    )
    return (
        lookup_join(scanned, prefix_stats, ["file", "first"])
        .selectExpr(
            "file",
            "tokens",
            "docs_before",
            "posexplode(transform(ends, (stop, i) -> "
            "struct(coalesce(get(ends, i - 1), last_end, -1) + 1 AS start, stop))) AS (i, span)",
        )
        .selectExpr(
            "file",
            "nvl(docs_before, 0) + i AS doc_no",
            "span.start",
            "span.stop - span.start AS n_tokens",
            "span.stop < tokens AS terminated",
        )
    )
