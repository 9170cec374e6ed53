"""Extract downloads on the executors, streaming the content in chunks to handle large files."""

from __future__ import annotations

import codecs
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

ZIP_CONTENT_TYPE = "application/zip"
CHUNK_BYTES = 1 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "source_name": pa.string(),
        "status": pa.string(),
        "member_name": pa.string(),
        "content_bytes": pa.int64(),
        "content_sha256": pa.string(),
        "is_utf8": pa.bool_(),
        "chunk_no": pa.int64(),
        "lines_before": pa.int64(),
        "last_filled_line": pa.int64(),
        "chunk": pa.binary(),
    }
)

# A task flushes its output batch once it has buffered this many uncompressed bytes or rows.
_BATCH_BYTES = 32 << 20
_BATCH_ROWS = 256

# Exceptions raised by the zip reader and its decompressors on corrupt or encrypted input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _compute_content_metadata(stream: IO[bytes], chunk_bytes: int) -> dict:
    digest = hashlib.sha256()
    size = 0
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_utf8, chunk = True, None
    while chunk != b"":
        chunk = stream.read(chunk_bytes)
        digest.update(chunk)
        size += len(chunk)
        try:
            decoder.decode(chunk, final=not chunk)
        except UnicodeDecodeError:
            is_utf8 = False
    return {
        "content_bytes": size,
        "content_sha256": digest.hexdigest(),
        "is_utf8": is_utf8,
    }


def _inspect_download(
    download: dict, chunk_bytes: int
) -> tuple[dict, Callable[[], IO[bytes]] | None]:
    """Read a file in full and return its metadata and, if valid, a callable to open its content."""
    payload = download["payload"]
    if download["content_type"] != ZIP_CONTENT_TYPE:
        opener = partial(io.BytesIO, payload)
        return {
            "status": "plain",
            **_compute_content_metadata(opener(), chunk_bytes),
        }, opener
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        if len(archive.infolist()) != 1:
            return {"status": "wrong_member_count"}, None
        (member,) = archive.infolist()
        opener = partial(archive.open, member)
        metadata = _compute_content_metadata(opener(), chunk_bytes)
    except _CORRUPT_ARCHIVE_ERRORS:
        return {"status": "unreadable"}, None
    return {"status": "unpacked", "member_name": member.filename, **metadata}, opener


def _iter_chunks(
    stream: IO[bytes], chunk_bytes: int, align_to_lines: bool
) -> Iterator[dict]:
    chunk_no = line_count = last_nonempty_line = 0
    while (chunk := stream.read(chunk_bytes)) or not chunk_no:
        if align_to_lines:
            chunk += stream.readline()
        yield dict(
            chunk_no=chunk_no,
            lines_before=line_count,
            last_filled_line=last_nonempty_line,
            chunk=chunk,
        )
        if trimmed := chunk.replace(b"\r\n", b"\n").rstrip(b"\n"):
            last_nonempty_line = line_count + trimmed.count(b"\n") + 1
        chunk_no = chunk_no + 1
        line_count = line_count + chunk.count(b"\n")


def _iter_file_rows(download: dict, chunk_bytes: int, as_text: bool) -> Iterator[dict]:
    metadata, opener = _inspect_download(download, chunk_bytes)
    metadata |= {"file_id": download["file_id"], "source_name": download["source_name"]}
    if opener and (metadata["is_utf8"] or not as_text):
        yield from (
            metadata | chunk for chunk in _iter_chunks(opener(), chunk_bytes, as_text)
        )
    else:
        yield metadata | {"chunk_no": 0}


def _unpack_batches(
    chunk_bytes: int, as_text: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches of chunks, copying only one download at a time from the input batch."""
    for batch in batches:
        rows, buffered_bytes = [], 0
        for row_index in range(len(batch)):
            (download,) = batch.slice(row_index, 1).to_pylist()
            for row in _iter_file_rows(download, chunk_bytes, as_text):
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
                rows.append(row)
                buffered_bytes += len(row.get("chunk", b""))
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def unpack(
    downloads: DataFrame, chunk_bytes: int = CHUNK_BYTES, as_text: bool = False
) -> DataFrame:
    """Extract each download into one row per `chunk`, numbered from 0, with file-level metadata.

    The `status` is `plain`, `unpacked`, `wrong_member_count` or `unreadable`. Each file is read in
    full before its first chunk is emitted, so corruption near the end never yields partial data. A
    file that cannot be extracted produces one row with a null chunk.

    With `as_text`, only valid UTF-8 is extracted and chunks end at line boundaries. `lines_before`
    counts the preceding lines, and `last_filled_line` is the last non-empty one, or 0 if none.
    """
    unpack_fn = partial(_unpack_batches, chunk_bytes, as_text)
    files = downloads.select("file_id", "source_name", "content_type", "payload")
    return files.mapInArrow(unpack_fn, from_arrow_schema(_CHUNK_SCHEMA))
