"""Vectorised word and character operations on batches of text, using Arrow and NumPy arrays."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from cdcmart.operators.sparse import rehash

# Amount of text a task processes at a time. A single longer text is not split across slices.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

# A task aggregates and flushes its counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1_000_000
_EDGE_PUNCTUATION = r"^[^\pL\pN\pM]+|[^\pL\pN\pM]+$"


def iter_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices that cover `texts`, each small enough to expand in memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (
        np.cumsum(np.maximum(lengths, slice_bytes // slice_rows), dtype=np.int64)
        // slice_bytes
    )
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release unused Arrow memory. A reused worker would otherwise stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(compute: Callable[..., dict], ddl: str) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column and any extra columns to a struct of schema `ddl`.

    `compute` receives slices of those columns, with null texts replaced by empty strings, and
    returns a dict of arrays keyed by field name.
    """

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = (
            compute(texts[rows].fill_null(""), *[array[rows] for array in extra_arrays])
            for rows in iter_slices(texts)
        )
        struct_arrays = [
            pa.record_batch(fields).to_struct_array() for fields in results
        ]
        release_memory()
        return pa.concat_arrays(struct_arrays)

    udf = arrow_udf(process_batch, f"struct<{ddl}>")
    return lambda text, *extra_columns: udf(make_valid_utf8(text), *extra_columns)


def count_items(
    docs: DataFrame, text: Column, group: Column, count_fn: Callable[[pa.Array], tuple]
) -> DataFrame:
    """Return the total count `n` for each `group` (cast to string) and `item`.

    `count_fn` receives a batch of texts from one group and returns items and their counts. Tasks
    pre-aggregate before the shuffle. Rows with a null text or group are dropped.
    """

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(
            ["group", "item"], use_threads=False
        )
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for key in batch["group"].unique():
                texts = batch["text"].filter(pc.equal(batch["group"], key))
                for rows in iter_slices(texts):
                    items, counts = count_fn(texts[rows])
                    columns = {
                        "item": pa.array(items, key.type),
                        "n": pa.array(counts, pa.int64()),
                    }
                    buffer.append(
                        pa.table({"group": pa.repeat(key, len(items))} | columns)
                    )
                    n_buffered += len(items)
                    if n_buffered >= _MAX_BUFFERED_COUNTS:
                        yield from sum_counts(buffer)
                        buffer, n_buffered = [], 0
        if buffer:
            yield from sum_counts(buffer)

    return (
        docs.select(
            make_valid_utf8(text).alias("text"), group.cast("string").alias("group")
        )
        .dropna()
        .mapInArrow(count_partition, "group string, item string, n bigint")
        .groupBy("group", "item")
        .agg(F.sum("n").alias("n"))
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(strings))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`; the inverse of `byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _code_points(texts: pa.Array) -> np.ndarray:
    data, _ = byte_buffer(texts)
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32).astype(
        np.intp
    )


class Characters:
    """The characters in a batch of texts. Very long texts are split into chunks at whitespace."""

    def __init__(self, texts: pa.Array):
        data, offsets = byte_buffer(texts)
        boundaries = offsets
        if len(data) > 2 * SLICE_BYTES:
            space_offsets = np.flatnonzero(data <= 0x20)
            chunk_starts = space_offsets[
                np.diff(space_offsets // SLICE_BYTES, prepend=0) > 0
            ]
            boundaries = np.sort(np.concatenate([offsets, chunk_starts]))
        self._pieces = to_binary_array(data, boundaries).cast(pa.large_string())
        self._text_no = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        self._parts = list(iter_slices(self._pieces, 3 * SLICE_BYTES, 4 * SLICE_ROWS))
        is_used = np.zeros(sys.maxunicode + 1, bool)
        for rows in self._parts:
            is_used[_code_points(self._pieces[rows])] = True
        self._points = np.flatnonzero(is_used)
        self.alphabet = list(map(chr, self._points))

    def translated(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each character's text index and mapped value, in batches.

        `values` has one entry per character of `alphabet`.
        """
        lookup = np.zeros(self._points.max(initial=0) + 1, values.dtype)
        lookup[self._points] = values
        for rows in self._parts:
            lengths = pc.utf8_length(self._pieces[rows]).to_numpy()
            yield np.repeat(self._text_no[rows], lengths), lookup[
                _code_points(self._pieces[rows])
            ]


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words in a batch of texts, in order.

    For each word, `text_no` is the index of its text and `code` is its index in `vocabulary`.
    """

    text_count: int
    text_no: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        split = pc.ascii_split_whitespace(texts)
        text_idx = np.repeat(
            np.arange(len(texts)), pc.list_value_length(split).to_numpy()
        )
        encoded = split.flatten().dictionary_encode()
        return cls(
            len(texts), text_idx, encoded.indices.to_numpy(), encoded.dictionary
        )._filled()

    def _filled(self) -> Words:
        non_empty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.code]
        return Words(
            self.text_count,
            self.text_no[non_empty],
            self.code[non_empty],
            self.vocabulary,
        )

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace each vocabulary entry, dropping words whose replacement is empty."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.code]
        return Words(self.text_count, self.text_no, codes, encoded.dictionary)._filled()

    def terms(self) -> Words:
        """Normalise words by lowercasing them and stripping leading and trailing punctuation."""
        lowered = pc.utf8_lower(self.vocabulary)
        has_non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
        stripped = pc.replace_substring_regex(
            lowered.filter(has_non_alnum), _EDGE_PUNCTUATION, ""
        )
        return self.respelled(pc.replace_with_mask(lowered, has_non_alnum, stripped))

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to `selection`."""
        return np.bincount(self.text_no[selection], minlength=self.text_count)

    def bag(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag of words as (text index, code, count) arrays, sorted by text and code."""
        pairs, counts = np.unique(self.text_no << 32 | self.code, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        end_text_idx = self.text_no[width - 1 :]
        return np.flatnonzero(self.text_no[: len(end_text_idx)] == end_text_idx)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each `width`-word shingle's text index and hash. A shorter text is one shingle."""
        counts = self.count()
        # Zero-pad after each text so that shingles never cross text boundaries.
        positions = np.arange(len(self.code)) + self.text_no * width
        padded = np.zeros(len(self.code) + self.text_count * width, np.uint64)
        padded[positions] = string_hashes(self.vocabulary)[self.code]
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for step in range(width):
            hashes = rehash(hashes + padded[step : step + len(hashes)], step)
        is_start = np.zeros(len(self.code), bool)
        is_start[self.window_starts(width)] = True
        is_start[lengths_to_offsets(counts)[:-1][counts > 0]] = True
        return self.text_no[is_start], hashes[positions[is_start]]
