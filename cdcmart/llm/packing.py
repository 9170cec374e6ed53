"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each document fills as many complete sequences as possible. The remainder is placed, unsplit, at the
fill level that minimizes the sum of squared counts of partially filled sequences per level. This
keeps a wide range of gap sizes available, so most sequences end up exactly full.

The algorithm is online, so placements are final. Each task therefore tokenizes and packs its own
partition as a stream, without shuffling any tokens.

Gaps left at the end of a stream become padding. To limit this, each task uses a bounded lookahead
and opens no new sequence while the existing gaps could hold all tokens in the lookahead. It then
chooses among the open sequences, and splits a piece that fits none of them to fill the largest gap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cdcmart.llm.text import (
    to_binary_array,
    byte_buffer,
    lengths_to_offsets,
    release_memory,
    iter_slices,
)
from cdcmart.llm.tokenizing import ENCODE_BYTES, ENCODE_ROWS, broadcast_encoder

ID_BYTES = 4
# Gaps smaller than this fraction of a sequence are not worth splitting a document for.
_MIN_GAP_SHARE = 0.01
_PIECE_DDL = (
    "row_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


class SumOfSquaresPacker:
    """Online bin packer that tracks open sequences by fill level. Ids start at `first_id`."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[int]] = {}
        self._next_id = first_id
        self._room = 0

    def _best_level(self, length: int, allow_new: bool) -> int:
        """Return the best fill level, or 0 for a new sequence. Ties go to the highest level."""
        levels = np.flatnonzero(self.counts[: self.capacity - length + 1])[::-1]
        new_levels = levels + length
        cost_delta = np.where(
            new_levels < self.capacity, 2 * self.counts[new_levels] + 1, 0
        )
        cost_delta -= 2 * self.counts[levels] - 1
        if len(levels) and not (
            allow_new and cost_delta.min() > 2 * self.counts[length] + 1
        ):
            return int(levels[cost_delta.argmin()])
        return 0

    def place(self, length: int, allow_new: bool = True) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset.

        If `allow_new` is false, a new sequence is opened only when the piece fits no existing one.
        """
        if level := self._best_level(length, allow_new):
            sequence_id = self._at_level[level].pop()
            self.counts[level] -= 1
        else:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
            self._room += self.capacity
        self._room -= length
        if level + length < self.capacity:
            self._at_level.setdefault(level + length, []).append(sequence_id)
            self.counts[level + length] += 1
        return sequence_id, level

    def place_document(
        self, num_tokens: int, tokens_ahead: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, length, sequence id, offset) per piece, given `tokens_ahead` of lookahead."""
        start = 0
        while start < num_tokens:
            length = min(num_tokens - start, self.capacity)
            allow_new = self._room < num_tokens - start + tokens_ahead
            if not allow_new:
                max_gap = self.capacity - int(np.flatnonzero(self.counts)[0])
                if max_gap >= _MIN_GAP_SHARE * self.capacity:
                    length = min(length, max_gap)
            yield start, length, *self.place(length, allow_new)
            start += length


def _with_lookahead(
    batches: Iterable[pa.RecordBatch], max_lookahead: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with the number of tokens following each row, capped at `max_lookahead`."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        offsets = lengths_to_offsets(
            pc.binary_length(rows["ids"]).to_numpy() // ID_BYTES
        )
        tokens_ahead = np.minimum(offsets[-1] - offsets[1:], max_lookahead)
        num_ready = np.count_nonzero(tokens_ahead == max_lookahead)
        if num_ready:
            yield rows[:num_ready], tokens_ahead[:num_ready]
        buffered = [rows[num_ready:]] if num_ready < len(rows) else []
    if buffered:
        yield buffered[0], tokens_ahead[num_ready:]


def _pack_batch(
    batch: pa.RecordBatch, tokens_ahead: np.ndarray, packer: SumOfSquaresPacker
) -> pa.RecordBatch:
    data, byte_offsets = byte_buffer(batch["ids"])
    doc_tokens = np.diff(byte_offsets) // ID_BYTES
    placements = map(packer.place_document, doc_tokens.tolist(), tokens_ahead.tolist())
    pieces = [
        (row_idx, *piece)
        for row_idx, doc_pieces in enumerate(placements)
        for piece in doc_pieces
    ]
    row_idx, start, length, sequence_id, offset = map(np.array, zip(*pieces))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "row_id": batch["row_id"].take(row_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": to_binary_array(data, lengths_to_offsets(length) * ID_BYTES).cast(
                pa.binary()
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    vocabulary: str | None = None,
    special_as_text: bool = False,
    lookahead: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenized and terminated with `end_id`, for a total of `doc_tokens` tokens. A
    piece holds `length` tokens beginning at `start`, stored as little-endian 32-bit `ids`, and is
    placed at `offset` in sequence `sequence_id`. Pieces within a sequence are contiguous. If
    `special_as_text` is true, special token strings in a text are encoded as ordinary text.

    Each task looks ahead by `lookahead * capacity` tokens, which also roughly bounds the free space
    in its open sequences. A larger lookahead splits fewer documents. Padding is at most 1% of the
    sequences plus one sequence per partition, regardless of document lengths.

    A null or empty text yields only `end_id`. Every row is a separate document, even if its
    `doc_id` is null or duplicated; `row_id` distinguishes such rows. Other columns are dropped.
    Rows are packed in a pseudorandom order that depends only on the partition's contents, which
    interleaves sources, spreads out duplicates and keeps task retries deterministic.
    """
    encoder = broadcast_encoder(
        docs.sparkSession, vocabulary, ID_BYTES, special_as_text
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODE_BYTES, ENCODE_ROWS):
                ids = encoder().encode(batch["text"][row_slice], end_id)
                yield batch[row_slice].drop_columns("text").append_column("ids", ids)
            release_memory()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(
            capacity, first_id=TaskContext.get().partitionId() << 33
        )
        for batch, tokens_ahead in _with_lookahead(
            encode_batches(batches), lookahead * capacity
        ):
            yield _pack_batch(batch, tokens_ahead, packer)

    texts = docs.select(id_column, make_valid_utf8(text_column)).toDF("doc_id", "text")
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .withColumn("row_id", monotonically_increasing_id())
        .sortWithinPartitions(xxhash64("row_id"))
        .mapInArrow(
            pack_partition,
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE_DDL}",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its `length`, `doc_ids`, document `offsets` and token `ids`.

    Token ids are padded to `capacity` unless the length is already a power of two.
    """
    length, parts = col("length"), col("parts")
    pad_length = when(bit_count(length) == 1, 0).otherwise(capacity - length)
    ids = aggregate(parts["ids"], lit(b""), lambda acc, piece: concat(acc, piece))
    padded_bytes = ((length + pad_length) * ID_BYTES).cast("int")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            "length",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            rpad(ids, padded_bytes, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias(
                "ids"
            ),
        )
    )
