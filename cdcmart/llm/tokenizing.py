"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cdcmart.llm.text import to_binary_array, byte_buffer, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Encoding batch size. Larger batches benefit more from word deduplication.
ENCODE_BYTES = 8 << 20
ENCODE_ROWS = 1 << 16
_WORDS_PER_CALL = 128

# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def vocabulary_path(vocabulary: str | None = None) -> str:
    """Return the given path, defaulting to the byte-level vocabulary in `TOKENIZER_DIR`."""
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the number of text bytes per token id, or None if per-word encoding is unsafe.

    Per-word encoding requires that tokens cover the text exactly and never cross a word boundary.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    vocab = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex)
        or pre_tokenizer.add_prefix_space
        or getattr(tokenizer.model, "continuing_subword_prefix", None)
        or getattr(tokenizer.model, "end_of_word_suffix", None)
        or not vocab.keys() >= set(ByteLevel.alphabet())
        or any(
            not token.content.isascii() or token.lstrip or token.rstrip
            for token in added_tokens
        )
        or any(char in token.content for char in " .," for token in added_tokens)
    ):
        return None
    lengths = np.zeros(max(vocab.values()) + 1, np.int32)
    lengths[list(vocab.values())] = list(map(len, vocab))
    return lengths


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking the spaces that directly precede a word."""
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[spaces] = _IS_WORD_START_BYTE[data[spaces + 1]]
    return is_start


def _punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Find full stops and commas that follow a-z. Splitting there improves word deduplication."""
    prev_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return prev_idx[(data[prev_idx] >= ord("a")) & (data[prev_idx] <= ord("z"))] + 1


class Encoder:
    """Encodes texts as little-endian ids of `id_bytes` bytes each, without adding special tokens.

    If the tokenizer allows it, each distinct word in a batch is encoded only once. This produces
    the same ids as encoding the full text, at a fraction of the cost.
    """

    def __init__(self, definition: str, id_bytes: int, special_as_text: bool):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._token_lengths = _token_lengths(self._tokenizer)
        self._id_type = np.dtype(f"<u{id_bytes}")

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Encode each text as one binary value, appending `end_id` if given. Nulls count as empty."""
        texts = texts.fill_null("")
        by_word = self._token_lengths is not None
        encoded = (
            self._encode_by_word(texts)
            if by_word
            else self._binaries(*self._ids(texts))
        )
        if end_id is None:
            return encoded
        suffix, empty_sep = pa.array(
            [np.array(end_id, self._id_type).tobytes(), b""], encoded.type
        )
        return pc.binary_join_element_wise(encoded, suffix, empty_sep)

    def _binaries(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return to_binary_array(ids.view(np.uint8), offsets * ids.itemsize)

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        lengths = []

        def encode_text(text: str) -> list[int]:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            lengths.append(len(encoding))
            return encoding.ids

        ids = np.fromiter(
            chain.from_iterable(map(encode_text, texts.to_pylist())), self._id_type
        )
        return ids, lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per tokenizer call, then split the ids by word using token byte lengths."""
        data, offsets = byte_buffer(words)
        can_merge = _word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_merge[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(data, offsets[np.append(~can_merge, True)])
        ids, _ = self._ids(chunks.cast(pa.large_string()))
        return self._binaries(
            ids, np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_buffer(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = is_boundary[_punctuation_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = byte_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | None, id_bytes: int, special_as_text: bool
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return a function that tasks call to get the encoder.

    Executors do not need access to the file. The encoder is cached in the broadcast value, which a
    worker reuses for all tasks of a job, because each tokenizer a process loads leaks a few megabytes.
    """
    definition = Path(vocabulary_path(vocabulary)).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"], id_bytes, special_as_text)
        return cache["encoder"]

    return get_encoder
