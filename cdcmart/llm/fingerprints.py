"""Document fingerprinting with closed syncmers (Edgar, 2021), using only DataFrame functions.

A text is a sequence of tokens. A k-mer is a closed syncmer if its smallest s-mer is its first or
last. Selection is therefore context-independent: a passage has the same anchors wherever it
occurs, and any passage of 2k - s - 1 tokens has at least one. About 2 in k - s + 1 positions are
anchors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    array_union,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cdcmart.llm.columns import WORD, bind, select_keyed_texts, with_struct_fields
from cdcmart.operators.joins import lookup_join
from cdcmart.scratch import materialize

# Character-level token pattern for scripts written without spaces.
CHARACTER = r"[^\x20\x09-\x0D]"


def _starts(items: Column, length: int) -> Column:
    return sequence(lit(0), size(items) - length)


def _slice_by_index(items: Column, start: Column, length: int) -> list[Column]:
    """Select elements by index. In a loop, Spark's `slice` would copy the whole array each time."""
    return [items[start + offset] for offset in range(length)]


@dataclass(frozen=True)
class Syncmers:
    """Selects closed syncmers as anchors. Tokens are the matches of the regex `symbol`."""

    k: int = 8
    s: int = 2
    symbol: str = WORD

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, text: Column) -> Column:
        """Return the fingerprint: each closed syncmer's zero-based token `position` and `hash`.

        A text too short to contain a syncmer gets a single anchor for the whole text. A null text,
        or one without tokens, has no anchors. Runs in time linear in the text length.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.symbol), 0)
        return bind(transform(tokens, lambda token: xxhash64(token)), self._anchors_of)

    def _closed(self, smer_hashes: Column) -> Column:
        """Return the start positions of k-mers whose smallest s-mer hash is first or last."""
        width = self.k - self.s + 1

        def is_closed(start: Column) -> Column:
            hashes = _slice_by_index(smer_hashes, start, width)
            return least(hashes[0], hashes[-1]) == least(*hashes)

        return F.filter(_starts(smer_hashes, width), is_closed)

    def _anchors_of(self, token_hashes: Column) -> Column:
        def make_anchor(position: Column, hash_value: Column) -> Column:
            return struct(position.alias("position"), hash_value.alias("hash"))

        def hash_ngram(start: Column, length: int) -> Column:
            return xxhash64(*_slice_by_index(token_hashes, start, length))

        smer_hashes = transform(
            _starts(token_hashes, self.s), lambda i: hash_ngram(i, self.s)
        )
        selected = transform(
            bind(smer_hashes, self._closed),
            lambda i: make_anchor(i, hash_ngram(i, self.k)),
        )
        full_text_anchor = make_anchor(lit(0), xxhash64(token_hashes))
        fallback = array_repeat(full_text_anchor, least(size(token_hashes), lit(1)))
        return bind(
            when(size(token_hashes) >= self.k, selected),
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )


def with_fingerprints(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), text_column: str = "text"
) -> DataFrame:
    """Add an `anchors` column. It is computed per row, so identical texts get identical anchors."""
    return with_struct_fields(
        docs, struct(syncmers.anchors(col(text_column)).alias("anchors"))
    )


def fingerprint_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(anchors["hash"], other_anchors["hash"]))
    union_size = size(array_union(anchors["hash"], other_anchors["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_duplicate_passages(
    docs: DataFrame,
    syncmers: Syncmers = Syncmers(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the passages in each document that duplicate an earlier document.

    Each anchor is matched to its first occurrence in the corpus. Overlapping or adjacent matches
    with the same offset are merged into a passage: `doc_id`, `start` and `length` in tokens,
    `origin_id` and `origin_start`. A text too short for a syncmer matches only its duplicates, and
    a null or empty text matches nothing. Rows with the same id and text count as one document, and
    null ids sort last.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    width = least(regexp_count("text", lit(syncmers.symbol)), lit(syncmers.k))
    with_width = texts.withColumn("width", width)
    anchors = materialize(
        with_width.select("key", "width", inline(syncmers.anchors(col("text"))))
    )
    origins = anchors.groupBy("hash").agg(expr("min(struct(key, position)) AS origin"))
    matches = lookup_join(
        anchors, origins, "hash", condition="key > origin.key"
    ).selectExpr("*", "origin.key AS origin_key", "origin.position - position AS shift")
    window = Window.partitionBy("key", "origin_key", "shift").orderBy("position")
    is_new_passage = col("position") - lag("position").over(window) > syncmers.k
    return (
        matches.withColumn("opens", is_new_passage)
        .withColumn("passage", count_if("opens").over(window))
        .groupBy("key", "origin_key", "shift", "passage", "width")
        .agg(F.min("position").alias("start"), F.max("position").alias("last"))
        .selectExpr(
            "key.id AS doc_id",
            "start",
            "last - start + width AS length",
            "origin_key.id AS origin_id",
            "start + shift AS origin_start",
        )
    )
