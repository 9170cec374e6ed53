"""Deduplicate runs of lines by winnowing, using only built-in DataFrame functions.

A *window* is the shortest sequence starting at a given line that qualifies as a run. Winnowing
(Schleimer et al., 2003) selects the minimum line hash of each window as a fingerprint, so identical
runs are guaranteed to share one. Occurrences are joined on fingerprint and each match is extended
in both directions. Extension can stop at the maximum window length because the next fingerprint
covers what follows; overlapping matches are then merged into complete runs.

Each occurrence is compared only with the earliest one that has the same extension. Even a line
found in a third of all documents therefore costs one row per occurrence, and no run is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cdcmart.llm.columns import (
    WHITE_SPACE,
    with_lookup_fields,
    bind,
    document_key,
    select_keyed_texts,
    word_count,
)
from cdcmart.operators.joins import lookup_join
from cdcmart.scratch import materialize

_NO_SPANS = "CAST(array() AS array<struct<first_line: int, last_line: int>>)"


def _slice_or_null(items: Column, start: Column, stop: Column) -> Column:
    """Return `items[start:stop]`, or null if empty. In a loop, `slice` would copy the full array."""
    return when(start < stop, transform(sequence(start, stop - 1), lambda i: items[i]))


@dataclass(frozen=True)
class _Windows:
    min_lines: int
    min_words: int

    def is_run(self, lines: Column) -> Column:
        num_words = aggregate(
            lines, lit(0).cast("bigint"), lambda acc, line: acc + line["words"]
        )
        return (size(lines) >= self.min_lines) | (num_words >= self.min_words)

    def _at(self, lines: Column, start: Column) -> Column:
        """Return the window beginning at `start`, or null if too few lines remain."""
        lengths, num_words = [], lit(0)
        for length in range(1, self.min_lines):
            num_words = num_words + get(lines, start + (length - 1))["words"]
            lengths.append(when(num_words >= self.min_words, length))
        lengths.append(when(start + self.min_lines <= size(lines), self.min_lines))
        return _slice_or_null(lines, start, start + coalesce(*lengths))

    def minima(self, lines: Column) -> Column:
        """Return the distinct positions of the windows' minimum hashes, using the first on ties."""
        positions = transform(
            lines, lambda _, i: array_min(self._at(lines, i))["position"]
        )
        return array_distinct(array_compact(positions))


def _hash_lines(text: Column) -> Column:
    """Hash the non-blank lines. Each entry's `last_line` includes any trailing blank lines."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(btrim(line, lit(WHITE_SPACE)))
        num_words = word_count(line)
        return struct(
            line_hash.alias("hash"),
            line_number.alias("first_line"),
            num_words.alias("words"),
        )

    def add_positions(lines: Column, line_count: Column) -> Column:
        def with_position(line: Column, position: Column) -> Column:
            next_start = coalesce(get(lines, position + 1)["first_line"], line_count)
            return line.withField("last_line", next_start - 1).withField(
                "position", position
            )

        return transform(lines, with_position)

    def drop_blank_lines(lines: Column) -> Column:
        non_blank = F.filter(lines, lambda line: line["words"] > 0)
        return bind(non_blank, lambda filtered: add_positions(filtered, size(lines)))

    return bind(transform(split(text, "\n"), to_line_struct), drop_blank_lines)


def _fingerprints(lines: Column, windows: _Windows) -> Column:
    """Return each window minimum with its context lines (`around`) and its `offset` in them."""

    def build_fingerprint(position: Column) -> Column:
        offset = least(position, lit(windows.min_lines - 1))
        stop = least(position + windows.min_lines, size(lines))
        context = _slice_or_null(lines, position - offset, stop)
        line_hash = lines[position]["hash"]
        return struct(
            line_hash.alias("hash"), offset.alias("offset"), context.alias("around")
        )

    return transform(windows.minima(lines), build_fingerprint)


def _find_duplicate_spans(occurrences: DataFrame, windows: _Windows) -> DataFrame:
    """Return the sorted `spans` that duplicate an earlier occurrence, per document `key`."""
    duplicate_hashes = (
        occurrences.groupBy("hash").count().filter("count > 1").select("hash")
    )
    max_length_sql = f"least({windows.min_lines}, size(around) - offset + back)"
    extended = materialize(
        lookup_join(occurrences, duplicate_hashes, "hash", "left_semi")
        .withColumn("back", explode(sequence(lit(0), "offset")))
        .withColumn("length", expr(f"explode(sequence(back + 1, {max_length_sql}))"))
        .withColumn("lines", expr("slice(around, offset - back + 1, length)"))
        .filter(windows.is_run(col("lines")))
        .selectExpr(
            "hash",
            "xxhash64(back, lines.hash) AS extension",
            "struct(key, lines[0].first_line, element_at(lines, -1).last_line) AS place",
        )
    )
    earliest = extended.groupBy("hash", "extension").agg(
        F.min("place").alias("earliest")
    )
    span = struct("place.first_line", "place.last_line")
    return (
        lookup_join(
            extended, earliest, ["hash", "extension"], "left_semi", "place > earliest"
        )
        .groupBy("place.key")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_before(i: Column) -> Column:
        has_gap = get(spans, i)["first_line"] > get(spans, i - 1)["last_line"] + 1
        return coalesce(has_gap, lit(True))

    return zip_with(
        F.filter(spans, lambda _, i: has_gap_before(i)),
        F.filter(spans, lambda _, i: has_gap_before(i + 1)),
        lambda first_span, last_span: first_span.withField(
            "last_line", last_span["last_line"]
        ),
    )


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    def slice_before_run(i: Column) -> Column:
        start = coalesce(get(runs, i - 1)["last_line"] + 1, lit(0))
        stop = coalesce(get(runs, i)["first_line"], size(lines))
        return _slice_or_null(lines, start, stop)

    return flatten(
        array_compact(transform(sequence(lit(0), size(runs)), slice_before_run))
    )


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate runs of lines from the texts, keeping the first occurrence.

    A run needs at least `min_lines` lines or `min_words` words, so a single long paragraph
    qualifies but a short line repeated by chance does not. Occurrences are ordered by id and then
    by line number, so the first copy of each line is always kept. Adds `removed_runs` (zero-based
    `first_line` and `last_line`) and `n_removed_lines`.

    Lines are trimmed and compared by 64-bit hash. Blank lines are ignored for matching and are kept
    or removed with the preceding line. Null and empty texts are unchanged; a text with all lines
    removed becomes empty. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result; other ties on id are broken by a hash of the text. Runtime is
    linear in the text length.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    windows = _Windows(min_lines, min_words)
    key = document_key(id_column, text_column)
    text = col(text_column)
    fingerprints = bind(
        _hash_lines(col("text")), lambda lines: _fingerprints(lines, windows)
    )
    texts = select_keyed_texts(docs, id_column, text_column)
    occurrences = materialize(texts.select("key", inline(fingerprints)))

    def remove_runs(runs: Column) -> Column:
        deduped_text = array_join(
            bind(split(text, "\n"), lambda lines: _lines_outside_runs(lines, runs)),
            "\n",
        )
        num_removed = aggregate(
            runs, lit(0), lambda acc, r: acc + r["last_line"] - r["first_line"] + 1
        )
        return struct(
            when(size(runs) > 0, deduped_text).otherwise(text).alias(text_column),
            runs.alias("removed_runs"),
            num_removed.cast("bigint").alias("n_removed_lines"),
        )

    def build_result(row: Column) -> Column:
        return bind(_merge_spans(coalesce(row["spans"], expr(_NO_SPANS))), remove_runs)

    return with_lookup_fields(
        docs, key, _find_duplicate_spans(occurrences, windows), build_result
    )
