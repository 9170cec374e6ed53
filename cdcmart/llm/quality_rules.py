"""Quality rules based on simple counts and on divergence from per-language reference distributions.

Each text is summarised by two histograms: characters by class, and words over a language's most
common words plus one bin for all others. Both are compared with the language's reference using the
Jensen-Shannon distance (base 2, from 0 to 1). The character histogram detects all-caps text,
symbol-heavy text and tables; the word histogram detects keyword lists and menus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, when

from cdcmart.llm.columns import WHITE_SPACE, collect_at_most, with_struct_fields
from cdcmart.llm.language_id import MAX_LANGUAGES
from cdcmart.llm.text import Characters, Words, byte_buffer, count_items, text_udf
from cdcmart.operators.ranking import top_per_group
from cdcmart.scratch import materialize

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "pause",
    "exclaim",
    "other",
)

# Base rules: minimum word count, and maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# Texts with more symbols per 100 words than this are excluded from the language references.
MAX_REFERENCE_SYMBOL_PERCENT = 10

_VERDICT_DDL = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, reference string, "
    "class_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word distributions. The last word bin is "other"."""

    language: str
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum allowed distance, and the minimum character or word count for it to apply."""

    max_distance: float
    min_length: int

    def strain(
        self, distance: np.ndarray, length: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return the ratio of `distance` to the allowed distance, or 0 for texts that are too short.

        A sample of size n from the reference itself diverges by about (n_bins - 1) / (8 n ln 2).
        Twice that is added as tolerance, so that short texts do not fail from sampling noise.
        """
        sampling_noise = (n_bins - 1) / (8 * np.log(2) * length.clip(1))
        allowed_distance = np.sqrt(self.max_distance**2 + 2 * sampling_noise)
        return np.where(length >= self.min_length, distance / allowed_distance, 0.0)


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if character in ".,;:'\"()-’“”«»、。，":
        return "pause"
    if character in "!?¡¿！？":
        return "exclaim"
    fallback_class = {"L": "caseless", "M": "caseless", "N": "digit"}.get(
        category[0], "other"
    )
    return {"Ll": "lower", "Lu": "upper"}.get(category, fallback_class)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of counts to the reference distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / counts.sum(axis=1, keepdims=True).clip(1)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _histograms(
    text_idx: np.ndarray, bin_idx: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(text_idx * n_bins + bin_idx, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )


def class_counts(texts: pa.Array) -> np.ndarray:
    """Count the characters in each of the `CHARACTER_CLASSES`, per text."""
    characters = Characters(texts)
    class_ids = [
        CHARACTER_CLASSES.index(character_class(c)) for c in characters.alphabet
    ]
    batches = characters.translated(np.array(class_ids, np.uint8))
    return sum(
        _histograms(*batch, len(texts), len(CHARACTER_CLASSES)) for batch in batches
    )


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines.dictionary, WHITE_SPACE)).to_numpy() > 0
    )
    codes = lines.indices.to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    non_blank = Words(
        len(texts), text_idx[has_word[codes]], codes[has_word[codes]], lines.dictionary
    )
    return non_blank.count(), non_blank.count() - np.bincount(
        non_blank.bag()[0], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words that are covered by an n-gram occurring more than once in that text.

    Candidates are extended one word at a time, up to `REPEAT_WINDOW`, and pruned as soon as they
    are unique. Matching is exact rather than based on n-gram hashes.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    prefix_ids = words.text_no[starts]
    for step in range(REPEAT_WINDOW):
        extended_keys = pa.array(
            prefix_ids.astype(np.int64) << 32 | words.code[starts + step]
        )
        prefix_ids = extended_keys.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(words.code), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.count(is_covered)


def _ascii_count(texts: pa.Array, chars: str) -> np.ndarray:
    data, offsets = byte_buffer(texts)
    is_target_byte = np.isin(np.arange(256), list(chars.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))


def _base_counts(texts: pa.Array, words: Words) -> dict:
    n_words = words.count()
    n_repeat_words = _count_repeated_words(words)
    exceeds_repeat_limit = 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    return {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy()
        - _ascii_count(texts, WHITE_SPACE),
        "n_symbols": _ascii_count(texts, SYMBOLS),
        "n_dup_lines": line_counts(texts)[1],
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS) | exceeds_repeat_limit,
    }


def _count_reference_items(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Count the terms and character classes in prose that passes the base rules.

    Class names are prefixed with a space to prevent collisions with terms.
    """
    words = Words.of(texts)
    metrics = _base_counts(texts, words)
    terms = words.terms()
    is_prose = (
        100 * metrics["n_symbols"] <= MAX_REFERENCE_SYMBOL_PERCENT * metrics["n_words"]
    )
    is_eligible = is_prose & ~metrics["base_failed"]
    term_counts = np.bincount(
        terms.code[is_eligible[terms.text_no]], minlength=len(terms.vocabulary)
    )
    class_names = pa.array(
        [f" {name}" for name in CHARACTER_CLASSES], terms.vocabulary.type
    )
    counts = np.concatenate([term_counts, class_counts(texts)[is_eligible].sum(axis=0)])
    return (
        pa.concat_arrays([terms.vocabulary, class_names]).filter(counts > 0),
        counts[counts > 0],
    )


def learn_references(
    docs: DataFrame,
    common_words: int = 20,
    language_column: str = "lang",
    text_column: str = "text",
) -> list[LanguageReference]:
    """Compute each language's reference distributions from all prose that passes the base rules.

    Rows with a null text or language are ignored. Raises if there are more than `MAX_LANGUAGES`
    languages.
    """
    text = col(text_column)
    language = col(language_column)
    counts = materialize(count_items(docs, text, language, _count_reference_items))
    is_term = ~col("item").startswith(" ")
    class_sums = [
        expr(f"sum(IF(item = ' {name}', n, 0))") for name in CHARACTER_CLASSES
    ]
    totals = counts.groupBy("group").agg(
        array(*class_sums).alias("classes"),
        F.sum(when(is_term, col("n"))).alias("terms"),
    )
    top_terms = (
        top_per_group(
            counts.where(is_term), "group", [desc("n"), "item"], common_words, "rank"
        )
        .groupBy("group")
        .agg(expr("sort_array(collect_list(struct(rank, item, n))) AS common"))
    )
    return [
        LanguageReference(
            language,
            np.divide(char_counts, sum(char_counts)),
            [word.item for word in words],
            np.divide(
                [*[word.n for word in words], n_terms - sum(word.n for word in words)],
                n_terms,
            ),
        )
        for language, char_counts, n_terms, words in sorted(
            collect_at_most(totals.join(top_terms, "group"), MAX_LANGUAGES)
        )
    ]


def _word_counts(terms: Words, top_terms: list[str]) -> np.ndarray:
    vocab_bins = pc.index_in(
        terms.vocabulary, pa.array(top_terms, terms.vocabulary.type)
    )
    bin_idx = vocab_bins.fill_null(len(top_terms)).to_numpy()[terms.code]
    return _histograms(terms.text_no, bin_idx, terms.text_count, len(top_terms) + 1)


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    class_threshold: DistanceThreshold = DistanceThreshold(
        max_distance=0.2, min_length=100
    ),
    word_threshold: DistanceThreshold = DistanceThreshold(
        max_distance=0.2, min_length=25
    ),
    text_column: str = "text",
) -> DataFrame:
    """Add the base counts and the `kept` flag, computed from each full text.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier one) and `n_repeat_words`. A text is kept if it is not
    `base_failed` and is within both thresholds of some reference, so no language label is needed.

    `reference` is the best match (the first on a tie), reported with its `class_distance` and
    `word_distance`. If the text is too short for a distance or there are no references, that
    distance is null and its check is skipped. Null text is treated as empty, so it fails the base
    rules. Rows are evaluated independently, so duplicate rows get the same result.
    """

    def evaluate_rules(texts: pa.Array) -> dict:
        words = Words.of(texts)
        char_counts = class_counts(texts)
        metrics = _base_counts(texts, words)
        terms = words.terms()
        n_chars = char_counts.sum(axis=1)
        n_terms = terms.count()
        best_ratio = np.full(len(texts), np.inf if references else 0.0)
        language = np.full(len(texts), None)
        distances = np.full((2, len(texts)), np.nan)
        for reference in references:
            class_dist = jensen_shannon(char_counts, reference.class_shares)
            word_dist = jensen_shannon(
                _word_counts(terms, reference.words), reference.word_shares
            )
            dist_ratio = np.maximum(
                class_threshold.strain(
                    class_dist, n_chars, len(reference.class_shares)
                ),
                word_threshold.strain(word_dist, n_terms, len(reference.word_shares)),
            )
            is_better = dist_ratio < best_ratio
            best_ratio[is_better], language[is_better] = (
                dist_ratio[is_better],
                reference.language,
            )
            distances[:, is_better] = class_dist[is_better], word_dist[is_better]
        distances[0, n_chars < class_threshold.min_length] = np.nan
        distances[1, n_terms < word_threshold.min_length] = np.nan
        return metrics | {
            "kept": ~metrics["base_failed"] & (best_ratio <= 1),
            "reference": pa.array(language, pa.string()),
            "class_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }

    return with_struct_fields(docs, text_udf(evaluate_rules, _VERDICT_DDL)(text_column))
