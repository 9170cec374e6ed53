"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or language, ordered by descending frequency
and then by code point. N-grams of one to three characters are extracted from lowercased runs of
letters, each padded with a space on both sides. A text is assigned the language whose profile has
the smallest out-of-place distance from its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cdcmart.llm.columns import collect_at_most, with_struct_fields
from cdcmart.llm.text import Characters, count_items, lengths_to_offsets, text_udf
from cdcmart.operators.ranking import top_per_group
from cdcmart.operators.sparse import concat_ranges

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Maps each language to its n-grams in rank order.
Profiles = Mapping[str, Sequence[str]]

# N-grams are encoded as three-digit integers in this base: code points, right-padded with zeros.
_BASE = 0x110000


def _unpack_ngrams(ngrams: np.ndarray, base: int) -> np.ndarray:
    return np.stack([ngrams // base**2, ngrams // base % base, ngrams % base])


def _decode_ngrams(ngrams: np.ndarray) -> list[str]:
    return (
        np.ascontiguousarray(_unpack_ngrams(ngrams, _BASE).T, np.uint32)
        .view("U3")
        .ravel()
        .tolist()
    )


def _encode_ngrams(ngrams: Sequence[str]) -> np.ndarray:
    return np.array(ngrams, "U3").view(np.uint32).reshape(-1, 3) @ np.array(
        [_BASE**2, _BASE, 1]
    )


def _merge_counts(
    partials: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (keys, counts) arrays into sorted distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


class _NgramCounts:
    """Per-text n-gram `counts`, with `keys` sorted by text index and then by n-gram.

    Keys encode characters by their rank in the batch's alphabet, leaving room for the text index.
    """

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        alphabet = characters.alphabet
        normalized = [
            c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
            for c in alphabet
        ]
        self._points, char_ids = np.unique(
            [0, ord(" "), *map(ord, normalized)], return_inverse=True
        )
        self.span = len(self._points) ** 3
        self.keys, self.counts = _merge_counts(
            np.unique(self._keys(*chunk), return_counts=True)
            for chunk in characters.translated(char_ids[2:])
        )
        is_letter = np.array([chr(code_point).isalpha() for code_point in self._points])
        text_idx, first_char = np.divmod(
            self.keys // len(self._points) ** 2, len(self._points)
        )
        self.has_letter = (
            np.bincount(text_idx[is_letter[first_char]], minlength=len(texts)) > 0
        )

    def _keys(self, text_idx: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        base = len(self._points)
        space_id = 1
        lengths = np.bincount(text_idx) + 1
        padded = np.full(lengths.sum() + 2, space_id)
        padded[np.arange(len(char_ids)) + text_idx + 1] = char_ids
        first = padded[:-2]
        second = padded[1:-1]
        third = padded[2:]
        unigrams = (
            np.repeat(np.arange(len(lengths)) * self.span, lengths) + first * base**2
        )
        bigrams = unigrams + second * base
        in_word = first > space_id
        next_in_word = second > space_id
        return np.concatenate(
            [
                unigrams[in_word],
                bigrams[in_word | next_in_word],
                (bigrams + third)[next_in_word],
            ]
        )

    def grams(self, keys: np.ndarray) -> np.ndarray:
        first, second, third = self._points[
            _unpack_ngrams(keys % self.span, len(self._points))
        ]
        return (first * _BASE + second) * _BASE + third

    def profiles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, rank, n-gram) arrays for each text's `size` most frequent n-grams."""
        keys, counts = self.keys, self.counts
        text_idx = keys // self.span
        rank_order = np.argsort((text_idx << 32) - counts, kind="stable")
        rank = (
            np.arange(len(keys)) - lengths_to_offsets(np.bincount(text_idx))[text_idx]
        )
        in_profile = rank < size
        return (
            text_idx[in_profile],
            rank[in_profile],
            self.grams(keys[rank_order[in_profile]]),
        )


def _count_ngrams(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    ngram_counts = _NgramCounts(texts)
    keys, counts = _merge_counts(
        [(ngram_counts.keys % ngram_counts.span, ngram_counts.counts)]
    )
    return _decode_ngrams(ngram_counts.grams(keys)), counts


def learn_profiles(
    docs: DataFrame,
    size: int = 1000,
    language_column: str = "lang",
    text_column: str = "text",
) -> Profiles:
    """Return the `size` most frequent n-grams per language, counted across all of its texts.

    Rows with a null text or language are ignored. Raises an error if the result exceeds the size
    of `MAX_LANGUAGES` full profiles.
    """
    counts = count_items(docs, col(text_column), col(language_column), _count_ngrams)
    ranked = top_per_group(counts, "group", [desc("n"), "item"], size, "rank")
    profiles: dict[str, list[str]] = {}
    profile_rows = collect_at_most(
        ranked.select("group", "rank", "item"), MAX_LANGUAGES * size
    )
    for language, _, ngram in sorted(profile_rows):
        profiles.setdefault(language, []).append(ngram)
    return profiles


class _LanguageIdentifier:
    """Scores texts against an inverted index of (language, rank) entries sorted by n-gram."""

    def __init__(self, profiles: Profiles, text_size: int, min_score: float):
        languages = sorted(profiles)
        sizes = [len(profiles[language]) for language in languages]
        ngrams = _encode_ngrams(
            [ngram for language in languages for ngram in profiles[language]]
        )
        order = np.argsort(ngrams)
        language_idx = np.repeat(np.arange(len(languages)), sizes)
        self._language = language_idx[order]
        self._rank = (np.arange(len(ngrams)) - lengths_to_offsets(sizes)[language_idx])[
            order
        ]
        self._grams = ngrams[order]
        self._names = np.array([*languages, UNDETERMINED], object)
        self._text_size = text_size
        self._farthest = max([text_size, *sizes])
        self._min_score = min_score if languages else 0.0

    def __call__(self, texts: pa.Array) -> dict:
        ngram_counts = _NgramCounts(texts)
        text_idx, rank, ngrams = ngram_counts.profiles(self._text_size)
        starts, stops = (
            np.searchsorted(self._grams, ngrams, side) for side in ("left", "right")
        )
        ngram_idx = np.repeat(np.arange(len(ngrams)), stops - starts)
        entry_idx = concat_ranges(starts, stops - starts)
        # N-grams missing from a profile get the maximum penalty, so they don't reduce the distance.
        distance_reduction = np.bincount(
            text_idx[ngram_idx] * len(self._names) + self._language[entry_idx],
            self._farthest - np.abs(rank[ngram_idx] - self._rank[entry_idx]),
            len(texts) * len(self._names),
        ).reshape(len(texts), len(self._names))
        max_distance = (
            np.bincount(text_idx, minlength=len(texts)).clip(1) * self._farthest
        )
        score = np.where(
            ngram_counts.has_letter, distance_reduction.max(axis=1) / max_distance, 0.0
        )
        best_idx = np.where(
            ngram_counts.has_letter, distance_reduction.argmax(axis=1), -1
        )
        return {
            "lang_pred": pa.array(self._names[best_idx], pa.string()),
            "score": score,
            "accepted": ngram_counts.has_letter & (score >= self._min_score),
        }


def identify_languages(
    docs: DataFrame,
    profiles: Profiles,
    text_size: int = 300,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` and an `accepted` flag.

    Compares the `text_size` most frequent n-grams of the full text with each profile. The score is
    1 minus the ratio of the out-of-place distance to its maximum. Texts scoring below `min_score`,
    such as those in an unknown script, are not accepted. Ties are broken by language name in code
    point order. Null texts and texts without letters get `und` with score 0 and are not accepted.
    If `profiles` is empty, all texts get `und` and any text containing a letter is accepted. Rows
    are scored independently, so duplicate rows get the same result.
    """
    identifier = _LanguageIdentifier(profiles, text_size, min_score)
    identify_udf = text_udf(
        identifier, "lang_pred string, score double, accepted boolean"
    )
    return with_struct_fields(docs, identify_udf(text_column))
