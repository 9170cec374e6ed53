"""Test rank-order language profiles against a reference implementation and held-out documents."""

import random
import zlib
from collections import Counter

import pytest
import regex

from cdcmart.llm import language_id
from cdcmart.llm.language_id import identify_languages, learn_profiles
from cdcmart.llm.queries import document_languages
from tests.compare import assert_rows, select
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    write_corpus,
)


def reference_language_profile(texts: list[str | None], size: int) -> list[str]:
    ngram_counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(text or "" for text in texts)):
        padded = f" {''.join(letter.lower()[0] for letter in word)} "
        ngram_counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del ngram_counts[" "]
    return sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[:size]


def reference_identify_language(
    text: str | None, profiles: dict, size: int, max_penalty: int
) -> tuple:
    if not any(character.isalpha() for character in text or ""):
        return "und", 0.0, False
    doc_profile = reference_language_profile([text], size)
    distance, language = min(
        (
            sum(
                abs(i - profile.index(g)) if g in profile else max_penalty
                for i, g in enumerate(doc_profile)
            ),
            name,
        )
        for name, profile in profiles.items()
    )
    score = 1 - distance / (len(doc_profile) * max_penalty)
    return language, score, score >= 0.3


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (i, generate_text(rng, 80, lang).title(), lang)
        for i, lang in enumerate([*LANGUAGES] * 10)
    ]


def test_profiles_and_distances_match_reference(spark, rows):
    unusable_rows = [(90, None, "dd"), (91, "no language", None), (92, "123", "ee")]
    profiles = learn_profiles(table(spark, rows + unusable_rows), size=120)
    assert profiles == {
        name: reference_language_profile(
            [text for _, text, lang in rows if lang == name], 120
        )
        for name in LANGUAGES
    }
    texts = [text for _, text, _ in rows] + EDGE_CASE_TEXTS + ["ελληνικά γράμματα"]
    result_df = identify_languages(
        create_documents_df(spark, texts), profiles, text_size=40
    )
    assert_rows(
        result_df.select("doc_id", "lang_pred", "score", "accepted"),
        [
            (i, *reference_identify_language(text, profiles, 40, 120))
            for i, text in enumerate(texts)
        ],
    )


def test_uses_full_text_and_rejects_unknown_script(spark, rows):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 3000, "aa") + " " + generate_text(rng, 60_000, "bb"),
        "ελληνικά γράμματα",
    ]
    result_df = identify_languages(
        create_documents_df(spark, texts), learn_profiles(table(spark, rows))
    )
    assert_rows(
        result_df.select("lang_pred", "accepted"), [("bb", True), ("aa", False)]
    )


def test_ngram_counts_are_exact_when_long_text_is_chunked(spark, monkeypatch):
    monkeypatch.setattr("cdcmart.llm.text.SLICE_BYTES", 64)
    texts = ["", generate_text(random.Random(3), 2000, "cc"), "", "x" * 500 + " y", ""]
    profiles = learn_profiles(
        table(spark, [(i, text, "cc") for i, text in enumerate(texts)])
    )
    assert profiles == {"cc": reference_language_profile(texts, 1000)}


def test_accepts_any_text_with_letters_when_profiles_are_empty(spark):
    result_df = identify_languages(create_documents_df(spark, ["words", "123"]), {})
    assert_rows(
        result_df.select("lang_pred", "accepted"), [("und", True), ("und", False)]
    )


def test_raises_on_too_many_languages(spark, rows, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="at most"):
        learn_profiles(table(spark, rows), size=10)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(select(medium_dir, "SELECT doc_id, lang FROM documents"))
    held_out_rows = [
        row for row in document_languages(spark, medium_dir).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out_rows} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 3 == 1
    }
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in held_out_rows
    ) > 0.98 * len(held_out_rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, rows):
    relabeled_rows = [
        (i, t, "secret" if zlib.crc32(b"%d" % i) % 3 == 1 else lang)
        for i, t, lang in rows
    ]
    result_df = document_languages(
        spark, write_corpus(tmp_path, table(spark, relabeled_rows))
    )
    assert_rows(
        result_df.select("doc_id", "lang_pred"), [(i, lang) for i, _, lang in rows]
    )
