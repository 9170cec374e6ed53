"""Test base quality counts against SQL and Jensen-Shannon distances against their definition."""

import math
import random
from collections import Counter

import pytest

from cdcmart.llm.quality_rules import (
    apply_quality_rules,
    character_class,
    learn_references,
)
from cdcmart.llm.queries import quality_verdicts
from cdcmart.llm.statements import BASE_QUALITY_COUNTS
from tests.compare import assert_matches_sql, assert_rows, select
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    write_corpus,
)

METHOD_COLUMNS = ("kept", "reference", "class_distance", "word_distance")


def reference_js_distance(left: Counter, right: Counter) -> float:
    distributions = [
        {key: n / counts.total() for key, n in counts.items()}
        for counts in (left, right)
    ]
    mixture = {
        key: sum(dist.get(key, 0) for dist in distributions) / 2 for key in left | right
    }
    kl_terms = [
        p * math.log2(p / mixture[key])
        for dist in distributions
        for key, p in dist.items()
    ]
    return math.sqrt(sum(kl_terms) / 2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (i, generate_text(rng, 150, lang), lang)
        for i, lang in enumerate(["aa", "cc"] * 20)
    ]


@pytest.fixture(scope="module")
def references(spark, rows):
    menu_text = generate_text(random.Random(2), 900).replace(" ", " | ")
    low_quality_rows = [(90, "spam " * 9000, "aa"), (91, menu_text, "aa")]
    return learn_references(table(spark, rows + low_quality_rows), common_words=5)


def test_base_counts_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a\n", "\n", "é\t", " <|> ", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    data_dir = write_corpus(
        tmp_path, create_documents_df(spark, EDGE_CASE_TEXTS + texts)
    )
    result_df = quality_verdicts(spark, data_dir)
    assert_matches_sql(result_df.drop(*METHOD_COLUMNS), data_dir, BASE_QUALITY_COUNTS)
    assert result_df.filter("kept = base_failed OR reference IS NOT NULL").count() == 0


def test_job_keeps_good_documents_and_drops_most_bad_ones(spark, medium_dir):
    result_df = quality_verdicts(spark, medium_dir)
    assert_matches_sql(result_df.drop(*METHOD_COLUMNS), medium_dir, BASE_QUALITY_COUNTS)
    labels = dict(select(medium_dir, "SELECT doc_id, quality FROM labels"))
    base_passed_rows = result_df.filter("NOT base_failed").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in base_passed_rows
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_distances_use_pooled_clean_texts_of_nearest_language(spark, rows, references):
    def build_word_histogram(text: str) -> Counter:
        terms = text.replace(".", "").split()
        return Counter(
            term if term in references[0].words else "other" for term in terms
        )

    clean_texts = [text for _, text, lang in rows if lang == "aa"]
    assert sorted(references[0].words) == ["and", "in", "of", "the", "to"]
    (result,) = apply_quality_rules(
        create_documents_df(spark, clean_texts[:1]), references
    ).collect()
    class_counts = [
        Counter(map(character_class, text))
        for text in (clean_texts[0], "".join(clean_texts))
    ]
    assert result.reference == "aa"
    assert result.class_distance == pytest.approx(reference_js_distance(*class_counts))
    word_counts = build_word_histogram(clean_texts[0]), build_word_histogram(
        " ".join(clean_texts)
    )
    assert result.word_distance == pytest.approx(reference_js_distance(*word_counts))


def test_rejects_divergent_texts_unless_too_short_to_evaluate(spark, references):
    rng = random.Random(4)
    keywords = [word for word in generate_text(rng, 400).split() if len(word) > 3]
    cases = {
        generate_text(rng, 300): True,
        generate_text(rng, 30, "cc"): True,
        generate_text(rng, 300).upper(): False,
        generate_text(rng, 300).replace(" ", "## "): False,
        " ".join(keywords): False,
        " ".join(keywords[:20]): True,
        "A B C D E F G H I J K": True,
        "too few words": False,
    }
    result_df = apply_quality_rules(create_documents_df(spark, list(cases)), references)
    assert_rows(result_df.select("doc_id", "kept"), enumerate(cases.values()))
