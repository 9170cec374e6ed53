"""Test winnowing-based line deduplication against a brute-force reference."""

import random

import pytest

from cdcmart.llm.line_dedup import remove_repeated_runs
from cdcmart.llm.queries import deduplicated_lines
from cdcmart.llm.statements import TEXTS_WITHOUT_REPEATED_RUNS
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    split_words,
)


def reference_deduplicate_lines(
    texts: list[str | None], min_lines: int, min_words: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[i].strip(" \t\r\x0b\x0c")
                    for i in nonblank_indices[start:stop]
                )
                meets_min_length = (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                )
                if meets_min_length and run in seen:
                    removed.update(
                        range(
                            nonblank_indices[start],
                            [*nonblank_indices, len(lines)][stop],
                        )
                    )
                seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, text and deduplicated_text, len(removed)))
    return results


@pytest.mark.parametrize("min_lines, min_words", [(1, 99), (3, 99), (5, 7)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", " a\r", "b", "c d", "e f g", "h i j k l m n", *"opq"]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    result_df = remove_repeated_runs(
        create_documents_df(spark, texts), min_lines, min_words
    )
    expected = reference_deduplicate_lines(texts, min_lines, min_words)
    assert_rows(result_df.select("doc_id", "text", "n_removed_lines"), expected)


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = deduplicated_lines(spark, medium_dir).drop("removed_runs")
    assert_matches_sql(result_df, medium_dir, TEXTS_WITHOUT_REPEATED_RUNS)


def test_merges_overlapping_matches_and_keeps_short_lines(spark):
    paragraph = generate_text(random.Random(1), 51)
    run = "\n".join("abcdefgh")
    rows = [
        (None, f"{run}\nlast"),
        (1, f"Home\n{run}\n{paragraph}"),
        (1, f"Home\n{run}\n{paragraph}"),
        (2, f"{paragraph}\nHome\nnew\n{run}\n\nend"),
    ]
    spans = [
        {"first_line": first, "last_line": last}
        for first, last in ((0, 7), (0, 0), (3, 11))
    ]
    assert_rows(
        remove_repeated_runs(table(spark, rows)).select(
            "doc_id", "text", "removed_runs"
        ),
        [
            (None, "last", spans[:1]),
            *[(*rows[1], [])] * 2,
            (2, "Home\nnew\nend", spans[1:]),
        ],
    )


def test_handles_long_text_with_many_duplicate_runs(spark):
    text = "\n".join(f"own {i}\nx\ny\nz" for i in range(100_000))
    (result,) = remove_repeated_runs(create_documents_df(spark, [text])).collect()
    assert result.text == "own 0\nx\ny\nz\n" + "\n".join(
        f"own {i}" for i in range(1, 100_000)
    )
