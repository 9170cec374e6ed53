"""Test HyperMinHash against its definition and duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cdcmart.llm import hyperminhash, near_duplicates
from cdcmart.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from cdcmart.llm.queries import near_duplicate_groups
from cdcmart.llm.statements import NEAR_DUPLICATE_GROUPS
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    group_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and group_ids[i] != group_ids[j] and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [low if g == high else g for g in group_ids]
    return [
        (i, len(shingle_sets[i]), group_ids[i], i == group_ids[i])
        for i in range(len(texts))
    ]


def assert_duplicate_groups(spark, texts: list[str | None], shingle_size: int) -> None:
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), Similarity(shingle_words=shingle_size)
    )
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"),
        reference_duplicate_groups(texts, shingle_size),
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"{rng.getrandbits(40):x}" for _ in range(count)]


def build_sketches(hashes: np.ndarray) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(hashes)), hashes.shape[1])
    return hyperminhash.sketch(set_indices, hashes.ravel(), len(hashes))


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.random.default_rng(1).integers(2**64, size=(1, 600), dtype=np.uint64)
    expected = [0] * 256
    for bits in sorted((f"{value:064b}" for value in hashes[0].tolist()), reverse=True):
        leading_zeros = bits[8:].index("1")
        expected[int(bits[:8], 2)] = (leading_zeros + 1) << 10 | int(
            bits[9 + leading_zeros :][:10], 2
        )
    assert build_sketches(hashes)[0].tolist() == expected


@pytest.mark.parametrize("size, shared", [(9, 8), (90, 80), (3000, 1500), (3000, 0)])
def test_corrected_estimate_is_unbiased(size, shared):
    hashes = np.random.default_rng(2).integers(
        0, 2**64, (2000, 2 * size - shared), np.uint64
    )
    left = build_sketches(hashes[:, :size])
    right = build_sketches(hashes[:, -size:])
    sizes = np.full(2000, size)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(shared / (2 * size - shared), abs=0.005)
    if not shared:
        expected = hyperminhash.expected_collisions(sizes, sizes).sum()
        assert (left == right).sum() == pytest.approx(expected, rel=0.3)
    elif shared > 0.85 * size:
        width = hyperminhash.band_width(0.8, 1e-5)
        band_matches = hyperminhash.band_keys(left, width) == hyperminhash.band_keys(
            right, width
        )
        assert band_matches.any(axis=1).all()


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_dir), medium_dir, NEAR_DUPLICATE_GROUPS
    )


def test_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    rng = random.Random(3)
    chain_words = random_words(rng, 400)
    threshold_words = random_words(rng, 14)
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    threshold_texts = [" ".join(threshold_words[:n]) for n in (13, 11, 9)]
    edge_cases = [
        "Two Words",
        "two\twords ",
        "É a",
        "é a",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = chain_texts + threshold_texts + edge_cases
    assert_duplicate_groups(spark, rng.sample(texts, len(texts)), 4)


@pytest.mark.parametrize("seed", [4, 5])
def test_no_false_negatives_with_many_pairs_near_threshold(spark, seed):
    rng = random.Random(seed)
    shared_words = random_words(rng, 40)
    word_pool = random_words(rng, 40)
    texts = [
        " ".join(shared_words + rng.sample(word_pool, rng.randint(13, 19)))
        for _ in range(150)
    ]
    assert_duplicate_groups(spark, texts, 1)


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(6), []
    original = random_words(rng, 150)
    passage = random_words(rng, 70)
    edited_copies = [
        [*original[: n % 150], f"edit{n}", *original[n % 150 :]] for n in range(900)
    ]
    partial_overlaps = [passage + random_words(rng, 20) for _ in range(900)]
    texts = [
        " ".join(words) for words in edited_copies + partial_overlaps + [original] * 900
    ]
    original_links = near_duplicates._PairVerifier.links

    def links_spy(verifier, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(verifier, pairs)

    monkeypatch.setattr(near_duplicates._PairVerifier, "links", links_spy)
    result_df = group_near_duplicates(create_documents_df(spark, texts))
    assert_rows(
        result_df.filter("kept").select("doc_id"),
        [(0,), *[(i,) for i in range(900, 1800)]],
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (7, "A b c", "x"),
        (7, "A b c", "x"),
        (7, "a B c", "x"),
        (9, "a b c"),
    ]
    rows += [
        (None, "alone"),
        (None, "alone"),
        (7, "other"),
        (1, None),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.selectExpr("doc_id", "lower(text)"),
        [(7, "a b c"), (None, "alone"), (7, "other"), (1, None), (2, None), (3, "")],
    )
