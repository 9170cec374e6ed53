"""Test closed syncmers against a reference implementation and verify their guarantees."""

import random
import struct
from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from cdcmart.llm.fingerprints import (
    CHARACTER,
    Syncmers,
    fingerprint_similarity,
    find_duplicate_passages,
    with_fingerprints,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    split_words,
)


def spark_hash(values: list[str] | list[int]) -> int:
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxh64_intdigest(data, seed)
    return seed - (seed >> 63 << 64)


def reference_anchors(symbols: list[str], k: int, s: int) -> list[tuple]:
    hashes = [spark_hash([symbol]) for symbol in symbols]
    anchors = []
    for start in range(len(hashes) - k + 1):
        kmer = hashes[start : start + k]
        smer_hashes = [spark_hash(kmer[i : i + s]) for i in range(k - s + 1)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, spark_hash(kmer)))
    return anchors or [(0, spark_hash(hashes))] * bool(symbols)


def collect_anchors(spark, texts, syncmers=Syncmers()) -> list[list[tuple]]:
    rows = (
        with_fingerprints(create_documents_df(spark, texts), syncmers)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.anchors)) for row in rows]


def test_anchors_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, n) for n in [*range(1, 20), 500]] + EDGE_CASE_TEXTS
    assert collect_anchors(spark, texts) == [
        reference_anchors(split_words(t), 8, 2) for t in texts
    ]
    assert collect_anchors(spark, texts[:-2], Syncmers(12, 4, CHARACTER)) == [
        reference_anchors(list("".join(split_words(text))), 12, 4)
        for text in texts[:-2]
    ]


def test_anchors_are_context_independent_with_bounded_gaps(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 300_000)
    standalone, embedded = collect_anchors(
        spark, [passage, f"{generate_text(rng, 37)} {passage} {generate_text(rng, 9)}"]
    )
    assert {(position + 37, value) for position, value in standalone} <= set(embedded)
    assert max(b[0] - a[0] for a, b in pairwise(standalone)) <= 8 - 2
    assert len(standalone) / 300_000 == pytest.approx(2 / 7, abs=0.02)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(3)
    a, b, c = (generate_text(rng, 1000) for _ in range(3))
    pairs = [(a, a), (f"{a} {b}", f"{a} {c}"), (a, b), (a, None), (None, "")]
    anchor_columns = (Syncmers().anchors(col(name)) for name in "ab")
    similarities = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint_similarity(*anchor_columns))
        .collect()
    )
    assert [value for (value,) in similarities] == pytest.approx(
        [1, 1 / 3, 0, 0, 1], abs=0.03
    )


def test_positional_matching_locates_a_moved_passage(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 200)
    origin_row = (1, f"{generate_text(rng, 30)} {passage}")
    rows = [
        origin_row,
        origin_row,
        (None, f"{generate_text(rng, 100)} {passage} {generate_text(rng, 50)}"),
        (2, None),
    ]
    passages_df = find_duplicate_passages(table(spark, rows))
    in_expected_range = (
        "start BETWEEN 100 AND 106 AND start + length BETWEEN 294 AND 300"
    )
    assert_rows(
        passages_df.selectExpr(
            "doc_id", "origin_id", "start - origin_start", in_expected_range
        ),
        [(None, 1, 70, True)],
    )
    assert find_duplicate_passages(table(spark, [])).collect() == []


def test_short_duplicate_passage_is_capped_at_text_length(spark):
    docs = create_documents_df(
        spark, ["one two three", None, "one  two three", "", "word", "word", ""]
    )
    passages = sorted(map(tuple, find_duplicate_passages(docs).collect()))
    assert passages == [(2, 0, 3, 0, 0), (5, 0, 1, 4, 0)]


def test_long_duplicate_text_yields_single_passage(spark):
    text = " ".join(f"w{i}" for i in range(100_000))
    (passage,) = find_duplicate_passages(
        create_documents_df(spark, [text, text])
    ).collect()
    assert (passage.doc_id, passage.origin_id, passage.origin_start) == (
        1,
        0,
        passage.start,
    )
    assert 99_980 < passage.length <= 100_000 - passage.start
