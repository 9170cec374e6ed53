"""Test source mixing targets against exact arithmetic, and the guarantees of pivotal rounding."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from cdcmart.llm.mixing import cyclic_weights, mix_sources, repeat_rows
from cdcmart.llm.queries import source_mix
from tests.compare import assert_rows, to_sorted_rows, select
from tests.llm.corpus import split_words

DOC_SIZE_DDL = "doc_id bigint, source string, words bigint"


def reference_target_sizes(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_mix(rows: list[tuple]) -> None:
    """Assert the mixing invariants on (source, size, source size, target, sampled words) rows."""
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, _, _, sampled_words in rows:
        sizes[source] += size
        sampled_sizes[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_target_sizes(sizes)
    for source, size, source_size, target, sampled_words in rows:
        assert source_size == sizes[source] and target == pytest.approx(
            float(targets[source])
        )
        assert sampled_words in (0, size, 2 * size)
        assert not size or abs(sampled_words / size - target / source_size) < 1
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_job_meets_every_target_within_one_document(spark, medium_dir):
    result_df = source_mix(spark, medium_dir)
    texts = select(medium_dir, "SELECT doc_id, text FROM documents")
    assert_rows(
        result_df.select("doc_id", "size"),
        [(i, len(split_words(text))) for i, text in texts],
    )
    assert_mix(
        to_sorted_rows(
            result_df.select("source", "size", "source_size", "target", "taken")
        )
    )


def test_deep_tree_on_skewed_source_is_exact_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 9 + [None, "", "Z", "a", "￮", "\U0001f3b5"]
    rows = [(i, rng.choice(sources), rng.randrange(50)) for i in range(3000)] + [
        (-1, "void", 0)
    ]
    docs = spark.createDataFrame(rows, DOC_SIZE_DDL)
    baseline_df, repartitioned_df = (
        mix_sources(
            input_df, cyclic_weights(docs, [5, 2, 1]), col("words"), 1.5, fan_in=6
        )
        for input_df in (docs, docs.repartition(7))
    )
    result_df = baseline_df.selectExpr(
        "source", "words", "source_size", "target", "words * copies"
    )
    assert_mix(to_sorted_rows(result_df))
    assert_rows(repartitioned_df, to_sorted_rows(baseline_df))


def test_sampling_probability_is_independent_of_document_size(spark):
    docs = spark.range(24_000).selectExpr(
        "id doc_id", "id DIV 4 source", "pow(3, id % 4) words"
    )
    mixed_df = mix_sources(docs, cyclic_weights(docs, [1]), col("words"), 0.3, fan_in=2)
    sampling_rates = [
        rate for _, rate in mixed_df.groupBy("words").avg("copies").collect()
    ]
    assert sampling_rates == pytest.approx([0.3] * 4, abs=0.025)


def test_excludes_unweighted_sources_and_null_or_negative_sizes(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 15),
    ]
    weights_df = spark.createDataFrame(
        [("a", 1), ("unused", 9)], "source string, weight int"
    )
    mixed_df = mix_sources(
        spark.createDataFrame(rows, DOC_SIZE_DDL),
        weights_df,
        col("words"),
        total_share=5,
    )
    assert_rows(repeat_rows(mixed_df).select("doc_id"), [(1,)] * 4 + [(None,)] * 2)
