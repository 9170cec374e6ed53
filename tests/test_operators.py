"""Test operators against brute-force results, using low limits to exercise every split and pass."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list

from cdcmart.operators import graph
from cdcmart.operators.cooccurrence import basket_tiles, frequent_itemsets, pair_counts
from cdcmart.operators.embedding import column_vectors
from cdcmart.operators.graph import connected_components, nearest_seeds
from cdcmart.operators.heavy_hitters import heavy_hitters
from cdcmart.operators.joins import BROADCAST_ROWS, filter_by_keys
from cdcmart.operators.keys import assign_row_numbers, with_surrogate_ids
from cdcmart.operators.neighbours import all_cosines, approximate_neighbours
from cdcmart.operators.set_similarity import similar_sets
from tests.compare import assert_rows, to_sorted_rows

VECTOR_DDL = "id string, features array<int>, weights array<double>"


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def create_vectors_df(spark, matrix: np.ndarray):
    rows = [
        (f"{i:04d}", np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for i, row in enumerate(matrix)
    ]
    return spark.createDataFrame(rows, VECTOR_DDL)


def cosine_similarity_matrix(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ normalized.T


def test_row_numbers_are_contiguous_across_range_partitions(
    spark, rng, many_partitions
):
    codes = [f"{value:x}" for value in rng.sample(range(10**9), 3000)]
    df, count = assign_row_numbers(
        spark.createDataFrame(codes, "string"), ["value"], "no", start=5
    )
    assert count == len(codes)
    assert_rows(
        df, [(code, row_number) for row_number, code in enumerate(sorted(codes), 5)]
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(20_000).selectExpr(
        "string(id) AS code", "IF(id < 100, id, NULL) AS known"
    )
    baseline, repartitioned = (
        to_sorted_rows(
            with_surrogate_ids(df, "new", ["code"], col("known"), last_id=99)
        )
        for df in (keys_df, keys_df.repartition(7))
    )
    assert (
        baseline == repartitioned
        and len({new_id for _, _, new_id in baseline}) == 20_000
    )
    assert all(
        new_id > 99 if old_id is None else new_id == old_id
        for _, old_id, new_id in baseline
    )


@pytest.mark.parametrize("at_most", [3, BROADCAST_ROWS + 1])
def test_key_filter_is_the_same_with_and_without_broadcast(spark, at_most):
    keys_df = spark.createDataFrame([(2,), (2,), (11,)], "id bigint")
    assert_rows(
        filter_by_keys(spark.range(10).union(spark.range(3)), keys_df, at_most),
        [(2,), (2,)],
    )


def test_heavy_hitters_are_within_error_bounds(spark, rng):
    rows = [(rng.randrange(2), str(int(rng.paretovariate(0.3)))) for _ in range(20_000)]
    rows += [(2, str(i)) for i in range(500)] + [(3, "")]
    exact_counts = Counter(rows)
    group_sizes = Counter(group for group, _ in rows)
    actual = heavy_hitters(
        spark.createDataFrame(rows, "grp bigint, item string"), 0.04
    ).collect()
    for group, item, frequency, size in actual:
        assert size == group_sizes[group] and 0.04 * size <= exact_counts[group, item]
        assert abs(exact_counts[group, item] - frequency) <= 0.01 * size
    required = {
        key
        for key, count in exact_counts.items()
        if count >= 0.06 * group_sizes[key[0]]
    }
    assert required <= {(row.grp, row.item) for row in actual}


@pytest.fixture
def baskets(spark, rng):
    basket_items = [
        [i for i in range(12) if rng.random() < 0.9 - i / 15] for _ in range(200)
    ]
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    support = Counter(
        s for items in basket_items for n in (2, 3, 4) for s in combinations(items, n)
    )
    return spark.createDataFrame(rows, "basket string, item int"), support


@pytest.mark.parametrize("tile_items", [2, 12])
def test_pair_counts_aggregate_across_shards_and_tiles(baskets, tile_items):
    df, support = baskets
    expected = [
        (*items, n) for items, n in support.items() if len(items) == 2 and n >= 20
    ]
    assert_rows(
        pair_counts(df, 12, shards=5, min_baskets=20, tile_items=tile_items), expected
    )


def test_basket_with_all_items_is_distributed_across_shards(spark):
    df = spark.range(1000).selectExpr("'all' AS basket", "id AS item")
    shard_sizes = [
        n for _, n in basket_tiles(df, 1, 100).groupBy("shard").count().collect()
    ]
    assert len(shard_sizes) == 55 and max(shard_sizes) < 260


def test_frequent_itemsets_aggregate_across_shards_and_pages(baskets):
    df, support = baskets
    result_df = frequent_itemsets(
        df, 12, shards=3, min_baskets=20, max_size=4, page_sets=5
    )
    assert_rows(
        result_df, [(list(items), n) for items, n in support.items() if n >= 20]
    )


@pytest.fixture
def matrix():
    generator = np.random.default_rng(4)
    values = generator.random((60, 40)) * (generator.random((60, 40)) < 0.1)
    values[np.arange(60), np.arange(60) % 40] += 1
    return values


def test_tiles_cover_every_pair_once(spark, matrix):
    cosines = cosine_similarity_matrix(matrix)
    nonzero = matrix != 0
    assert_rows(
        all_cosines(create_vectors_df(spark, matrix), block_vectors=2),
        [
            (
                f"{a:04d}",
                f"{b:04d}",
                int((nonzero[a] & nonzero[b]).sum()),
                float(cosines[a, b]),
            )
            for a, b in combinations(range(60), 2)
        ],
    )


def test_approximate_neighbours_are_exact_within_single_block(spark, matrix):
    top_cosines = -np.sort(-cosine_similarity_matrix(matrix))[:, 1:4]
    result_df = approximate_neighbours(create_vectors_df(spark, matrix), 3, hub_count=2)
    assert_rows(
        result_df.select("id", "rank", "cosine"),
        [
            (f"{i:04d}", rank + 1, float(value))
            for (i, rank), value in np.ndenumerate(top_cosines)
        ],
    )


def test_approximate_neighbours_find_small_clusters_across_blocks(spark):
    generator = np.random.default_rng(5)
    base_vectors = generator.random((200, 500)) * (generator.random((200, 500)) < 0.06)
    values = np.repeat(base_vectors, 6, axis=0) * (generator.random((1200, 500)) < 0.9)
    cosines = cosine_similarity_matrix(values)
    result_df = approximate_neighbours(
        create_vectors_df(spark, values), 5, block_vectors=32, hub_count=16
    )
    pairs = [
        (int(row.id), int(row.neighbour), row.cosine) for row in result_df.collect()
    ]
    assert Counter(a for a, _, _ in pairs) == dict.fromkeys(range(1200), 5)
    assert all(
        a != b and cosine == pytest.approx(cosines[a, b]) for a, b, cosine in pairs
    )
    assert sum(cosine for *_, cosine in pairs) > 0.9 * np.sort(cosines)[:, -6:-1].sum()


@pytest.mark.parametrize("block_sets", [4, 512])
def test_similar_sets_handles_duplicates_and_skewed_buckets(spark, rng, block_sets):
    near_duplicates = [set(rng.sample(range(42), 40)) for _ in range(40)]
    sets = (
        near_duplicates
        + near_duplicates[:10]
        + [set(rng.sample(range(300), 40)) for _ in range(100)]
    )
    owners = [rng.choice("aaaaaabc") for _ in sets]
    rows = [
        (f"{i:03d}", owners[i], sorted(map(str, items))) for i, items in enumerate(sets)
    ]
    df = spark.createDataFrame(rows, "id string, owner string, features array<string>")
    expected = [
        (f"{i:03d}", f"{j:03d}", len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if owners[i] != owners[j] and len(a & b) / len(a | b) >= 0.8
    ]
    assert_rows(similar_sets(df, 0.8, block_sets), expected)


def shortest_path_lengths(start: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    dist, arcs = {start: 0}, edges + [(b, a) for a, b in edges]
    while frontier := {b: dist[a] + 1 for a, b in arcs if a in dist and b not in dist}:
        dist |= frontier
    return dist


@pytest.mark.parametrize("pack_edges", [150, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, rng, pack_edges):
    edges = [(f"c{i}", f"c{i + 1}") for i in range(500)] + [
        ("", f"leaf{i}") for i in range(400)
    ]
    edges += [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(120)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), pack_edges
    )
    components = result_df.groupBy("component").agg(collect_list("node")).collect()
    for component, nodes in components:
        assert sorted(nodes) == sorted(shortest_path_lengths(component, edges))
    connected_nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert sum(len(nodes) for _, nodes in components) == len(connected_nodes)


@pytest.mark.parametrize("pack_edges", [60, 10_000])
def test_assigns_nearest_seed_and_breaks_ties_by_smallest_label(spark, rng, pack_edges):
    edges = [(str(i), str(rng.randrange(i))) for i in range(1, 90)] + [
        ("10", "80"),
        ("20", "70"),
    ]
    edges += [("x", "y"), ("y", "z"), ("far", "away")]
    seeds = {
        "x": "b",
        "z": "a",
        **{str(i): rng.choice("abc") for i in range(0, 90, 12)},
    }
    candidates = [
        (distance, label, node)
        for seed, label in seeds.items()
        for node, distance in shortest_path_lengths(seed, edges).items()
    ]
    expected = {
        node: (node, label, distance)
        for distance, label, node in sorted(candidates)[::-1]
    }
    result_df = nearest_seeds(
        spark.createDataFrame(edges, "a string, b string"),
        spark.createDataFrame(list(seeds.items()), "node string, label string"),
        pack_edges,
    )
    assert_rows(result_df, expected.values())


def test_long_path_converges_in_far_fewer_passes_than_hops(spark, monkeypatch):
    calls, original_search = [], graph._search
    monkeypatch.setattr(
        graph, "_search", lambda *args: calls.append(1) or original_search(*args)
    )
    edges_df = spark.range(3000).selectExpr("string(id) AS a", "string(id + 1) AS b")
    result_df = nearest_seeds(
        edges_df, spark.sql("SELECT '0' AS node, 'x' AS label"), pack_edges=700
    )
    assert_rows(result_df, [(str(node), "x", node) for node in range(3001)])
    assert len(calls) < 30


def test_column_vectors_match_scaled_right_singular_vectors(spark):
    generator = np.random.default_rng(6)
    values = (
        generator.standard_normal((80, 3)) * [27, 9, 3]
    ) @ generator.standard_normal((3, 20))
    _, singular_values, vt = np.linalg.svd(values)
    entries = [
        (row, feature, float(value)) for (row, feature), value in np.ndenumerate(values)
    ]
    entries_df = spark.createDataFrame(
        entries, "row int, feature bigint, weight double"
    )
    features_df = spark.range(20).selectExpr("id AS feature", "0d AS ignored")
    result_df = column_vectors(entries_df, features_df, dimensions=3, passes=8)
    vectors = np.array([row.vector for row in result_df.orderBy("feature").collect()])
    assert np.abs(vectors / singular_values[:3] ** 2) == pytest.approx(
        np.abs(vt[:3].T), abs=0.01
    )
