"""Cosine similarity between sparse vectors with `id`, `features` and `weights` columns.

Vectors are compared block by block, with one matrix multiplication per task. Blocks have a fixed
size, so high-frequency features cannot cause task skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from cdcmart.operators.joins import broadcast_if_small, lookup_join, filter_by_keys
from cdcmart.operators.keys import assign_row_numbers
from cdcmart.operators.ranking import top_per_group
from cdcmart.operators.sparse import SparseRows, rehash, sparse_vectors, stable_hashes
from cdcmart.scratch import materialize, materialize_counted

BLOCK_VECTORS = 1024
HUBS = 128

_KEY_LENGTH = 4
_NEIGHBOUR_DDL = "id string, neighbour string, cosine double"


def _group_by_tile(vectors: DataFrame, block_vectors: int) -> GroupedData:
    """Group vectors into tiles, one per (`low`, `high`) pair of blocks, including self-pairs."""
    vectors, count = materialize_counted(vectors)
    num_blocks = count // block_vectors + 1
    return (
        vectors.selectExpr("*", f"pmod(xxhash64(id), {num_blocks}) AS block")
        .selectExpr("*", f"explode(sequence(0L, {num_blocks - 1}L)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("low", "high")
    )


def _tile_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block_ids = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(block_ids == tile[side].to_numpy()) for side in ("low", "high")
    )


def _compare_tile(tile: pa.Table) -> pa.Table:
    low, high = _tile_side_indices(tile)
    is_diagonal = tile["low"][0] == tile["high"][0]
    i, j = np.nonzero((low[:, None] < high[None, :]) | (not is_diagonal))
    shared_counts = SparseRows(tile.select(["features"])).dot(low, high)
    return pa.table(
        {
            "id_a": tile["id"].take(low[i]),
            "id_b": tile["id"].take(high[j]),
            "shared": shared_counts[i, j].astype(np.int64),
            "cosine": SparseRows(tile).cosines(low, high)[i, j],
        }
    )


def all_cosines(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Return the `shared` feature count and `cosine` similarity of every pair `id_a` < `id_b`."""
    return (
        _group_by_tile(vectors, block_vectors)
        .applyInArrow(
            _compare_tile, "id_a string, id_b string, shared bigint, cosine double"
        )
        .selectExpr(
            "least(id_a, id_b) id_a", "greatest(id_a, id_b) id_b", "shared", "cosine"
        )
    )


def _nearest_candidates(
    table: pa.Table, queries: np.ndarray, candidates: np.ndarray, k: int
) -> pa.Table:
    """Return the `k` + 1 nearest candidates for each query row, since one may be a self-match."""
    cosines = SparseRows(table).cosines(queries, candidates)
    top_n = min(k + 1, len(candidates))
    j = np.argpartition(-cosines, top_n - 1)[:, :top_n].ravel() if top_n else candidates
    i = np.repeat(np.arange(len(queries)), top_n)
    ids = table["id"]
    return pa.table(
        {
            "id": ids.take(queries[i]),
            "neighbour": ids.take(candidates[j]),
            "cosine": cosines[i, j],
        }
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    distinct_pairs = (
        candidates.filter("id != neighbour")
        .groupBy("id", "neighbour")
        .agg(F.max("cosine").alias("cosine"))
    )
    return top_per_group(distinct_pairs, "id", [desc("cosine"), "neighbour"], k, "rank")


def _nearest_hubs(
    vectors: DataFrame, k: int, num_blocks: int, hub_count: int
) -> DataFrame:
    """Find each vector's nearest hubs (vectors with the most features, replicated per block)."""
    feature_counts = vectors.selectExpr("id", "size(features) AS width")
    hub_ids = feature_counts.orderBy(desc("width"), "id").limit(hub_count).select("id")
    hubs = filter_by_keys(vectors, hub_ids, hub_count).selectExpr(
        "*", "true AS is_hub", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
    )
    members = vectors.selectExpr("*", "false", f"pmod(xxhash64(id), {num_blocks})")

    def find_nearest_hubs(block):
        is_hub = block["is_hub"].to_numpy()
        return _nearest_candidates(
            block, np.flatnonzero(~is_hub), np.flatnonzero(is_hub), k
        )

    return (
        hubs.union(members)
        .groupBy("block")
        .applyInArrow(find_nearest_hubs, _NEIGHBOUR_DDL)
    )


def _sample_weighted_feature(rows: SparseRows, seed: int) -> np.ndarray:
    """Sample one feature per row by squared weight, so similar rows tend to get the same one."""
    hashes = rehash(stable_hashes(rows.features), seed) >> np.uint64(1)
    scores = -np.log((hashes + 1.0) / 2.0**63)[rows.columns] / (
        rows.weights**2 + 1e-300
    )
    is_min = scores == np.repeat(np.minimum.reduceat(scores, rows.starts), rows.lengths)
    hashes_with_sign = hashes[rows.columns] ^ (rows.weights < 0)
    return np.maximum.reduceat(hashes_with_sign * is_min, rows.starts).astype(np.int64)


def _feature_keys(
    orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield similarity-preserving sort keys of high-weight features for orders after the first."""
    for batch in batches:
        rows = SparseRows(batch)
        for order in range(1, orders):
            seeds = range(order * _KEY_LENGTH, (order + 1) * _KEY_LENGTH)
            key = np.column_stack(
                [_sample_weighted_feature(rows, seed) for seed in seeds]
            )
            order_no = np.full(len(batch), order)
            yield pa.record_batch(
                {"id": batch["id"], "order_no": order_no, "key": list(key)}
            )


def _index_features(vectors: DataFrame) -> DataFrame:
    """Encode string features as integer indices to reduce the size of replicated vectors."""
    if dict(vectors.dtypes)["features"] != "array<string>":
        return vectors
    exploded = vectors.selectExpr(
        "id", "inline(arrays_zip(features, weights)) AS (name, weight)"
    )
    vocabulary, count = assign_row_numbers(
        exploded.select("name").distinct(), ["name"], "feature"
    )
    exploded = lookup_join(exploded, broadcast_if_small(vocabulary, count), "name")
    entries = exploded.selectExpr("id", "int(feature) AS feature", "weight")
    return sparse_vectors(entries.repartition("id"), "id")


def approximate_neighbours(
    vectors: DataFrame,
    k: int,
    block_vectors: int = BLOCK_VECTORS,
    hub_count: int = HUBS,
    effort: int = 1,
) -> DataFrame:
    """Find `k` approximate nearest neighbours per vector, with exact cosines, in O(n log n) time.

    The vectors are sorted in several orders that place similar ones close together, and each order
    is split into blocks. Every doubling of the input adds `effort` sort orders. A vector is
    compared with all members of its blocks and with the hubs: the vectors with the most features,
    which are neighbours of many others. The first order sorts by nearest hubs. No data is
    collected to the driver.
    """
    vectors, count = materialize_counted(vectors.select("id", "features", "weights"))
    blocks_per_order = max(count // block_vectors, 1)
    hub_matches = materialize(
        _nearest_hubs(vectors, max(k, _KEY_LENGTH), blocks_per_order, hub_count)
    )
    hub_key_sql = (
        "sort_array(collect_list(struct(-cosine, xxhash64(neighbour) AS hub))).hub"
    )
    hub_keys = hub_matches.groupBy("id").agg(lit(0), expr(hub_key_sql))
    keys = vectors.mapInArrow(
        partial(_feature_keys, effort * blocks_per_order.bit_length()),
        "id string, order_no bigint, key array<bigint>",
    )
    ranked, _ = assign_row_numbers(
        materialize(keys.union(hub_keys)), ["order_no", "key", "id"], "place"
    )
    # Merge the remainder into the last block of each order so that no block has too few candidates.
    block_sql = f"least((place - order_no * {count}) DIV {block_vectors}, {blocks_per_order - 1}) block"

    def search_block(members):
        return _nearest_candidates(
            members, np.arange(len(members)), np.arange(len(members)), k
        )

    blocks = ranked.selectExpr("id", "order_no", block_sql).join(
        _index_features(vectors), "id"
    )
    block_matches = blocks.groupBy("order_no", "block").applyInArrow(
        search_block, _NEIGHBOUR_DDL
    )
    return _top_k_neighbours(block_matches.union(hub_matches), k)
