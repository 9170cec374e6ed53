"""Near-duplicate sets across owners, via MinHash LSH (Broder, 1997) and exact verification."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex

from cdcmart.operators.joins import lookup_join, split_by_keys
from cdcmart.operators.sparse import (
    SparseRows,
    dictionary_encode,
    rehash,
    stable_hashes,
)
from cdcmart.scratch import materialize, materialize_counted

BLOCK_SETS = 512

# False negative rate for pairs exactly at the threshold. It is far lower for more similar pairs.
MISS_RATE = 0.005
# Baseline similarity of unrelated sets, caused by high-frequency elements alone.
BACKGROUND_SIMILARITY = 0.2


def band_layout(set_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of bands and hashes per band. Band size grows with the input to keep the
    expected number of unrelated sets in a set's bucket below one."""
    hashes = max(2, math.ceil(math.log(set_count + 1, 1 / BACKGROUND_SIMILARITY)))
    return math.ceil(-math.log(MISS_RATE) / threshold**hashes), hashes


def _add_buckets(
    bands: int, hashes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = SparseRows(batch)
        feature_hashes = stable_hashes(sets.features)
        buckets = np.zeros((len(batch), bands), np.uint64)
        for seed in range(bands * hashes):
            minhash = np.minimum.reduceat(
                rehash(feature_hashes, seed)[sets.columns], sets.starts
            )
            buckets[:, seed % bands] = rehash(buckets[:, seed % bands] ^ minhash, seed)
        yield batch.append_column("buckets", pa.array(list(buckets.view(np.int64))))


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return the sets in each `band` and `bucket`, filtering out most singleton buckets.

    Nearly all buckets are singletons, and detecting them only requires shuffling the bucket keys.
    """
    bucket_key = ["band", "bucket"]
    members = sets.selectExpr(
        "set_key", "owner", "posexplode(buckets) AS (band, bucket)"
    )
    sizes = (
        members.select(*bucket_key)
        .repartition(*bucket_key)
        .groupBy(*bucket_key)
        .count()
    )
    candidates, _ = split_by_keys(
        members, sizes.filter("count > 1").select(*bucket_key)
    )
    return materialize(candidates)


def _candidate_buckets(members: DataFrame) -> DataFrame:
    """Return multi-owner buckets with their `size`, and the top `owner` and its `count` as `main`.

    Similar sets collide in most bands, so buckets with identical members are deduplicated, keeping
    the first band.
    """
    return (
        members.groupBy("band", "bucket", "owner")
        .agg(expr("count(*) AS count"), expr("bit_xor(xxhash64(set_key)) AS content"))
        .groupBy("band", "bucket")
        .agg(
            expr("sum(count) AS size"),
            expr("max(struct(count, owner)) AS main"),
            expr("bit_xor(content) AS content"),
        )
        .filter("size > main.count")
        .groupBy("content", "size")
        .agg(expr("min(struct(band, bucket, main)) AS first"))
        .select("first.*", "size")
    )


def _tile_memberships(sets: DataFrame, block_sets: int) -> DataFrame:
    """Assign the members of each bucket to tiles of at most two blocks.

    A regular bucket is a single block. A skewed bucket is split, and its most frequent owner gets
    dedicated blocks that are never compared with each other.
    """
    members = _bucket_members(sets)
    is_skewed = f"size > {block_sets}"
    buckets = _candidate_buckets(members).selectExpr(
        "band",
        "bucket",
        f"IF({is_skewed}, main.owner, NULL) AS main_owner",
        f"IF({is_skewed}, ceil(main.count / {block_sets}), 0) AS main_blocks",
        f"ceil((size - main.count) / {block_sets}) AS mixed_blocks",
    )
    block_sql = """IF(owner = main_owner,
                  mixed_blocks + pmod(xxhash64(set_key), main_blocks),
                  pmod(xxhash64(set_key), mixed_blocks)) AS block"""
    max_paired_block = "mixed_blocks + IF(owner = main_owner, 0, main_blocks) - 1"
    return (
        lookup_join(members, buckets, ["band", "bucket"])
        .selectExpr(
            "*", block_sql, f"explode(sequence(0L, {max_paired_block})) AS partner"
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .select("band", "bucket", "low", "high", "block", "set_key")
    )


def _verify_tile_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the similar pairs of each tile, but only in the first band where they share a bucket."""
    for tiles in batches:
        members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
        sets, (owners, _) = SparseRows(members), dictionary_encode(members["owner"])
        blocks = members["block"].to_numpy()
        buckets = members["buckets"].flatten().to_numpy().reshape(len(members), -1)
        end_offsets = np.cumsum(pc.list_value_length(tiles["members"]).to_numpy())
        tile_keys = tiles.select(["band", "low", "high"]).to_pylist()
        matches = []
        for tile, rows in zip(
            tile_keys, np.split(np.arange(len(members)), end_offsets)
        ):
            low, high = (rows[blocks[rows] == tile[side]] for side in ("low", "high"))
            shared_counts = sets.dot(low, high)
            jaccard = shared_counts / (
                sets.lengths[low, None] + sets.lengths[high] - shared_counts
            )
            i, j = np.nonzero(
                (jaccard >= threshold) & (owners[low, None] != owners[high])
            )
            a = low[i]
            b = high[j]
            prior_buckets = buckets[:, : tile["band"]]
            is_new = ((a < b) | (tile["low"] != tile["high"])) & (
                prior_buckets[a] != prior_buckets[b]
            ).all(axis=1)
            matches.append(
                (
                    a[is_new],
                    b[is_new],
                    shared_counts[i, j][is_new],
                    jaccard[i, j][is_new],
                )
            )
        a, b, shared_counts, jaccard = map(np.concatenate, zip(*matches))
        keys = members["set_key"]
        columns = [keys.take(a), keys.take(b), shared_counts.astype(np.int64), jaccard]
        yield pa.record_batch(columns, names=["key_a", "key_b", "shared", "jaccard"])


def similar_sets(
    sets: DataFrame, threshold: float, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Find similar pairs `id_a` < `id_b` across owners, with `shared` element count and `jaccard`.

    `sets` must have an `id`, an `owner` and sorted, non-empty `features`. Every returned pair meets
    the threshold. Each owner's sets are deduplicated for comparison; buckets are never truncated.
    """
    set_key = unhex(sha2(to_json(struct("owner", "features")), 256))
    sets, count = materialize_counted(sets.withColumn("set_key", set_key))
    distinct_sets = sets.select("set_key", "owner", "features").dropDuplicates(
        ["set_key"]
    )
    hashed_sets = materialize(
        distinct_sets.mapInArrow(
            partial(_add_buckets, *band_layout(count, threshold)),
            f"{distinct_sets.schema.toDDL()}, buckets array<bigint>",
        )
    )
    pairs = (
        lookup_join(_tile_memberships(hashed_sets, block_sets), hashed_sets, "set_key")
        .groupBy("band", "bucket", "low", "high")
        .agg(
            expr(
                "collect_list(struct(set_key, owner, block, features, buckets)) AS members"
            )
        )
        .mapInArrow(
            partial(_verify_tile_pairs, threshold),
            "key_a binary, key_b binary, shared bigint, jaccard double",
        )
    )
    for side in "ab":
        ids = sets.selectExpr(f"set_key AS key_{side}", f"id AS id_{side}")
        pairs = lookup_join(pairs, ids, f"key_{side}")
    return pairs.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "shared", "jaccard"
    )
