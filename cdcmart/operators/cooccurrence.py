"""Exact co-occurrence counts over baskets, for item pairs and larger frequent itemsets.

`entries` has one row per `basket` and `item`, and items are numbered from 0. Baskets are hashed
into bounded shards. Each shard is counted as a matrix and only its partial counts are shuffled, so
a basket's pairs or subsets are never exploded into rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from cdcmart.operators.joins import broadcast_if_small, lookup_join, union_all
from cdcmart.operators.sparse import dictionary_encode, concat_ranges, task_count
from cdcmart.scratch import materialize, materialize_counted

PAGE_SETS = 10_000
# Larger baskets are split into blocks of about this many items. Each pair of blocks is a tile.
TILE_ITEMS = 1024
_BATCH_ITEMS = 256


def _group_by_shard(entries: DataFrame, shards: int) -> GroupedData:
    shard = f"int(pmod(xxhash64(basket), {shards})) AS shard"
    sharded = entries.selectExpr(shard, "basket", "int(item) AS item")
    num_tasks = task_count(entries.sparkSession, shards)
    return sharded.repartitionById(num_tasks, "shard").groupBy("shard")


def basket_tiles(entries: DataFrame, shards: int, tile_items: int) -> DataFrame:
    """Replicate entries across their basket's tiles, assigning each tile a different `shard`.

    A tile pairs one block of items with itself (`side` 1), or two different blocks (sides 0 and 2).
    """
    block_count = expr(f"ceil(count(*) / {tile_items}) AS blocks")
    large_baskets = entries.groupBy("basket").agg(block_count).filter("blocks > 1")
    low = "least(own, other)"
    high = "greatest(own, other)"
    return (
        lookup_join(entries, large_baskets, "basket", "left")
        .fillna(1, ["blocks"])
        .selectExpr(
            "*",
            "pmod(hash(item), blocks) own",
            "explode(sequence(0L, blocks - 1)) other",
        )
        .selectExpr("*", f"{high} * ({high} + 1) DIV 2 + {low} AS tile")
        .selectExpr(
            f"int(pmod(xxhash64(basket), {shards}) + tile) AS shard",
            "basket",
            "int(item) AS item",
            "tinyint(1 + sign(own - other)) AS side",
        )
    )


def _pair_rows(shard: pa.Table) -> pa.Table:
    """Compute the upper triangle of the shard's co-occurrence matrix, one sparse row per item."""
    baskets = dictionary_encode(shard["basket"])[0].astype(np.int64)
    items, sides = shard["item"].to_numpy(), shard["side"].to_numpy()
    keys = (3 * baskets + sides) << 32 | items
    order = np.argsort(keys)
    keys, items, partner_blocks = (
        keys[order],
        items[order],
        (3 * baskets + 2 - sides)[order],
    )
    starts = np.searchsorted(keys, partner_blocks << 32 | items, "right")
    lengths = np.searchsorted(keys, (partner_blocks + 1) << 32) - starts
    unique_items, occurrences = np.unique(items, return_counts=True)
    rows = [
        np.unique(
            items[concat_ranges(starts[indices], lengths[indices])], return_counts=True
        )
        for indices in np.split(np.argsort(items), np.cumsum(occurrences)[:-1])
    ]
    partners = [partners for partners, _ in rows]
    counts = [counts.astype(np.int32) for _, counts in rows]
    return pa.table({"item": unique_items, "partners": partners, "counts": counts})


def _sum_pair_rows(
    item_count: int, min_baskets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the per-shard counts and yield the frequent pairs. Input must be sorted by item."""

    def find_frequent_pairs(item: int, rows: Iterator[tuple]) -> pa.RecordBatch:
        total = np.zeros(item_count, np.int64)
        for _, partners, counts in rows:
            total[partners.values.to_numpy()] += counts.values.to_numpy()
        frequent = np.flatnonzero(total >= min_baskets)
        return pa.record_batch(
            {
                "item_a": np.full(len(frequent), item),
                "item_b": frequent,
                "baskets": total[frequent],
            }
        )

    rows = (
        r
        for b in batches
        for r in zip(b["item"].to_pylist(), b["partners"], b["counts"])
    )
    sums = (
        find_frequent_pairs(item, group) for item, group in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(sums, _BATCH_ITEMS)):
        yield pa.concat_batches(chunk)


def pair_counts(
    entries: DataFrame,
    item_count: int,
    shards: int,
    min_baskets: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` whose support (`baskets`) is at least `min_baskets`."""
    max_tiles = math.comb(math.ceil(item_count / tile_items) + 1, 2)
    return (
        basket_tiles(entries, shards, tile_items)
        .repartitionById(
            task_count(entries.sparkSession, max(shards, max_tiles)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(_pair_rows, "item int, partners array<int>, counts array<int>")
        .repartition("item")
        .sortWithinPartitions("item")
        .mapInArrow(
            partial(_sum_pair_rows, item_count, min_baskets),
            "item_a bigint, item_b bigint, baskets bigint",
        )
    )


def _bitmaps(item_count: int, shard: pa.Table) -> pa.Table:
    """Encode the shard as a bit matrix with a row per item and a column per basket."""
    baskets, unique_baskets = dictionary_encode(shard["basket"])
    matrix = np.zeros((item_count, math.ceil(len(unique_baskets) / 64)), np.uint64)
    bits = np.uint64(1) << (baskets % 64).astype(np.uint64)
    np.bitwise_or.at(matrix, (shard["item"].to_numpy(), baskets // 64), bits)
    return pa.table({"matrix": [matrix.tobytes()]})


def _count_extensions(
    item_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the support of each itemset in a page when extended by each item below its smallest."""
    for batch in batches:
        for page, bitmaps in zip(batch["sets"], batch["matrix"]):
            matrix = np.frombuffer(bitmaps.as_py(), np.uint64).reshape(item_count, -1)
            counts = [
                np.bitwise_count(
                    matrix[: items[0]] & np.bitwise_and.reduce(matrix[items])
                ).sum(axis=1, dtype=np.int64)
                for items in page.as_py()
            ]
            yield pa.record_batch({"items": page.values, "counts": counts})


def frequent_itemsets(
    entries: DataFrame,
    item_count: int,
    shards: int,
    min_baskets: int,
    max_size: int,
    page_sets: int = PAGE_SETS,
) -> DataFrame:
    """Find itemsets of size 2 to `max_size` whose support (`baskets`) is at least `min_baskets`.

    `items` is sorted ascending. Each pass extends the previous pass's frequent itemsets by one
    smaller item. Numbering items by descending frequency keeps the candidate count low. Unlike
    FP-growth, this stops at `max_size`, which matters when a large basket has many duplicates.
    """
    bitmaps = materialize(
        _group_by_shard(entries, shards).applyInArrow(
            lambda t: _bitmaps(item_count, t), "matrix binary"
        )
    )
    itemsets = entries.sparkSession.range(item_count).selectExpr(
        "array(int(id)) AS items"
    )
    itemset_count, results = item_count, []
    for _ in range(max_size - 1):
        last_page = itemset_count // page_sets
        pages = (
            itemsets.filter("items[0] > 0")
            .groupBy(expr(f"pmod(hash(items), {last_page + 1})").alias("page"))
            .agg(collect_list("items").alias("sets"))
        )
        page_bitmaps = bitmaps.selectExpr(
            "matrix", f"explode(sequence(0, {last_page})) AS page"
        )
        itemsets, itemset_count = materialize_counted(
            lookup_join(page_bitmaps, broadcast_if_small(pages, itemset_count), "page")
            .mapInArrow(
                partial(_count_extensions, item_count),
                "items array<int>, counts array<bigint>",
            )
            .selectExpr("items", "posexplode(counts) AS (item, baskets)")
            .groupBy(expr("array_prepend(items, item)").alias("items"))
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        results.append(itemsets)
    return union_all(results)
