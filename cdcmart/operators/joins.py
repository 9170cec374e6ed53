"""Join and union helpers that are robust to key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum row count for an explicit broadcast hint. Larger join sides are shuffled.
BROADCAST_ROWS = 200_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join `rows`, which may be skewed on any key, to a `lookup` table with few rows per key.

    `condition` is an additional SQL join predicate.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only if the join has its own shuffle on both sides and
    nothing downstream relies on its partitioning. An aggregation on the join key right before or
    after the join breaks these conditions. Joining on the key's hash as well restores them,
    because no other operator is partitioned that way.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_their_{key}" for key in keys}
    same_key = " AND ".join(f"{key} = {aliases[key]}" for key in keys)
    same_hash = f"hash({', '.join(keys)}) = hash({', '.join(aliases.values())})"
    join_expr = expr(f"{same_key} AND {same_hash} AND ({condition})")
    return rows.join(lookup.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def broadcast_if_small(keys: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if `at_most`, an upper bound on the row count, is within the limit."""
    return broadcast(keys) if at_most <= BROADCAST_ROWS else keys


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches.

    Uses a broadcast Bloom filter to avoid shuffling `rows`: each key sets two bits in one of at
    most `BROADCAST_ROWS` buckets. False positives increase with the number of keys, so the possible
    matches still need an exact join.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    bucket = expr(f"pmod({key_hash}, {BROADCAST_ROWS}) AS _cell")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (52, 58)
    )
    bloom_filter = keys.groupBy(bucket).agg(expr(f"bit_or({mask}) AS _bits"))
    probed = rows.select("*", bucket).join(broadcast(bloom_filter), "_cell", "left")
    may_match = expr(f"(coalesce(_bits, 0L) & ({mask})) = ({mask})")
    return tuple(
        probed.filter(predicate).select(*rows.columns)
        for predicate in (may_match, ~may_match)
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Semi-join `rows` to `keys`, broadcasting small key sets to avoid shuffling `rows`.

    `at_most` is an upper bound on the number of keys.
    """
    if at_most <= BROADCAST_ROWS:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    return lookup_join(rows, keys.distinct(), keys.columns, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
