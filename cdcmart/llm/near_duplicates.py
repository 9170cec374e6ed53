"""Near-duplicate detection using HyperMinHash, with exact verification on full shingle sets.

1. Sketch every text and keep one representative per distinct shingle set.
2. Bucket the sets by LSH band. Compare each set only with its bucket's pivot: first by the
   collision-corrected Jaccard estimate and then, if a match is plausible, by the full sets.
3. A bucket whose non-pivot members are not all connected may still contain a match. Run those
   members through an exact prefix filter (Xiao et al., 2008), again comparing only with pivots.

This connects all matches within a bucket without generating all of its pairs. Large clusters of
near-duplicates are connected through their pivots, and documents that merely share a passage are
pruned by the prefix filter without any comparisons.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cdcmart.llm import hyperminhash
from cdcmart.llm.columns import (
    with_lookup_fields,
    document_key,
    select_keyed_texts,
    unused_column_name,
)
from cdcmart.llm.text import (
    Words,
    to_binary_array,
    byte_buffer,
    lengths_to_offsets,
    text_udf,
)
from cdcmart.operators.graph import connected_components
from cdcmart.operators.joins import broadcast_if_small, lookup_join, filter_by_keys
from cdcmart.scratch import materialize, materialize_counted

# A pair is verified unless its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 6
# Growth factor for the number of pivots per passage in each iteration of the exact search.
_PIVOT_GROWTH = 16

_IN_REACH = "size <= other.reach AND other.size <= reach"
_SKETCH_DDL = "size bigint, digest binary, registers binary, bands array<bigint>"


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as (text indices, hashes, offsets)."""
    text_idx, hashes = Words.of(texts).shingles(width)
    for start, stop in pairwise(lengths_to_offsets(np.bincount(text_idx))):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_first]
    return (
        text_idx,
        hashes[is_first],
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
    )


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A shingle is `shingle_words` consecutive words. `miss_chance` bounds the probability that a pair
    exactly at the threshold shares no band. That probability drops quickly above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-5

    def sketch(self) -> Callable[[Column | str], Column]:
        band_width = hyperminhash.band_width(self.percent / 100, self.miss_chance)

        def compute(texts: pa.Array) -> dict:
            text_idx, hashes, offsets = _shingle_sets(
                pc.ascii_lower(texts), self.shingle_words
            )
            registers = hyperminhash.sketch(text_idx, hashes, len(texts))
            band_keys = hyperminhash.band_keys(registers, band_width)
            row_offsets = np.arange(len(texts) + 1)
            packed = to_binary_array(
                registers.ravel().view(np.uint8), row_offsets * registers.strides[0]
            )
            return {
                "size": np.diff(offsets),
                "digest": [
                    xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "registers": packed.cast(pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    row_offsets * band_keys.shape[1], band_keys.ravel()
                ),
            }

        return text_udf(compute, _SKETCH_DDL)

    def shingles(self, text: Column | str) -> Column:
        def compute(texts: pa.Array) -> dict:
            _, hashes, offsets = _shingle_sets(
                pc.ascii_lower(texts), self.shingle_words
            )
            return {
                "shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            }

        return text_udf(compute, "shingles array<bigint>")(text)["shingles"]

    def is_plausible(self, sketch: Column, other_sketch: Column) -> Column:
        threshold = self.percent / 100

        def compute(*sides: pa.Array) -> pa.Array:
            registers = [
                byte_buffer(side.field("registers"))[0].view(np.uint16)
                for side in sides
            ]
            estimate, num_buckets = hyperminhash.estimate_jaccard(
                *[values.reshape(-1, hyperminhash.BUCKETS) for values in registers],
                *[side.field("size").to_numpy() for side in sides],
            )
            std_error = np.sqrt(threshold * (1 - threshold) / num_buckets)
            return pa.array(estimate + _ESTIMATE_MARGIN * std_error >= threshold)

        return arrow_udf(compute, "boolean")(sketch, other_sketch)

    def is_link(self, shingles: Column, other_shingles: Column) -> Column:
        intersection_size = size(array_intersect(shingles, other_shingles)).cast(
            "bigint"
        )
        total_size = size(shingles).cast("bigint") + size(other_shingles)
        return (100 + self.percent) * intersection_size >= self.percent * total_size


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs against `sets` (`node`, `size`, `registers`, `shingles`)."""

    sets: DataFrame
    similarity: Similarity

    def _where(
        self, pairs: DataFrame, value: Column, predicate: Callable[..., Column]
    ) -> DataFrame:
        # Pivots can be heavily skewed. Join them last, once the actual size of the pairs is known.
        joined = pairs
        for side in ("node", "pivot"):
            values = self.sets.select(
                col("node").alias(side), value.alias(f"of_{side}")
            )
            joined = lookup_join(joined, values, side)
        return joined.filter(predicate(col("of_node"), col("of_pivot"))).select(
            *pairs.columns
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the rows of `pairs` whose `node` and `pivot` meet the similarity threshold."""
        sketch = struct("size", "registers")
        candidates = self._where(pairs, sketch, self.similarity.is_plausible)
        return self._where(candidates, col("shingles"), self.similarity.is_link)


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each `node` in a shared bucket, with its non-pivot `bands` and their `pivots`."""
    node_bands = sketches.select("node", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("pivot"), F.count("*").alias("sets")
    )
    return (
        lookup_join(node_bands, buckets.filter("sets > 1"), "band")
        .groupBy("node")
        .agg(
            expr("collect_list(band) FILTER (WHERE pivot != node) AS bands"),
            expr("collect_set(pivot) FILTER (WHERE pivot != node) AS pivots"),
        )
    )


def _load_shingle_sets(
    texts: DataFrame, sketches: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Re-read the texts of only the given nodes and compute their shingle sets."""
    node_sketches, count = materialize_counted(
        sketches.join(nodes, "node").select("key", "node", "size", "registers")
    )
    node_texts = lookup_join(
        texts, broadcast_if_small(node_sketches.select("key", "node"), count), "key"
    )
    return (
        node_texts.select("node", "text")
        .dropDuplicates(["node"])
        .join(node_sketches, "node")
        .select(
            "node", "size", "registers", similarity.shingles("text").alias("shingles")
        )
    )


def _relabel_components(
    df: DataFrame, join_key: str, components: DataFrame
) -> DataFrame:
    """Set `component` by looking up `join_key` in `components`, defaulting to the key itself."""
    joined = lookup_join(df, components.toDF(join_key, "found"), join_key, "left")
    return joined.withColumn("component", coalesce("found", join_key)).drop("found")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the passages that could be the rarest a set shares with a match in another component.

    A `passage` groups all shingles that occur in the same sets. If it is the rarest one two sets
    share, their overlap is limited to that passage and the more frequent ones. `reach` is the
    maximum size of a set that could still match with that overlap.
    """
    node_shingles = sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    cross_component_shingles = (
        node_shingles.groupBy("shingle")
        .agg(
            expr("count(*) AS sets"),
            expr("bit_xor(xxhash64(node)) AS passage"),
            expr("min(component) < max(component) AS crosses"),
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("sets"), "passage")
    return (
        lookup_join(node_shingles, cross_component_shingles, "shingle")
        .groupBy("node", "component", "size", "sets", "passage")
        .agg(F.sum(F.count("*")).over(frequency_window).alias("rest"))
        .filter(f"100 * rest >= {percent} * size")
        .withColumn("reach", expr(f"{100 + percent} * rest DIV {percent} - size"))
        .select("passage", "node", "component", "size", "reach")
    )


def _filter_candidate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep entries that pass the mutual size filter against an entry from another component.

    Sets with the same `size` and `reach` are checked as one group.
    """
    size_key = struct("size", "reach").alias("other")
    size_groups = prefixes.groupBy("passage", size_key).agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    is_cross_component = "(component != low OR component != high)"
    return lookup_join(
        prefixes,
        size_groups,
        "passage",
        "left_semi",
        f"{_IN_REACH} AND {is_cross_component}",
    )


def _merge_by_exact_search(
    components: DataFrame, unresolved: DataFrame, verifier: _PairVerifier
) -> DataFrame:
    """Merge the components of all matching `unresolved` nodes.

    Each passage's sets are salted into buckets. In each bucket, the set with the largest
    `reach - size` is the most likely to match and becomes the pivot. Pivots are compared with sets
    from other components and then removed. Sets already connected are never compared again.
    """
    sets = verifier.sets.join(
        broadcast_if_small(*materialize_counted(unresolved)), "node"
    )
    prefixes = materialize(_prefixes(sets, verifier.similarity.percent))
    num_salts = 1
    while True:
        prefixes, count = materialize_counted(_filter_candidate_prefixes(prefixes))
        if not count:
            return components
        best_pivot = expr(
            "max(struct(reach - size, node, component, size, reach)) AS other"
        )
        pivots = prefixes.groupBy(
            "passage", pmod(xxhash64("node"), lit(num_salts))
        ).agg(best_pivot)
        join_condition = f"{_IN_REACH} AND component != other.component"
        pairs = lookup_join(
            prefixes, pivots, "passage", condition=join_condition
        ).selectExpr(
            "node", "other.node AS pivot", "component AS a", "other.component AS b"
        )
        pruned_verifier = replace(
            verifier, sets=filter_by_keys(verifier.sets, prefixes.select("node"), count)
        )
        merged = connected_components(pruned_verifier.links(pairs.distinct()))
        components = materialize(_relabel_components(components, "component", merged))
        non_pivots = lookup_join(
            prefixes, pivots, "passage", "left_anti", "node = other.node"
        )
        prefixes = _relabel_components(non_pivots, "component", merged)
        num_salts *= _PIVOT_GROWTH


def _find_components(members: DataFrame, verifier: _PairVerifier) -> DataFrame:
    """Return the connected `component` of every `node` that shares a bucket."""
    edges = verifier.links(members.select("node", explode("pivots").alias("pivot")))
    merged = connected_components(edges.toDF("a", "b"))
    components = materialize(_relabel_components(members, "node", merged))
    node_bands = components.select("node", "component", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        expr("min(component) < max(component) AS is_split")
    )
    unresolved = lookup_join(node_bands, buckets.filter("is_split"), "band").select(
        "node", "component"
    )
    return _merge_by_exact_search(
        components.select("node", "component"), unresolved.distinct(), verifier
    )


def _find_duplicate_groups(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document `key` with its shingle set `size` and the `first` key in its group."""
    sketches = materialize(
        texts.select("key", inline(array(similarity.sketch()("text")))).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    representatives = materialize(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("key").alias("first"))
    )
    members = materialize(
        _bucket_members(sketches.join(representatives, "node", "left_semi"))
    )
    sets = materialize(
        _load_shingle_sets(texts, sketches, members.select("node"), similarity)
    )
    labeled = representatives.join(
        _find_components(members, _PairVerifier(sets, similarity)), "node"
    )
    min_keys = labeled.groupBy("component").agg(F.min("first").alias("head"))
    canonical_keys = representatives.join(
        lookup_join(labeled, min_keys, "component").select("node", "head"),
        "node",
        "left",
    )
    documents = sketches.select("key", "size", "digest").distinct()
    return lookup_join(documents, canonical_keys, "digest", "left").selectExpr(
        "key", "size", "coalesce(head, first, key) AS first"
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum id in the connected component) and `kept`.

    Shingles are extracted from the full ASCII-lowercased text and compared by 64-bit hash. A text
    shorter than the shingle width yields a single shingle. Null texts and texts without words have
    no shingles and never match. `kept` flags the first document in each group: null ids sort last,
    and ties on id are broken by a hash of the text. Rows with the same id and text are treated as
    one document and get the same result.
    """
    key = document_key(id_column, text_column)
    groups = _find_duplicate_groups(
        select_keyed_texts(docs, id_column, text_column), similarity
    )
    results = groups.selectExpr(
        "key", "size AS n_shingles", "first.id AS component_id", "key = first AS kept"
    )
    return with_lookup_fields(docs, key, results, lambda row: row)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, preserving the input columns."""
    key = document_key(id_column, text_column)
    key_column = unused_column_name(docs)
    groups = _find_duplicate_groups(
        select_keyed_texts(docs, id_column, text_column), similarity
    )
    canonical_keys = groups.filter("key = first").select(col("key").alias(key_column))
    row_number = F.row_number().over(
        Window.partitionBy(key_column).orderBy(f"{key_column}_order")
    )
    tiebreaker = struct(
        *[docs[f"`{c}`"] for c in docs.columns if c != text_column]
    ).cast("string")
    return (
        docs.withColumns({key_column: key, f"{key_column}_order": xxhash64(tiebreaker)})
        .withColumn(f"{key_column}_no", row_number)
        .filter(col(f"{key_column}_no") == 1)
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column, f"{key_column}_order", f"{key_column}_no")
    )
