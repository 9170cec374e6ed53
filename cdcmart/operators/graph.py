"""Algorithms on undirected graphs, given as `edges` between string or numeric nodes `a` and `b`.

Edges are processed in chunks of at most `pack_edges`. The `pack` column holds the chunk id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from cdcmart.operators.joins import lookup_join, union_all
from cdcmart.operators.keys import assign_row_numbers
from cdcmart.operators.sparse import (
    dictionary_encode,
    concat_ranges,
    rehash,
    stable_hashes,
)
from cdcmart.scratch import materialize, materialize_counted

# The number of edges that one task processes at a time.
EDGES_PER_CHUNK = 500_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_chunk_leaders(pack: pa.Table, seed: int) -> pa.Table:
    """Find each node's leader: the node with the lowest hash in its component within the chunk."""
    endpoints, nodes = dictionary_encode(
        pa.chunked_array(pack["a"].chunks + pack["b"].chunks)
    )
    priority = rehash(stable_hashes(nodes), seed).view(np.int64)
    by_priority = np.argsort(priority)
    a, b = np.split(np.argsort(by_priority)[endpoints], 2)
    leader = np.arange(len(nodes))
    while (leader[a] != leader[b]).any():
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while (leader != leader[leader]).any():
            leader = leader[leader]
    leader_ids = by_priority[leader]
    return pa.table(
        {
            "node": nodes.take(by_priority),
            "leader": nodes.take(leader_ids),
            "rank": priority[leader_ids],
        }
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _find_leaders(
    edges: DataFrame, edge_count: int, pack_edges: int, seed: int
) -> DataFrame:
    """Find each node's lowest-hash leader across all chunks.

    Deduplication has already distributed the edges, so they are chunked without another shuffle.
    """
    node_type = edges.schema["a"].dataType.simpleString()

    def find_partition_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, pack_edges):
            yield from _find_chunk_leaders(chunk, seed).to_batches()

    candidates = edges.coalesce(edge_count // pack_edges + 1).mapInArrow(
        find_partition_leaders, f"node {node_type}, leader {node_type}, rank bigint"
    )
    if edge_count < pack_edges:
        return candidates.selectExpr("node", "leader AS component")
    return candidates.groupBy("node").agg(
        expr("min(struct(rank, leader)).leader AS component")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(df, leaders.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _contract(edges: DataFrame, pack_edges: int) -> tuple[list[DataFrame], DataFrame]:
    """Contract the graph to fit in one chunk, returning each pass's leaders and the final edges.

    Uses randomized contraction (Boegeholz et al., 2020): edges are split into chunks, each node is
    merged into its lowest-hash leader from any chunk, and the smaller graph is contracted again.
    The number of passes is logarithmic even for a long chain, and the edges of a high-degree node
    are spread across all chunks.
    """
    leader_maps: list[DataFrame] = []
    while True:
        edges, edge_count = materialize_counted(_normalize_edges(edges))
        leader_maps.append(
            materialize(
                _find_leaders(edges, edge_count, pack_edges, seed=len(leader_maps))
            )
        )
        if edge_count < pack_edges:
            return leader_maps, edges
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", leader_maps[-1]), "b", leader_maps[-1]
        )


def connected_components(
    edges: DataFrame, pack_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the `component` of each non-isolated `node`, identified by an arbitrary member."""
    (*leader_maps, leaders), _ = _contract(edges, pack_edges)
    for leader_map in reversed(leader_maps):
        leaders = materialize(_relabel_nodes(leader_map, "component", leaders))
    return leaders


def _relax_chunk_edges(pack: pa.Table) -> pa.Table:
    """Propagate the minimum (distance, label) in a chunk. Rows with a null `b` are start nodes."""
    starts = pack.filter(pc.is_null(pack["b"]))
    edges = pack.filter(pc.is_valid(pack["b"]))
    columns = (edges["a"], edges["b"], starts["a"])
    node_ids, nodes = dictionary_encode(
        pa.concat_arrays([c.combine_chunks() for c in columns])
    )
    tails, frontier = np.split(node_ids, [2 * len(edges)])
    heads = np.roll(tails, len(edges))[np.argsort(tails)]
    degrees = np.bincount(tails, minlength=len(nodes))
    offsets = np.cumsum(degrees) - degrees
    # Encode each candidate as a single integer that sorts by distance, then by label.
    labels = pc.unique(starts["label"]).sort()
    unreached = np.iinfo(np.int64).max
    best = np.full(len(nodes), unreached)
    label_ids = pc.index_in(starts["label"], labels).to_numpy()
    np.minimum.at(
        best, frontier, starts["distance"].to_numpy() * len(labels) + label_ids
    )
    while len(frontier):
        targets = heads[concat_ranges(offsets[frontier], degrees[frontier])]
        candidates = np.repeat(best[frontier] + len(labels), degrees[frontier])
        frontier = np.unique(targets[candidates < best[targets]])
        np.minimum.at(best, targets, candidates)
    reached = best < unreached
    distance, label_ids = np.divmod(best[reached], len(labels))
    return pa.table(
        {
            "node": nodes.filter(reached),
            "label": labels.take(label_ids),
            "distance": distance,
        }
    )


def _select_nearest_seed(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("node").agg(expr("min(struct(distance, label)) AS best"))
    return best.select("node", "best.label", "best.distance")


def _search(packed: DataFrame, starts: DataFrame) -> DataFrame:
    """Search each chunk independently from its `starts`, skipping chunks that have none."""
    edges = lookup_join(packed, starts.select("pack").distinct(), "pack", "left_semi")
    combined = union_all([edges, starts.withColumnRenamed("node", "a")])
    schema = "node string, label string, distance bigint"
    return _select_nearest_seed(
        combined.groupBy("pack").applyInArrow(_relax_chunk_edges, schema)
    )


def _partition_by_locality(edges: DataFrame, pack_edges: int) -> DataFrame:
    """Assign each edge a chunk id (`pack`) so that paths rarely cross chunk boundaries.

    The fully contracted graph is sorted in breadth-first order, and each node is then ordered under
    the leaders it was merged into.
    """
    (*leader_maps, leaders), contracted = _contract(edges, pack_edges)
    roots = leaders.filter("node = component").selectExpr(
        "node", "node AS label", "0L AS distance", "0 AS pack"
    )
    paths = _search(contracted.selectExpr("*", "0 AS pack"), roots).selectExpr(
        "node", "array(label, lpad(string(distance), 19, '0'), node) AS path"
    )
    for leader_map in reversed(leader_maps):
        leader_paths = lookup_join(
            leader_map, paths.toDF("component", "path"), "component", "left"
        )
        path = "coalesce(path, array(component)) || array(node) AS path"
        paths = materialize(leader_paths.selectExpr("node", path))
    edges_with_paths = materialize(lookup_join(edges, paths.toDF("a", "path"), "a"))
    numbered, _ = assign_row_numbers(edges_with_paths, ["path", "b"], "no")
    return numbered.selectExpr("a", "b", f"no DIV {pack_edges} AS pack")


def nearest_seeds(
    edges: DataFrame, seeds: DataFrame, pack_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the `distance` and `label` of the nearest seed for each reachable `node`.

    `seeds` has `node` and `label`, and ties go to the smallest label. Nodes must be strings, and
    isolated nodes are omitted.

    Each pass traverses whole chunks, regardless of hop count. Between passes only boundary nodes
    (shared by several chunks) are kept, and only chunks with an improved one are searched again.
    """
    edges, edge_count = materialize_counted(_normalize_edges(edges))
    is_single_chunk = edge_count < pack_edges
    chunked = (
        edges.selectExpr("*", "0L AS pack")
        if is_single_chunk
        else _partition_by_locality(edges, pack_edges)
    )
    node_chunks = materialize(
        chunked.selectExpr("explode(array(a, b)) AS node", "pack").distinct()
    )
    boundary, active_count = materialize_counted(
        node_chunks.groupBy("node").count().filter("count > 1")
    )
    best = frontier = materialize(seeds.selectExpr("node", "label", "0L AS distance"))
    while active_count:
        candidates = _search(chunked, lookup_join(node_chunks, frontier, "node")).join(
            boundary, "node", "left_semi"
        )
        previous = best.selectExpr("node", "struct(distance, label) AS held")
        frontier, active_count = materialize_counted(
            lookup_join(
                candidates,
                previous,
                "node",
                "left_anti",
                "held <= struct(distance, label)",
            )
        )
        best = materialize(_select_nearest_seed(best.union(frontier)))
    return _search(chunked, lookup_join(node_chunks, best, "node"))
