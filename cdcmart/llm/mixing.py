"""Mix sources to target weights by pivotal sampling, using only built-in DataFrame functions.

A source's target determines the expected number of copies of each of its documents. The integer
part is assigned directly. The fractional part is resolved by pairwise dependent rounding (Deville
and Tillé, 1998; Srinivasan, 2001): mass is randomly transferred between two documents until one is
rounded to a full copy or to zero, and the other carries over to the next step. Each step preserves
the total mass and every document's expected number of copies. The steps form one reduction tree per
source, with its nodes distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cdcmart.llm.columns import (
    with_lookup_fields,
    bind,
    deterministic_uniform,
    unused_column_name,
)
from cdcmart.operators.joins import broadcast_if_small, lookup_join, union_all
from cdcmart.operators.keys import assign_row_numbers
from cdcmart.scratch import materialize, materialize_counted

# Fixed-point scale for fractional copies, so that pivotal steps introduce no rounding error.
_PARTS = 1 << 30


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select(isnull(source_column), source_column).toDF(
        "is_null", "source"
    )
    ranked, _ = assign_row_numbers(
        materialize(sources.distinct()), ["is_null", "source"], "rank"
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[col("rank") % len(cycle)].alias("weight"))


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit."""
    limit = col("source_size") * max_copies
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > limit
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total_size * total_share - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(weight * scale, limit.cast("double"))
            )
        scale = next_scale


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Round either the pending (`open`) entry or `challenger`; add it to `winners` if selected."""
    pending = state["open"]
    total_mass = pending["mass"] + challenger["mass"]
    max_mass = least(pending["whole"], total_mass)
    min_mass = greatest(total_mass - challenger["whole"], lit(0))
    draw = deterministic_uniform(pending["ticket"], challenger["ticket"])
    gains_mass = draw * (max_mass - min_mass) < pending["mass"] - min_mass

    def finalize_entry(entry: Column, mass: Column, carryover: Column) -> Column:
        selected = when(mass > 0, array_append(state["winners"], entry))
        return struct(
            carryover.withField("mass", total_mass - mass).alias("open"),
            selected.otherwise(state["winners"]).alias("winners"),
        )

    def build_next_state(mass: Column) -> Column:
        is_integral = (mass == 0) | (mass == pending["whole"])
        return when(is_integral, finalize_entry(pending, mass, challenger)).otherwise(
            finalize_entry(challenger, total_mass - mass, pending)
        )

    return bind(when(gains_mass, max_mass).otherwise(min_mass), build_next_state)


def _sample_node(entries: Column) -> Column:
    initial_state = struct(
        entries[0].alias("open"), F.slice(entries, 1, 0).alias("winners")
    )
    return aggregate(F.slice(entries, 2, F.size(entries)), initial_state, _pivotal_step)


def _sample_tree(entries: DataFrame, num_nodes: int, fan_in: int) -> DataFrame:
    """Return the entries selected for an extra copy. The widest tree has `num_nodes` leaves."""
    selected_dfs = []
    while True:
        node_result = bind(sort_array(collect_list("entry")), _sample_node)
        level = materialize(
            entries.groupBy("source", "node").agg(node_result.alias("played"))
        )
        selected_dfs.append(
            level.select("source", explode("played.winners").alias("entry"))
        )
        entries = level.selectExpr(
            "source", f"node DIV {fan_in} AS node", "played.open AS entry"
        )
        if num_nodes <= 1:
            break
        num_nodes = -(-num_nodes // fan_in)
    is_root_selected = deterministic_uniform(col("entry.ticket")) * col(
        "entry.whole"
    ) < col("entry.mass")
    return union_all([*selected_dfs, entries.filter(is_root_selected).drop("node")])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's number of `copies`, and its source's `source_size` and `target`.

    A budget of `total_share` times the total document size is allocated across the sources in
    `weights` (`source`, `weight`), with at most `max_copies` per document. Each source deviates
    from its target by less than one document. The result is deterministic for a given `seed`,
    regardless of row order or partitioning. Each tree node holds about `fan_in` documents,
    regardless of source size.

    Null is treated as a regular source. Sources without a weight get no copies, and multiple
    weights for a source are summed. Null or negative sizes count as 0, and documents of size 0 get
    no copies. Rows with the same source and id, including null ids, are counted separately and get
    the same number of `copies`.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    source = struct(col(source_column).alias("name"))
    doc_id = col(id_column)
    doc_sizes = materialize(
        docs.select(source.alias("source"), doc_id.alias("id"), size.alias("size"))
        .groupBy("source", "id")
        .agg(expr("sum(greatest(bigint(size), 0)) AS size"))
    )
    weights = weights.groupBy(expr("struct(source AS name) AS source")).agg(
        expr("sum(double(weight)) AS weight")
    )
    sources, source_count = materialize_counted(
        doc_sizes.groupBy("source")
        .agg(
            expr("sum(size) AS source_size"),
            expr(f"ceil(count(*) / {fan_in}) AS nodes"),
        )
        .join(weights, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    targets = broadcast_if_small(
        _with_targets(sources, total_share, max_copies), source_count
    )
    expected_copies = lookup_join(doc_sizes, targets, "source").withColumns(
        {
            "due": expr("IF(size > 0, target / source_size, 0)"),
            "ticket": xxhash64("source", "id", lit(seed)),
        }
    )
    entries = expected_copies.filter("due % 1 > 0").selectExpr(
        "source",
        "pmod(ticket, nodes) AS node",
        f"struct(ticket, id, size * bigint(due % 1 * {_PARTS}) AS mass, "
        f"size * {_PARTS} AS whole) AS entry",
    )
    selected = _sample_tree(
        entries, sources.agg(F.max("nodes")).first()[0] or 1, fan_in
    )
    copy_counts = expected_copies.join(
        selected.selectExpr("source", "entry.id", "1 AS extra"),
        ["source", "id"],
        "left",
    ).selectExpr(
        "struct(source, id) AS key",
        "source_size",
        "target",
        "int(due) + nvl(extra, 0) AS copies",
    )
    return with_lookup_fields(
        docs,
        struct(source.alias("source"), doc_id.alias("id")),
        copy_counts,
        lambda row: row,
    )


def repeat_rows(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row by the count in `copies_column`, dropping rows where it is 0 or null."""
    temp_column = unused_column_name(df)
    return df.withColumn(
        temp_column, explode(array_repeat(lit(0), copies_column))
    ).drop(temp_column)
