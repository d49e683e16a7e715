"""Traversals of parent-child hierarchies that may contain dangling references and cycles.

Both traversals use pointer doubling: each iteration doubles the distance to the ancestor that a
node points to, so the number of iterations is logarithmic in the depth. The state always has one
row per node; the transitive closure is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from ordermill.operators.joins import skew_aware_join
from ordermill.sources.scratch import materialize, tidying

HEADED = "headed"
BROKEN = "broken"
LOOP = "loop"


def find_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Find the root of each node, returning the key, `status`, `top_id` and `depth`.

    The status is 'headed' if the ancestor path ends at a node with a null parent, and 'broken' if
    it ends at a node whose parent does not exist. That node is `top_id`, `depth` steps away. A path
    that enters a cycle has status 'loop', a null depth and the cycle's smallest key as `top_id`.
    """
    reaches_cycle = col("status").isNull()
    return _traverse_hierarchy(nodes, key, parent, measures=()).select(
        col("node").alias(key),
        coalesce("status", lit(LOOP)).alias("status"),
        when(reaches_cycle, col("loop")).otherwise(col("last")).alias("top_id"),
        when(~reaches_cycle, col("depth")).cast("int").alias("depth"),
    )


def compute_subtree_totals(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Sum non-null measures over each node and its descendants, counting each node once.

    Nodes in a cycle are all descendants of each other, so each gets its connected component's total.
    """
    state = _traverse_hierarchy(nodes, key, parent, measures)
    component_totals = (
        state.filter(col("status").isNull())
        .groupBy("loop")
        .agg(*[F.sum(f"own_{name}").alias(name) for name in measures])
    )
    node = col("node").alias(key)
    in_cycle = col("status").isNull() & col("reached")
    cycle_totals = skew_aware_join(
        state.filter(in_cycle).select(node, "loop"), component_totals, "loop"
    )
    tree_totals = state.filter(~in_cycle).select(
        node, *[col(f"sum_{n}").alias(n) for n in measures]
    )
    return tree_totals.unionByName(cycle_totals.drop("loop"))


def _traverse_hierarchy(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Double the stride until every ancestor path has terminated or is known to enter a cycle.

    Each row describes a segment, the first `stride` nodes of its path: the final node (`last`), its
    `depth`, the minimum key (`lowest`) and the next node (`ahead`). `status` is null until the path
    terminates.

    If no path terminates in an iteration, none will later, since a longer path would contain one
    of the current length. If the next segment's minimum key (`loop`) is also unchanged for all
    nodes, each of those segments contains its cycle's minimum key and no smaller one.
    """
    initial_state = nodes.select(
        *[col(key).alias(name) for name in ("node", "last", "lowest")],
        col(parent).alias("ahead"),
        when(col(parent).isNull(), HEADED).alias("status"),
        lit(0).cast("long").alias("depth"),
        lit(None).cast(nodes.schema[key].dataType).alias("loop"),
        *[
            col(name).alias(f"{prefix}_{name}")
            for name in measures
            for prefix in ("own", "sum")
        ],
    )
    with tidying() as keep_only:
        state, stride = materialize(initial_state, "hierarchy"), 1
        while True:
            next_state = _jump(state, stride)
            if measures:
                next_state = _add_descendant_sums(next_state, state, measures)
            state = materialize(next_state, "hierarchy")
            keep_only(state)
            changed_count, active_count = state.agg(
                count_if("moved"), count("ahead")
            ).first()
            if not changed_count or not active_count:
                return state
            stride *= 2


def _jump(state: DataFrame, stride: int) -> DataFrame:
    """Extend each active path with the segment that starts at its `ahead` node."""
    segments = state.select(
        col("node").alias("ahead"),
        struct("last", "lowest", "ahead", "status", "depth").alias("next"),
    )
    next_segment = col("next")
    was_active = col("ahead").isNotNull()
    is_active = next_segment["ahead"].isNotNull()
    return (
        skew_aware_join(state, segments, "ahead", "left")
        .withColumns(
            {
                "last": coalesce(next_segment["last"], "last"),
                "lowest": least(next_segment["lowest"], "lowest"),
                "ahead": next_segment["ahead"],
                "status": coalesce(
                    "status",
                    next_segment["status"],
                    when(next_segment.isNull(), BROKEN),
                ),
                "depth": coalesce(next_segment["depth"] + stride, "depth"),
                "loop": next_segment["lowest"],
                "moved": was_active
                & ~(is_active & next_segment["lowest"].eqNullSafe(col("loop"))),
            }
        )
        .drop("next")
    )


def _add_descendant_sums(
    next_state: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add to each node the partial sums of its descendants exactly one stride away.

    Sums within a cycle count nodes repeatedly and may overflow; they are replaced at the end.
    """
    descendant_sums = (
        state.filter(col("ahead").isNotNull())
        .groupBy(col("ahead").alias("node"))
        .agg(
            struct(*[try_sum(f"sum_{name}").alias(name) for name in measures]).alias(
                "far"
            )
        )
    )
    deltas = col("far")
    sums = {
        f"sum_{n}": try_add(f"sum_{n}", coalesce(deltas[n], lit(0))) for n in measures
    }
    joined = next_state.join(descendant_sums, "node", "left")
    return joined.withColumns({**sums, "reached": deltas.isNotNull()}).drop("far")
