"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from ordermill.llm.corpus import stage
from ordermill.operators.joins import skew_aware_join
from ordermill.sources.scratch import tidying


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its connected component.

    `edges` must have two integer columns. Root nodes are omitted from the result. A node's parent
    is its smallest neighbour with a lower id. Each iteration links the node to its grandparent
    (pointer jumping) and links its other lower neighbours to its parent, until every component is
    a star. This halves path lengths, and no task has to hold an entire component in memory.
    """
    src, dst = edges.columns
    endpoints = (greatest(src, dst).alias("node"), least(src, dst).alias("lower"))
    with tidying() as keep_only:
        edges = stage(
            edges.filter(col(src) != col(dst)).select(*endpoints).distinct(), "edges"
        )
        while True:
            edges = _compress_paths(edges)
            keep_only(edges)
            if not edges.filter("moved").count():
                return edges.select("node", col("lower").alias("root"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Run one path compression pass on (`node`, `lower`) edges, flagging changes as `moved`."""
    parents = stage(
        edges.groupBy("node").agg(F.min("lower").alias("parent")), "parents"
    )
    compressed = skew_aware_join(
        parents, parents.toDF("parent", "grandparent"), "parent", "left"
    ).select(
        "node",
        coalesce("grandparent", "parent").alias("lower"),
        col("grandparent").isNotNull().alias("moved"),
    )
    non_parents = skew_aware_join(edges, parents, "node").filter(
        col("lower") != col("parent")
    )
    return stage(
        compressed.union(non_parents.select("lower", "parent", lit(True)).distinct()),
        "edges",
    )
