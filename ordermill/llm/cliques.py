"""Find cliques of near-duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so sets within half the maximum distance of a
common centroid all match each other. This takes only one comparison per set.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
)

from ordermill.llm.corpus import stage
from ordermill.operators.joins import skew_aware_join


def find_cliques(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find sets in each candidate group (`crowd`) guaranteed to meet the threshold pairwise.

    Each input row has a `node` id, set `size`, duplicate count (`copies`) and `shingles`; shingles
    unique to one set may be omitted. Returns one row per clique member with its `node`, the
    clique's minimum node as `root`, and the total `copies` of all other members as `links`. Sets
    omitted from the result may still have matches.
    """
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    cutoff = (1 + threshold) / 2
    size_sum = col("size") + size("centre")
    is_member = (
        overlap * (cutoff.numerator + cutoff.denominator) >= size_sum * cutoff.numerator
    )
    near_centroid = skew_aware_join(sets, _compute_centroids(sets), "crowd").filter(
        is_member
    )
    members = stage(near_centroid.select("crowd", "node", "copies"), "clique-members")
    cliques = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    links = (col("rows") - col("copies")).alias("links")
    return stage(
        skew_aware_join(members, cliques, "crowd").select("node", "root", links),
        "cliques",
    )


def _compute_centroids(sets: DataFrame) -> DataFrame:
    """Compute each group's centroid: the shingles present in a majority of its sets.

    A centroid is always smaller than twice the group's mean set size.
    """
    shingle_counts = (
        sets.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .agg(count("*").alias("votes"))
    )
    group_sizes = sets.groupBy("crowd").agg(count("*").alias("voters"))
    centroids = (
        skew_aware_join(
            shingle_counts, group_sizes, "crowd", skew_from=sets, spread_by="shingle"
        )
        .filter(2 * col("votes") > col("voters"))
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("centre"))
    )
    return stage(centroids, "centres")
