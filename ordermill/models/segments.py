"""Segment customers by the mix of product categories they order."""

import logging
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from ordermill import domain
from ordermill.errors import ConfigurationError
from ordermill.plans import model
from ordermill.sources import Source, Tables, open_tables
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)

CATEGORY_SHARES = {
    "pizza_share": domain.PIZZA_ID,
    "dessert_share": domain.DESSERT_ID,
    "drink_share": domain.DRINK_ID,
    "roll_share": domain.ROLL_ID,
}
SHARE_COLUMNS = (*CATEGORY_SHARES, "other_share")

MAX_STARTS = 20


def segment_customers(
    spark: SparkSession, source: Source, *, segments: int = 5, max_passes: int = 50
) -> DataFrame:
    """Return each customer's segment and shares of pizza, dessert, drink, roll and other lines.

    Many customers have the same category mix, so k-means runs on the distinct mixes, weighted by
    customer count. It stops on convergence, or with a logged warning after `max_passes`.
    Segments are numbered in descending order of pizza share.
    """
    customers = materialize(
        _compute_category_shares(open_tables(spark, source)), "category-shares"
    )
    mixes = materialize(
        customers.groupBy(*SHARE_COLUMNS).agg(count("*").alias("customers")), "mixes"
    )
    centroids = sorted(_fit_centroids(mixes, segments, max_passes), reverse=True)
    return customers.withColumn("segment", _nearest_centroid(centroids))


def _compute_category_shares(db: Tables) -> DataFrame:
    """Compute category shares, aggregating by order and then customer to keep joins one-to-one."""
    conditions = {
        name: col("category_id") == category_id
        for name, category_id in CATEGORY_SHARES.items()
    }
    conditions["other_share"] = (
        ~col("category_id").isin(*CATEGORY_SHARES.values()).eqNullSafe(True)
    )
    categories = db["products"].select("product_id", "category_id")
    total_lines = reduce(add, map(col, SHARE_COLUMNS))
    return (
        model.with_products(db, db["order_details"], categories)
        .groupBy("order_id")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .join(db["delivery_orders"], "order_id")
        .groupBy("cust_id")
        .agg(*[F.sum(name).alias(name) for name in SHARE_COLUMNS])
        .join(db["customers"], "cust_id")
        .select(
            "cust_id",
            *[(col(name) / total_lines).alias(name) for name in SHARE_COLUMNS],
        )
    )


def _fit_centroids(
    mixes: DataFrame, segments: int, max_passes: int
) -> list[list[float]]:
    """Fit centroids with no empty clusters, or return the mixes if there are at most `segments`."""
    sample = mixes.select(*SHARE_COLUMNS).take(segments + 1)
    if len(sample) <= segments:
        return [list(mix) for mix in sample]

    points = mixes.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features"), "customers"
    )
    kmeans = KMeans(k=segments, weightCol="customers", maxIter=max_passes, tol=2e-3)
    # k-means can leave a cluster empty. Random initialization from distinct mixes rarely does.
    for seed in range(MAX_STARTS):
        fitted = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(points)
        )
        if all(fitted.summary.clusterSizes):
            if fitted.summary.numIter >= max_passes:
                log.warning(
                    "k-means used all its %d passes and may not have settled",
                    max_passes,
                )
            return [centroid.tolist() for centroid in fitted.clusterCenters()]
    raise ConfigurationError(
        f"the customers' mixes are too alike for {segments} segments"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to a row's category shares."""
    distances = [
        reduce(
            add,
            [(col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, centroid)],
        )
        for centroid in centroids
    ]
    distances = array(*distances).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
