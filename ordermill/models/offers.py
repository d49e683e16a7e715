"""Recommend products that each customer has not yet purchased.

Most products sell only locally, so global popularity misses what a customer can and will buy.
Customers are therefore clustered into communities that buy the same niche products, using label
propagation over the purchases, and are offered their community's most popular products. All steps
are linear in the number of purchases, with no customer-customer or customer-product cross join.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
)

from ordermill.functions.dates import current_day, start_of_day
from ordermill.operators.joins import skew_aware_join, prepare_repeated_join
from ordermill.operators.numbering import add_sequential_ids
from ordermill.plans import model
from ordermill.sources import Source, Tables, open_tables
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count of customers that smooths community popularity towards global popularity.
PRIOR_CUSTOMERS = 5

# Votes are scaled to integers by this factor, so their sums do not depend on task order.
VOTE_PARTS = 1_000_000

# Maximum number of ranking entries that a single row explodes into.
RANKS_PER_ROW = 10_000

# Number of top entries per ranking collected into a single row. Few customers need more.
SHORTLIST = 100

# Joins the purchases to a table that has one row per customer, or per product.
Joiner = Callable[[DataFrame], DataFrame]


def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date | None = None,
    offers: int = 5,
    max_passes: int = 3,
) -> DataFrame:
    """Return each customer's top products among those that only others bought before `cutoff`.

    `cutoff` defaults to today. `score` is the smoothed share of the customer's community that
    bought the product. Label propagation runs until convergence, or stops after `max_passes` and
    logs how many customers were last reassigned. Everyone gets a community and offers either way.
    """
    if max_passes < 1:
        raise ValueError("max_passes has to be at least 1")
    cutoff = cutoff or current_day(spark)
    purchases = materialize(
        _get_distinct_purchases(open_tables(spark, source), cutoff), "purchases"
    )
    num_customers = purchases.select("cust_id").distinct().count()
    shares = purchases.groupBy("product_id").agg(
        (count("*") / max(num_customers, 1)).alias("share")
    )
    shares = materialize(shares, "buyer-shares")

    join_on_customer = prepare_repeated_join(
        purchases, "cust_id", spread_by="product_id"
    )
    join_on_product = prepare_repeated_join(
        purchases, "product_id", spread_by="cust_id"
    )
    members = _detect_communities(join_on_customer, join_on_product, shares, max_passes)
    rankings = _rank_products(
        purchases, _count_buyers_by_community(join_on_customer, members), shares
    )

    sizes = materialize(
        members.groupBy("community").agg(count("*").alias("size")), "sizes"
    )
    fits_shortlist = col("tried") + offers <= SHORTLIST
    score_window = Window.partitionBy("cust_id").orderBy(desc("score"), "product_id")
    return (
        _generate_top_ranked_candidates(
            join_on_customer, members.filter(fits_shortlist), sizes, rankings, offers
        )
        .unionByName(
            _generate_candidates(
                join_on_customer,
                members.filter(~fits_shortlist),
                sizes,
                rankings,
                offers,
            )
        )
        .withColumn("place", F.row_number().over(score_window))
        .filter(col("place") <= offers)
        .select("cust_id", "place", "product_id", "score")
    )


def _get_distinct_purchases(db: Tables, cutoff: date) -> DataFrame:
    """Return the distinct pairs of known customer and known product ordered before `cutoff`."""
    past_orders = db["delivery_orders"].filter(col("order_date") < start_of_day(cutoff))
    orders = model.filter_by_known_customers(db, past_orders).select(
        "order_id", "cust_id"
    )
    lines = model.get_lines_with_known_products(db)
    purchases = skew_aware_join(
        lines, orders, "order_id", skew_from=db["order_details"]
    )
    return purchases.select("cust_id", "product_id").distinct()


def _detect_communities(
    join_on_customer: Joiner,
    join_on_product: Joiner,
    shares: DataFrame,
    max_passes: int,
) -> DataFrame:
    """Return each customer's `community` and number of distinct products purchased (`tried`).

    Each customer's initial label is their rarest product. In each pass, a product takes the most
    common label among its buyers, and a customer takes the label their products vote for. A
    product's vote is weighted by its rarity and by the share of its buyers with that label.
    """
    initial_label = min_by("product_id", struct("share", "product_id")).alias(
        "community"
    )
    members = join_on_product(shares).groupBy("cust_id").agg(initial_label)
    members = materialize(members, "communities")
    vote = ceil(-F.log("share") * col("agreement") * VOTE_PARTS).alias("vote")
    for _ in range(max_passes):
        previous_members = members
        votes = (
            _count_buyers_by_community(join_on_customer, members)
            .groupBy("product_id")
            .agg(
                max_by("community", struct("buyers", "community")).alias("community"),
                (F.max("buyers") / F.sum("buyers")).alias("agreement"),
            )
            .join(shares, "product_id")
            .select("product_id", "community", vote)
        )
        members = materialize(
            join_on_product(votes)
            .groupBy("cust_id", "community")
            .agg(F.sum("vote").alias("votes"), count("*").alias("products"))
            .groupBy("cust_id")
            .agg(
                max_by("community", struct("votes", "community")).alias("community"),
                F.sum("products").alias("tried"),
            ),
            "communities",
        )
        num_reassigned = members.join(
            previous_members, ["cust_id", "community"], "anti"
        ).count()
        if not num_reassigned:
            return members
    log.warning(
        "%d customers still changed their community in pass %d",
        num_reassigned,
        max_passes,
    )
    return members


def _count_buyers_by_community(
    join_on_customer: Joiner, members: DataFrame
) -> DataFrame:
    joined = join_on_customer(members.select("cust_id", "community"))
    return joined.groupBy("community", "product_id").agg(count("*").alias("buyers"))


def _rank_products(
    purchases: DataFrame, buyer_counts: DataFrame, shares: DataFrame
) -> DataFrame:
    """Assign consecutive `rank` values to each community's products, most popular first.

    The null community is the global fallback, which ranks all products by their prior weight alone.
    """
    weight = coalesce("buyers", lit(0)) + PRIOR_CUSTOMERS * col("share")
    entries = skew_aware_join(buyer_counts, shares, "product_id", skew_from=purchases)
    entries = entries.unionByName(shares, allowMissingColumns=True)
    entries = entries.select("community", "product_id", (-weight).alias("cost"))
    return add_sequential_ids(entries, "rank", ["community", "cost", "product_id"])


def _generate_top_ranked_candidates(
    join_on_customer: Joiner,
    members: DataFrame,
    sizes: DataFrame,
    rankings: DataFrame,
    offers: int,
) -> DataFrame:
    """Fast path of `_generate_candidates` for customers who need only the top of each ranking.

    Their purchases fit in a single row, so their candidates are filtered without a shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("community").orderBy("rank"))
    entries = sort_array(collect_list(struct("rank", "product_id", "cost")))
    columns = [col("entries")[name].alias(name) for name in ("product_id", "cost")]
    shortlists = materialize(
        rankings.withColumn("place", row_number)
        .filter(col("place") <= SHORTLIST)
        .groupBy("community")
        .agg(entries.alias("entries"))
        .select("community", struct(*columns).alias("own")),
        "shortlists",
    )
    global_shortlist = shortlists.filter(isnull("community")).select("own").scalar()
    baskets = (
        join_on_customer(members.select("cust_id", "community"))
        .groupBy("cust_id", "community")
        .agg(collect_list("product_id").alias("bought"))
    )

    def get_top_products(shortlist: Column) -> Column:
        return F.slice(shortlist["product_id"], 1, size("bought") + max(offers, 0))

    def get_cost(shortlist: Column) -> Column:
        position = array_position(shortlist["product_id"], col("product_id"))
        return get(shortlist["cost"], position.cast("int") - 1)

    candidates = array_except(
        concat(get_top_products(col("own")), get_top_products(global_shortlist)),
        "bought",
    )
    return (
        skew_aware_join(
            baskets, shortlists.join(sizes, "community"), "community", skew_from=members
        )
        .withColumn("product_id", explode(candidates))
        .select(
            "cust_id",
            "product_id",
            _score(least(get_cost(col("own")), get_cost(global_shortlist))),
        )
    )


def _generate_candidates(
    join_on_customer: Joiner,
    members: DataFrame,
    sizes: DataFrame,
    rankings: DataFrame,
    offers: int,
) -> DataFrame:
    """Return scored, unpurchased candidates guaranteed to include each customer's top products.

    For a customer who bought n products, these are within the first n + `offers` of a ranking. That
    range is chunked before it is exploded, because the guest account has bought nearly everything.
    """
    rank_ranges = rankings.groupBy("community").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    rank_ranges = materialize(rank_ranges, "spans")
    rank_range = struct("first", "last")
    global_range = rank_ranges.filter(isnull("community")).select(rank_range).scalar()
    both_ranges = inline(array(rank_range, global_range))
    communities = sizes.join(rank_ranges, "community").select(
        "community", "size", both_ranges
    )
    end = least("last", col("first") + col("tried") + offers - 1)
    chunks = (
        skew_aware_join(members, communities, "community")
        .withColumn("end", end)
        .withColumn("start", explode(sequence("first", "end", lit(RANKS_PER_ROW))))
        .repartition("cust_id", "start")
    )
    ranks = sequence("start", least("end", col("start") + RANKS_PER_ROW - 1))
    candidate_ranks = chunks.select("cust_id", "size", explode(ranks).alias("rank"))
    return (
        skew_aware_join(candidate_ranks, rankings.drop("community"), "rank")
        .select("cust_id", "product_id", _score(col("cost")))
        .groupBy("cust_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(
            join_on_customer(members.select("cust_id")),
            ["cust_id", "product_id"],
            "anti",
        )
    )


def _score(cost: Column) -> Column:
    return (-cost / (col("size") + PRIOR_CUSTOMERS)).alias("score")
