"""Tests that sketch-based estimates stay within their error bounds."""

from math import ceil, floor

import pytest
from pyspark.sql.functions import col, when

from ordermill.plans import estimates, estimates_sql
from tests.support import to_multiset, run_sql

SOURCES = ["medium_source", "odd_source", "empty_source"]


@pytest.mark.parametrize("source", SOURCES)
def test_approx_customer_counts_are_within_tolerance(request, cluster, source):
    source_dir = request.getfixturevalue(source)
    exact_counts = {
        row[:3]: row[3]
        for row in run_sql(source_dir, estimates_sql.EXACT_CUSTOMERS_BY_AREA)[1]
    }
    rows = estimates.approx_customers_by_area(cluster, source_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(exact_counts)
    for row in rows:
        assert row.approx_customers == pytest.approx(
            exact_counts[row[:3]], rel=0.03, abs=1
        )


@pytest.mark.parametrize("source", SOURCES)
def test_approx_quantiles_are_within_rank_error(request, cluster, source):
    source_dir = request.getfixturevalue(source)
    times_by_area = dict(run_sql(source_dir, estimates_sql.SORTED_DELIVERY_TIMES)[1])
    rows = estimates.approx_delivery_times(cluster, source_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (area, len(times)) for area, times in times_by_area.items()
    )
    for row in rows:
        times, n = times_by_area[row.area], row.deliveries
        for name, q in estimates.QUANTILES.items():
            min_rank = max(1, floor((q - 0.002) * n))
            max_rank = min(n, ceil((q + 0.002) * n))
            assert times[min_rank - 1] <= row[name] <= times[max_rank - 1]


def test_approx_best_sellers_finds_heavy_hitter_and_excludes_product_below_threshold(
    spark,
):
    row_id = col("id")
    product_id = (
        when(row_id % 100 == 0, -1).when(row_id >= 99_000, -2).otherwise(row_id)
    )
    lines = spark.range(0, 100_000, numPartitions=7).select(
        product_id.alias("product_id")
    )
    best_sellers = estimates.approx_best_sellers(spark, {"order_details": lines})
    assert to_multiset(best_sellers) == to_multiset([(-1, 1000, 100_000)])
