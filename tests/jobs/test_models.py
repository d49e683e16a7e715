"""Tests that the models beat baselines on held-out orders, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ordermill import snapshot
from ordermill.models import lateness, offers, segments
from ordermill.snapshot import FORECAST_START, TRAINING_END
from ordermill.sources import open_tables
from ordermill.sources.tables import overlay_tables
from tests.support import (
    to_multiset,
    order_line,
    order,
    person,
    product,
    run_sql,
    values,
    write_source,
)

PURCHASES = """
    SELECT DISTINCT cust_id, product_id, order_date >= '2024-07-01' AS later
    FROM delivery_orders JOIN customers USING (cust_id)
    JOIN order_details USING (order_id) JOIN products USING (product_id)
    WHERE order_date IS NOT NULL
"""


def purchases(source) -> tuple[dict, dict]:
    """Split each customer's purchased products into train (before the cutoff) and holdout sets."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for cust_id, product_id, is_holdout in run_sql(source, PURCHASES)[1]:
        (holdout_purchases if is_holdout else train_purchases)[cust_id].add(product_id)
    return train_purchases, holdout_purchases


def assert_valid_recommendations(rows, train_purchases) -> None:
    candidates = set().union(*train_purchases.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.place):
        rows_by_customer[row.cust_id].append(row)
    assert set(rows_by_customer) <= set(train_purchases)
    for cust_id, purchased in train_purchases.items():
        customer_rows, unpurchased = rows_by_customer[cust_id], candidates - purchased
        assert [row.place for row in customer_rows] == list(
            range(1, min(5, len(unpurchased)) + 1)
        )
        assert len({row.product_id for row in customer_rows} & unpurchased) == len(
            customer_rows
        )
        assert [row.score for row in customer_rows] == sorted(
            (row.score for row in customer_rows), reverse=True
        )


def test_lateness_model_beats_baseline_and_saved_model_reproduces_scores(
    spark, medium_source, tmp_path
):
    scored = lateness.predict_late_delivery(
        spark, medium_source, tmp_path, cutoff=TRAINING_END
    )
    is_late, scores = map(np.array, zip(*scored.dropna().drop("order_id").collect()))
    assert (scores[is_late][:, None] > scores[~is_late]).mean() > 0.75
    assert ((scores - is_late) ** 2).mean() < 0.85 * is_late.var()

    db = open_tables(spark, medium_source)
    undelivered = db["delivery_orders"].withColumn(
        "exec_date", lit(None).cast("timestamp_ntz")
    )
    unlabeled_db = overlay_tables(db, {"delivery_orders": undelivered})
    rescored = lateness.score_late_delivery(
        spark, unlabeled_db, tmp_path, since=TRAINING_END
    )
    assert to_multiset(rescored.drop("is_late")) == to_multiset(scored.drop("is_late"))


def test_holdout_labels_do_not_leak_into_lateness_scores(cluster, odd_source):
    db = open_tables(cluster, odd_source)
    masked_exec_date = when(col("order_date") < "2024-07-01", col("exec_date"))
    masked_db = overlay_tables(
        db,
        {
            "delivery_orders": db["delivery_orders"].withColumn(
                "exec_date", masked_exec_date
            )
        },
    )
    scores, masked_scores = (
        dict(snapshot.predict_late_delivery(cluster, tables).drop("is_late").collect())
        for tables in (db, masked_db)
    )
    holdout_sql = "FROM delivery_orders WHERE order_date >= '2024-07-01' AND delivery_date IS NOT NULL"
    assert set(scores) == {row[0] for row in run_sql(odd_source, holdout_sql)[1]}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores == masked_scores


def test_lateness_falls_back_to_base_rate_without_late_examples(spark, tmp_path):
    history = [order(n, "2024-01-01", "2024-01-02", "2024-01-02") for n in range(8)]
    new_order = order(9, "2024-07-01", "2024-07-02")
    source = write_source(tmp_path, delivery_orders=[*history, new_order])
    (row,) = snapshot.predict_late_delivery(spark, source).collect()
    assert tuple(row) == (9, None, pytest.approx(0.1))


def test_lateness_scores_reflect_courier_late_rate(spark, tmp_path):
    def make_delivered_order(index, courier):
        is_late = (index % 10 != 0) if courier == 1 else (index % 10 == 0)
        delivered_at = "2024-01-03" if is_late else "2024-01-02"
        return order(
            courier * 1000 + index,
            "2024-01-01",
            "2024-01-02",
            delivered_at,
            emp_id=courier,
        )

    history = [
        make_delivered_order(index, courier)
        for courier in (1, 2)
        for index in range(200)
    ]
    new_orders = [
        order(courier, "2024-07-01", "2024-07-02", emp_id=courier)
        for courier in (1, 2, 3)
    ]
    source = write_source(tmp_path, delivery_orders=history + new_orders)
    scores = dict(
        snapshot.predict_late_delivery(spark, source).drop("is_late").collect()
    )
    assert scores == pytest.approx({1: 0.9, 2: 0.1, 3: 0.5}, abs=0.05)


def test_recommendations_beat_popularity_baseline(spark, medium_source):
    train_purchases, holdout_purchases = purchases(medium_source)
    rows = snapshot.recommend_products(spark, medium_source).collect()
    assert_valid_recommendations(rows, train_purchases)

    buyer_counts = Counter(
        item for purchased in train_purchases.values() for item in purchased
    )
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout_purchases[cust_id]
            & set([item for item in popular_items if item not in purchased][:5])
        )
        for cust_id, purchased in train_purchases.items()
    )
    assert (
        sum(row.product_id in holdout_purchases[row.cust_id] for row in rows)
        > 1.1 * baseline_hits
    )


def test_recommends_remaining_products_when_few_are_unpurchased(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(offers, "RANKS_PER_ROW", 4)
    items_by_customer = {1: range(30), 2: range(28), 3: range(20), 4: [29], 5: []}
    source = write_source(
        tmp_path,
        products=[product(n) for n in range(31)],
        customers=[person(cust_id=n) for n in items_by_customer],
        delivery_orders=[order(n, "2024-01-01", cust_id=n) for n in items_by_customer]
        + [order(9, "2024-07-01", cust_id=5)],
        order_details=[
            order_line(n, item)
            for n, items in items_by_customer.items()
            for item in items
        ]
        + [order_line(9, 30)],
    )
    assert_valid_recommendations(
        snapshot.recommend_products(spark, source).collect(), purchases(source)[0]
    )


def test_shortlist_recommendations_match_full_ranking(
    cluster, small_source, monkeypatch
):
    def get_recommendations(shortlist_size: int):
        monkeypatch.setattr(offers, "SHORTLIST", shortlist_size)
        return to_multiset(
            offers.recommend_products(cluster, small_source, max_passes=1)
        )

    monkeypatch.setattr(offers, "RANKS_PER_ROW", 4)
    assert get_recommendations(20) == get_recommendations(0) != to_multiset([])


def test_recommendations_are_valid_on_edge_case_data(cluster, odd_source):
    recommendations = snapshot.recommend_products(cluster, odd_source).collect()
    assert_valid_recommendations(recommendations, purchases(odd_source)[0])


@pytest.mark.parametrize("source", ["medium_source", "odd_source"])
def test_forecast_covers_all_areas_and_ignores_future_orders(request, spark, source):
    source_dir = request.getfixturevalue(source)
    orders_sql = """SELECT area, order_date::DATE FROM delivery_orders LEFT JOIN locations
                USING (location_id) WHERE order_date IS NOT NULL"""
    orders = run_sql(source_dir, orders_sql)[1]
    train_counts = Counter(area for area, day in orders if day < FORECAST_START)
    forecast = snapshot.forecast_daily_orders(spark, source_dir)
    rows = forecast.collect()
    actual_counts = Counter(orders)
    assert Counter(area for area, _ in {row[:2] for row in rows}) == dict.fromkeys(
        train_counts, 28
    )
    assert all(
        row.actual_orders == actual_counts[row[:2]] and row.forecast_orders >= 0
        for row in rows
    )

    db = open_tables(spark, source_dir)
    train_orders = db["delivery_orders"].filter(col("order_date") < str(FORECAST_START))
    train_only_forecast = snapshot.forecast_daily_orders(
        spark, overlay_tables(db, {"delivery_orders": train_orders})
    )
    assert to_multiset(train_only_forecast.drop("actual_orders")) == to_multiset(
        forecast.drop("actual_orders")
    )

    if source == "medium_source":
        train_days = (FORECAST_START - min(day for _, day in orders)).days
        baseline_sse = sum(
            (row.actual_orders - train_counts[row.area] / train_days) ** 2
            for row in rows
        )
        assert (
            sum((row.actual_orders - row.forecast_orders) ** 2 for row in rows)
            < 0.95 * baseline_sse
        )


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    days = [FORECAST_START + timedelta(offset) for offset in range(-140, 28)]
    order_specs = [
        (day, location_id)
        for day in days
        for location_id in (1, 1, None) * (5 if day.weekday() >= 5 else 2)
    ]
    source = write_source(
        tmp_path,
        locations=[{"location_id": 1, "area": "Центр"}],
        delivery_orders=[
            order(n, str(day), location_id=location_id)
            for n, (day, location_id) in enumerate(order_specs)
        ],
    )
    rows = snapshot.forecast_daily_orders(spark, source).collect()
    assert len(rows) == 56
    assert all(
        row.forecast_orders == pytest.approx(row.actual_orders, rel=0.06)
        for row in rows
    )


@pytest.mark.parametrize("source", ["medium_source", "odd_source"])
def test_segments_are_compact_and_assigned_by_nearest_centroid(request, spark, source):
    source_dir = request.getfixturevalue(source)
    predicates = [f"category_id = {key}" for key in (1, 2, 3, 4)] + [
        "(category_id <= 4) IS NOT TRUE"
    ]
    share_exprs = ", ".join(
        f"count(*) FILTER ({predicate}) / count(*)" for predicate in predicates
    )
    features_sql = f"""SELECT cust_id, {share_exprs} FROM delivery_orders JOIN customers USING (cust_id)
                JOIN order_details USING (order_id) JOIN products USING (product_id) GROUP BY 1"""
    rows = segments.segment_customers(spark, source_dir).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        run_sql(source_dir, features_sql)[1]
    )

    features = np.array([row[1:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_distances.sum()
        <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("mixes", [2, 5, 6])
def test_no_empty_segments_with_few_similar_feature_vectors(spark, tmp_path, mixes):
    pizza_counts = [1, 200, 201, 202, 203, 204][:mixes]
    source = write_source(
        tmp_path,
        products=[product(1), product(2, category_id=None)],
        customers=[person(cust_id=n) for n in pizza_counts],
        delivery_orders=[order(n, cust_id=n) for n in pizza_counts],
        order_details=[
            row
            for n in pizza_counts
            for row in [order_line(n, 2), *[order_line(n, 1)] * n]
        ],
    )
    labels = values(segments.segment_customers(spark, source), "segment")
    assert set(labels) == set(range(min(mixes, 5)))


@pytest.mark.parametrize(
    "job",
    [
        snapshot.predict_late_delivery,
        snapshot.recommend_products,
        snapshot.forecast_daily_orders,
        segments.segment_customers,
    ],
)
def test_empty_source_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()


def test_logs_non_convergence_at_max_passes(spark, small_source, caplog):
    segments.segment_customers(spark, small_source, max_passes=1)
    offers.recommend_products(spark, small_source, max_passes=1)
    assert (
        "used all its 1 passes" in caplog.text
        and "still changed their community" in caplog.text
    )
