"""Tests that the ML models match the SQL reference, beat their baselines on holdout data, and avoid data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stocktide.learning import queries, sql
from stocktide.learning.departments import predict_departments
from stocktide.learning.forecast import forecast_held_out_weeks
from stocktide.learning.lead_times import predict_recent_lead_times
from stocktide.learning.next_basket import predict_next_reorders
from stocktide.plans.orders import get_numbered_orders, get_order_days
from stocktide.sources.tables import load_table, load_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_dir,
    table,
)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_next_reorders_are_ranked_and_calibrated(data):
    def check(spark, data_dir):
        result = queries.predict_next_reorders(spark, data_dir).toArrow()
        assert_matches_sql(result.drop("probability"), data_dir, sql.EARLIER_PRODUCTS)
        predictions = result.to_pandas()
        assert predictions.probability.between(0, 1).all()
        if data_dir == data.sample:
            assert (
                compute_roc_auc(predictions.bought_again, predictions.probability)
                >= 0.75
            )
            assert predictions.probability.mean() == pytest.approx(
                predictions.bought_again.mean(), abs=0.05
            )

    data.check_each(check)


def test_next_reorders_have_no_leakage_from_holdout_baskets(spark):
    orders, lines = load_tables(
        spark, get_sample_dir("sf0.001"), "grocery_orders", "order_products"
    )
    lines = lines.dropna(subset=["product_id"])
    last_orders = (
        get_numbered_orders(orders)
        .join(lines, "order_id", "left_semi")
        .groupBy("user_id")
        .agg(F.expr("max(struct(order_number, order_id)).order_id AS order_id"))
    )
    is_holdout = F.col("order_id").isin([row.order_id for row in last_orders.collect()])
    masked_lines = lines.withColumn(
        "product_id", F.when(is_holdout, -1).otherwise(F.col("product_id"))
    )
    before, after = (predict_next_reorders(orders, df) for df in (lines, masked_lines))
    assert after.where("bought_again").isEmpty()
    assert_rows_equal(after.drop("bought_again"), before.drop("bought_again"))


def test_forecast_beats_naive_baseline(data):
    def check(spark, data_dir):
        result = queries.demand_forecast(spark, data_dir).toArrow()
        assert_matches_sql(result.drop("forecast_units"), data_dir, sql.HELD_OUT_WEEKS)
        forecasts = result.to_pandas()
        assert (
            np.isfinite(forecasts.forecast_units).all()
            and (forecasts.forecast_units >= 0).all()
        )
        if data_dir == data.sample:
            errors = (
                forecasts[["forecast_units", "naive_units"]]
                .sub(forecasts.actual_units, axis=0)
                .abs()
                .sum()
            )
            assert errors.forecast_units < errors.naive_units

    data.check_each(check)


def test_forecast_has_no_leakage_from_holdout_weeks(spark):
    lines, checkouts = load_tables(
        spark, get_sample_dir("sf0.001"), "order_products", "checkouts"
    )
    before = forecast_held_out_weeks(lines, checkouts)
    holdout_orders = get_order_days(checkouts).where(
        F.col("day") >= before.agg(F.min("week_start")).first()[0]
    )
    after = forecast_held_out_weeks(
        lines.join(holdout_orders, "order_id", "left_anti"), checkouts
    )
    assert after.where("actual_units > 0").isEmpty()
    assert_rows_equal(after.drop("actual_units"), before.drop("actual_units"))


@pytest.mark.parametrize("bulk_day", [20, 100])
def test_forecast_is_robust_to_bulk_order_outlier(spark, bulk_day):
    orders = spark.range(140).selectExpr("id AS order_id")
    checkouts = orders.selectExpr(
        "*",
        "TIMESTAMP_NTZ '2025-01-06 09:00:00' + make_dt_interval(order_id) AS placed_at",
    )
    daily_lines = orders.selectExpr("*", "explode(sequence(1L, 30L)) AS product_id")
    bulk_lines = spark.range(5000).selectExpr(
        f"{bulk_day}L AS order_id", "1L AS product_id"
    )
    forecasts = forecast_held_out_weeks(
        daily_lines.union(bulk_lines), checkouts
    ).toArrow()["forecast_units"]
    assert forecasts.to_pylist() == pytest.approx([7] * 120, abs=1)


def test_forecast_uses_sales_from_sixty_weeks_earlier(spark):
    orders = spark.range(70).selectExpr("id AS order_id")
    checkouts = orders.selectExpr(
        "*",
        "TIMESTAMP_NTZ '2025-01-06 09:00:00' + make_dt_interval(7 * order_id) AS placed_at",
    )
    weekly_lines = orders.selectExpr("*", "explode(sequence(1L, 30L)) AS product_id")
    old_sale = orders.where("order_id = 5").selectExpr("*", "1L AS product_id")
    forecasts = forecast_held_out_weeks(weekly_lines.union(old_sale), checkouts).where(
        "week_ahead = 1"
    )
    forecast_by_product = dict(
        collect_sorted_rows(forecasts.select("product_id", "forecast_units"))
    )
    assert forecast_by_product[1] != forecast_by_product[2] == forecast_by_product[3]


def test_lead_time_predictions_beat_mean_baseline(data):
    def check(spark, data_dir):
        result = queries.predict_lead_time(spark, data_dir).toArrow()
        assert_matches_sql(
            result.drop("predicted_days"), data_dir, sql.RECENT_PURCHASES
        )
        purchases = result.to_pandas()
        assert (
            np.isfinite(purchases.predicted_days).all()
            and (purchases.predicted_days >= 0).all()
        )
        if data_dir == data.sample:
            mae = (
                purchases[["predicted_days", "baseline_days"]]
                .sub(purchases.actual_days, axis=0)
                .abs()
                .mean()
            )
            assert mae.predicted_days <= 0.85 * mae.baseline_days

    data.check_each(check)


def test_lead_time_predictions_ignore_receipts_after_cutoff(spark):
    purchases = load_table(spark, get_sample_dir("sf0.001"), "restock_orders")
    cutoff = purchases.selectExpr("date_sub(max(ordered_on), 56)").first()[0]
    delay = F.when(F.col("received_on") > cutoff, 40).otherwise(0)
    delayed_purchases = purchases.withColumn(
        "received_on", F.date_add("received_on", delay)
    )
    before, after = (
        predict_recent_lead_times(df).drop("actual_days")
        for df in (purchases, delayed_purchases)
    )
    assert_rows_equal(after, before)


def test_department_predictions_have_known_labels_and_valid_confidence(data):
    def check(spark, data_dir):
        result = queries.predict_department(spark, data_dir).toArrow()
        assert_matches_sql(
            result.select(["product_id", "known_department_id"]),
            data_dir,
            sql.KNOWN_DEPARTMENTS,
        )
        products = result.to_pandas()
        assert products.predicted_department_id.isin(
            products.known_department_id.dropna()
        ).all()
        assert products.confidence.between(0, 1).all()

    data.check_each(check)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.4), ("sf0.1", 0.8)])
def test_department_predictions_meet_minimum_accuracy(spark, scale, accuracy):
    labelled = queries.predict_department(spark, get_sample_dir(scale)).where(
        "known_department_id IS NOT NULL"
    )
    assert (
        labelled.selectExpr(
            "avg(INT(predicted_department_id <=> known_department_id))"
        ).first()[0]
        >= accuracy
    )


def test_product_is_classified_without_its_own_label(spark):
    departments = table(spark, "departments", [(1, "tea"), (2, "soap"), (3, "pets")])
    products = [
        (1, "Green Tea", 0, 1),
        (2, "black tea", 0, 1),
        (3, "Mint TEA", 0, 3),
        (4, "Hand Soap", 0, 2),
        (5, "Dish Soap", 0, 2),
        (6, "Olive soap", 0, 99),
        (7, None, 0, 1),
    ]
    predictions = predict_departments(
        departments, table(spark, "products", products)
    ).drop("confidence")
    assert collect_sorted_rows(predictions)[2:] == [
        (3, 3, 1),
        (4, 2, 2),
        (5, 2, 2),
        (6, None, 2),
    ]


def test_demand_clusters_are_compact_and_ordered_by_volume(data):
    def check(spark, data_dir):
        result = queries.product_demand_segments(spark, data_dir).toArrow()
        assert_matches_sql(result.drop("segment"), data_dir, sql.DEMAND_FEATURES)
        products = result.to_pandas()
        assert products.segment.between(0, 4).all()
        if data_dir == data.sample:
            features = products[["log_units", "regularity", "variability"]]
            scaled_features = (features - features.mean()) / features.std(ddof=0)
            centroids = scaled_features.groupby(products.segment).mean()
            distances = (
                (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
            ).sum(axis=2)
            assert len(centroids) == 5 and centroids.log_units.is_monotonic_increasing
            assert (distances.argmin(axis=1) == products.segment).mean() >= 0.95
            assert (
                distances[products.index, products.segment].sum()
                <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
            )

    data.check_each(check)


def compute_expected_substitutes(
    tokens: dict, aisles: dict, baskets: list[tuple]
) -> list[tuple]:
    """Return each product's top five substitutes by scoring every same-aisle pair.

    ``baskets`` holds (order, user, products) tuples.
    """

    def weight(words: set[str], aisle: int) -> float:
        aisles_per_word = (
            [aisles[product] for product in tokens if word in tokens[product]]
            for word in words
        )
        return sum(
            (word_aisles.count(aisle) - 1) / len(word_aisles)
            for word_aisles in aisles_per_word
        )

    cooccurrences = Counter(
        pair for *_, items in baskets for pair in permutations(items, 2)
    )
    user_aisle_counts = defaultdict(Counter)
    switches = Counter()
    for _, user, items in baskets:
        for product in items:
            user_aisle_counts[user, aisles[product]][product] += [
                aisles[other] for other in items
            ].count(aisles[product]) == 1
    for purchase_counts in filter(
        None, (+counts for counts in user_aisle_counts.values())
    ):
        _, top_product = max(
            (count, product) for product, count in purchase_counts.items()
        )
        switches.update(
            pair
            for product in purchase_counts.keys() - {top_product}
            for pair in permutations((top_product, product))
        )

    expected = []
    for product, aisle in aisles.items():
        candidates, total_switches = [], sum(
            switches[product, other] for other in tokens
        )
        for other in (
            other for other in tokens if other != product and aisles[other] == aisle
        ):
            similarity = weight(tokens[product] & tokens[other], aisle) / (
                weight(tokens[product] | tokens[other], aisle) or 1
            )
            switch_count = switches[product, other]
            pair_count = cooccurrences[product, other]
            score = (
                (similarity + 3 * switch_count / (total_switches + 5))
                / 4
                * (switch_count + 1)
                / (switch_count + pair_count + 1)
            )
            candidates.append(
                (other, round(score, 9), similarity, switch_count, pair_count)
            )
        top_candidates = sorted(
            (row for row in candidates if row[1] > 0), key=lambda row: (-row[1], row[0])
        )[:5]
        expected += [
            (product, rank, *row) for rank, row in enumerate(top_candidates, 1)
        ]
    return expected
