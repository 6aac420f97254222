"""Tests for the dashboard metrics, using small inputs with hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

from stocktide.functions.status import CRITICAL, SUFFICIENT, RestockThresholds
from stocktide.marts import dashboard, shoppers
from stocktide.sources.tables import create_small_df
from tests.support import assert_rows_equal, table

GOLD_SCHEMA = (
    "product_id bigint, product_name string, department string, "
    "total_units_sold bigint, total_times_reordered bigint, inventory_status string"
)


def listed(spark, *product_ids: int):
    return table(spark, "products", [(product, "any", 1, 1) for product in product_ids])


def test_tied_departments_have_equal_priority(spark):
    gold_rows = [
        (1, "a", "tea", 7000, 6000, CRITICAL),
        (2, "b", None, 6500, 6000, CRITICAL),
    ]
    gold_rows += [(3, "c", "Tea", 2, 1, SUFFICIENT)] * 2
    assert_rows_equal(
        dashboard.compute_department_pressure(
            create_small_df(spark, gold_rows, GOLD_SCHEMA)
        ),
        [
            ("tea", 1, 1, 7000, 6000, 1),
            (None, 1, 1, 6500, 6000, 1),
            ("Tea", 2, 0, 4, 2, 3),
        ],
    )


def test_high_risk_ranking_breaks_ties_by_ascending_id_nulls_last(spark):
    reorders = {None: 5, 2: 5, 9: 6, 1: 4}
    gold_rows = [
        (product, "any", "tea", 9, total, SUFFICIENT)
        for product, total in reorders.items()
    ]
    result = dashboard.get_high_risk_products(
        create_small_df(spark, gold_rows, GOLD_SCHEMA), top=3
    )
    assert_rows_equal(
        result.select("risk_rank", "product_id"), [(1, 9), (2, 2), (3, None)]
    )


def test_product_crossing_abc_threshold_gets_higher_class(spark):
    units = {1: 79, 2: 15, 3: 5, 4: 1, 99: 500}
    lines = table(
        spark,
        "order_products",
        [(1, product, 1, 0) for product in units for _ in range(units[product])],
    )
    assert_rows_equal(
        dashboard.assign_abc_classes(listed(spark, 1, 2, 3, 4, 4, 5), lines),
        [
            (1, 79, 1, 0.79, "A"),
            (2, 15, 2, 0.94, "A"),
            (3, 5, 3, 0.99, "B"),
            (4, 1, 4, 1.0, "C"),
            (5, 0, 5, 1.0, "C"),
        ],
    )


def test_threshold_sensitivity_counts_status_changes_in_both_directions(spark):
    reorders = [-1, 10, 11, 1001, 5001]
    lines = table(
        spark,
        "order_products",
        [(1, product, 1, total) for product, total in enumerate(reorders)],
    )
    candidates = [
        RestockThresholds(10, 50),
        RestockThresholds(1000, 5000),
        RestockThresholds(2000, 10000),
    ]
    assert_rows_equal(
        dashboard.compute_threshold_sensitivity(
            listed(spark, *range(6)), lines, candidates
        ),
        [(10, 50, 2, 1, 3, 2), (1000, 5000, 1, 1, 4, 0), (2000, 10000, 0, 1, 5, 2)],
    )


def test_rollup_distinguishes_null_group_from_subtotal(spark):
    lines = table(
        spark, "order_products", [(1, 1, 1, 1), (1, 9, 2, None), (None, 1, 1, 0)]
    )
    matched_metrics = (1, 1, 1, 1, 0.5)
    unmatched_metrics = (1, 0, 1, 1, None)
    assert_rows_equal(
        dashboard.roll_up_reorders(listed(spark, 1), lines),
        [
            ("aisle", 1, 1, *matched_metrics),
            ("department", 1, None, *matched_metrics),
            ("aisle", None, None, *unmatched_metrics),
            ("department", None, None, *unmatched_metrics),
            ("total", None, None, 2, 1, 1, 2, 0.5),
        ],
    )


def test_timeline_starts_at_day_zero_regardless_of_first_gap(spark):
    gaps = ["9", " 7.0", "30+", "3"]
    orders = table(
        spark,
        "grocery_orders",
        [(10 - n, 7, "prior", n, 0, 9, gap) for n, gap in enumerate(gaps)],
    )
    lines = table(
        spark, "order_products", [(10, 1, 1, 0), (8, 1, 1, 0), (8, None, 2, 0)]
    )
    assert_rows_equal(
        shoppers.build_order_timeline(orders, lines).drop(
            "order_id", "user_id", "order_number"
        ),
        [
            (1, 9, 0, 0, 1, 1),
            (2, 7, 7, 0, 0, 1),
            (3, None, 7, 1, 2, 3),
            (4, 3, 10, 1, 0, 3),
        ],
    )


def test_same_day_orders_count_as_one_purchase(spark):
    purchases = list(
        enumerate([(1, 0), (1, 0), (1, 2), (1, 5), (2, 1), (2, 11), (2, 12), (3, 4)])
    )
    start = datetime(2025, 3, 1, 9)
    result = shoppers.compute_repurchase_intervals(
        table(
            spark,
            "grocery_orders",
            [(order, user, "prior", 1, 0, 9, None) for order, (user, _) in purchases],
        ),
        table(spark, "order_products", [(order, 1, 1, 0) for order, _ in purchases]),
        table(
            spark,
            "checkouts",
            [
                (order, start + timedelta(days=day), start)
                for order, (_, day) in purchases
            ],
        ),
    )
    assert_rows_equal(result, [(1, 3, 2, 4, 4.0, 2.5)])
