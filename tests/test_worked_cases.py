"""Tests for named queries on tables small enough to compute the expected results by hand."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from stocktide.replenishment import queries as replenishment
from stocktide.replenishment.sql import DAILY
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

BASE_TIMESTAMP = datetime(2025, 3, 1, 9)
PRODUCTS = [(1, "a", 1, 1), (2, "b", 1, 1), (3, "c", 1, 2), (None, "d", 1, 1)]
ORDER_LINES = [(1, 1, 1, 5001), (1, 2, 2, 1000), (None, 2, 1, None), (2, 2, 1, 0)]


def make_checkout_row(day: int) -> tuple:
    """Build a checkout row for the given day in March, using the day as the order ID."""
    return day, BASE_TIMESTAMP + timedelta(days=day - 1), BASE_TIMESTAMP


def simulate_daily_inventory(
    demand: list[int], lead_time_days: int, safety_stock: int, pack_size: int
) -> tuple:
    reorder_point = Fraction(sum(demand), len(demand)) * lead_time_days + safety_stock
    on_hand = int(reorder_point) + 1
    on_order = Counter()
    lost_units = []
    order_quantities = []
    total_on_hand = 0
    for day, units in enumerate(demand):
        on_hand += on_order.pop(day, 0)
        lost_units.append(max(units - on_hand, 0))
        on_hand -= units - lost_units[-1]
        if on_hand + on_order.total() <= reorder_point:
            order_quantities.append(
                ((reorder_point - on_hand - on_order.total()) // pack_size + 1)
                * pack_size
            )
            on_order[day + max(lead_time_days, 1)] += order_quantities[-1]
        total_on_hand += on_hand
    return (
        sum(demand),
        sum(lost_units),
        sum(map(bool, lost_units)),
        len(order_quantities),
        sum(order_quantities),
        total_on_hand / len(demand),
    )


def test_restock_policy_replay_matches_daily_simulation(spark, data):
    sales_sql = f"WITH {DAILY} SELECT product_id, day - (SELECT first_day FROM span), units FROM daily"
    units_sold = Counter(
        {
            (product_id, day): units
            for product_id, day, units in collect_sorted_rows(
                run_sql(data.sample, sales_sql)
            )
        }
    )
    [(num_days,)] = collect_sorted_rows(
        run_sql(data.sample, f"WITH {DAILY} SELECT days FROM span")
    )
    policies_sql = "SELECT product_id, lead_time_days, greatest(safety_stock, 0), greatest(pack_size, 1)"
    policies_sql += " FROM restock_policies WHERE lead_time_days >= 0"
    expected = [
        (
            product_id,
            *simulate_daily_inventory(
                [units_sold[product_id, day] for day in range(num_days)], *policy_params
            ),
        )
        for product_id, *policy_params in collect_sorted_rows(
            run_sql(data.sample, policies_sql)
        )
    ]
    assert_rows_equal(replenishment.restock_policy_replay(spark, data.sample), expected)
    assert (
        replenishment.restock_policy_replay(spark, data.awkward)
        .filter("lost_units < 0 OR avg_stock < 0")
        .isEmpty()
    )
