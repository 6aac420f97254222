"""Tests for reorder point formulas and rounding edge cases."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from stocktide.functions.statistics import normal_quantile
from stocktide.replenishment import queries, sql
from stocktide.replenishment.demand import (
    build_demand_series,
    detect_demand_spikes,
    estimate_intermittent_rate,
)
from stocktide.replenishment.reorder_points import (
    backtest,
    compute_reorder_points,
    compute_reorder_points_from_lines,
)
from stocktide.replenishment.stock import (
    aggregate_demand_by_stock_state,
    find_excess_stock,
    reconcile_stock,
    build_restock_proposals,
    compute_stockout_risk,
    find_stockout_spells,
)
from stocktide.replenishment.suppliers import (
    compute_lead_time_stats,
    find_overdue_purchases,
)
from stocktide.sources.tables import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    table,
)

BASE_TIMESTAMP = datetime(2025, 1, 6, 9)


def timestamp_after_days(offset: int) -> datetime:
    return BASE_TIMESTAMP + timedelta(days=offset)


def day(offset: int) -> date:
    return timestamp_after_days(offset).date()


def create_daily_demand_df(spark, units_by_day: dict[int, int]):
    """Create a daily demand DataFrame for product 7 from a mapping of day offset to units."""
    rows = [(7, day(offset), units, 0) for offset, units in units_by_day.items()]
    return create_small_df(
        spark, rows, "product_id bigint, day date, units bigint, reorders bigint"
    )


def test_dynamic_reorder_points_match_formula(data):
    def check(spark, data_dir):
        result = queries.dynamic_reorder_point(spark, data_dir).toArrow()
        assert_matches_sql(
            result.drop(["safety_stock", "reorder_point"]),
            data_dir,
            sql.DYNAMIC_REORDER_POINT_INPUTS,
        )
        for (
            _,
            demand,
            demand_stddev,
            lead_time,
            lead_time_stddev,
            service_level,
            safety_stock,
            reorder_point,
        ) in collect_sorted_rows(result):
            if lead_time is None:
                assert safety_stock is None and reorder_point is None
                continue
            combined_stddev = math.sqrt(
                lead_time * demand_stddev**2 + demand**2 * lead_time_stddev**2
            )
            assert safety_stock == pytest.approx(
                NormalDist().inv_cdf(service_level) * combined_stddev, rel=1e-9
            )
            assert reorder_point == pytest.approx(
                demand * lead_time + safety_stock, rel=1e-9
            )

    data.check_each(check)


@pytest.fixture
def points(spark):
    """Return a reorder point of 1 (0.999... in floating point): one unit sold in 49 days, with a 49-day lead time."""
    return compute_reorder_points(
        create_daily_demand_df(spark, {0: 1}),
        F.lit(49),
        table(spark, "restock_policies", [(7, 49, None, 0.95, 6)]),
    )


@pytest.mark.parametrize(
    ("on_hand", "risk", "proposed", "excess"),
    [
        (-3, "out_of_stock", [(6,)], []),
        (1, "reorder_now", [(6,)], []),
        (5, "sufficient", [], [(3,)]),
    ],
)
def test_stock_is_compared_with_exact_reorder_point(
    spark, points, on_hand, risk, proposed, excess
):
    stock_counts = table(
        spark,
        "stock_counts",
        [
            (7, BASE_TIMESTAMP, on_hand),
            (7, BASE_TIMESTAMP, 50),
            (7, timestamp_after_days(1), None),
        ],
    )
    assert_rows_equal(
        compute_stockout_risk(points, stock_counts).select("risk"), [(risk,)]
    )
    proposals = build_restock_proposals(
        points, stock_counts, table(spark, "restock_orders", [])
    )
    assert_rows_equal(proposals.select("proposed_units"), proposed)
    assert_rows_equal(
        find_excess_stock(points, stock_counts).select("excess_units"), excess
    )


def test_policy_without_checkouts_has_zero_demand(spark):
    policies = table(
        spark, "restock_policies", [(1, 3, 4, None, None), (2, -1, 4, None, None)]
    )
    lines = table(spark, "order_products", [(1, 1, 1, 0)])
    checkouts = table(spark, "checkouts", [])
    result = compute_reorder_points_from_lines(lines, checkouts, policies)
    assert_rows_equal(
        result.select("product_id", "avg_daily_demand", "reorder_point"),
        [(1, 0.0, 4.0), (2, 0.0, None)],
    )


@pytest.mark.parametrize(
    ("units", "spikes"), [(5, []), (6, [(7, day(28), 6, 2.0, 1.0)])]
)
def test_demand_spike_must_exceed_three_standard_deviations(spark, units, spikes):
    baseline = {offset: 1 + 2 * (offset % 2) for offset in range(28)}
    assert_rows_equal(
        detect_demand_spikes(
            create_daily_demand_df(spark, {**baseline, 28: units}), F.lit(day(0))
        ),
        spikes,
    )


def test_trailing_averages_use_calendar_days(spark):
    result = build_demand_series(
        create_daily_demand_df(spark, {0: 7, 6: 7, 7: 14, 28: 7})
    ).drop("product_id", "units", "reorders")
    expected = [
        (day(0), 1.0, 0.25, None),
        (day(6), 2.0, 0.5, 6),
        (day(7), 3.0, 1.0, 1),
        (day(28), 1.0, 1.0, 21),
    ]
    assert_rows_equal(result, expected)


def test_intermittent_rate_smooths_size_and_interval_separately(spark):
    size = 0.9 * (0.9 * 10 + 0.1 * 20) + 0.1 * 1
    interval = 0.9 * (0.9 * 3 + 0.1 * 5) + 0.1 * 1
    result = estimate_intermittent_rate(
        create_daily_demand_df(spark, {2: 10, 7: 20, 8: 1}), F.lit(day(0))
    )
    assert_rows_equal(result, [(7, 3, size, interval, size / interval)])


def test_backtest_cycle_includes_first_day_and_excludes_last_day(spark):
    result = backtest(
        create_daily_demand_df(spark, {0: 1, 2: 2, 3: 1}),
        F.lit(4),
        table(spark, "restock_policies", [(7, 1, 0, None, None)]),
        table(
            spark,
            "restock_orders",
            [(n, 7, 1, day(0), day(n), 6, 6) for n in (0, 2, 3)],
        ),
    )
    assert_rows_equal(result, [(7, 1.0, 2, 1, 0.5, 3)])


def test_stock_count_reflects_same_day_deliveries_but_not_same_day_sales(spark):
    result = reconcile_stock(
        create_daily_demand_df(spark, {0: 1, 1: 2, 2: 40}),
        table(
            spark,
            "stock_counts",
            [
                (7, timestamp_after_days(0), 10),
                (7, timestamp_after_days(1), None),
                (7, timestamp_after_days(2), 12),
            ],
        ),
        table(
            spark,
            "restock_orders",
            [(1, 7, 1, day(0), day(0), 50, 50), (2, 7, 1, day(0), day(2), 6, 6)],
        ),
    )
    assert_rows_equal(result, [(7, day(2), 12, day(0), 10, 6, 3, -1)])


def test_stockout_ends_at_next_positive_stock_count(spark):
    stock_counts = [
        (7, timestamp_after_days(offset), on_hand)
        for offset, on_hand in enumerate([0, None, -2, 4, 5, 3])
    ]
    assert_rows_equal(
        find_stockout_spells(
            table(
                spark, "stock_counts", [*stock_counts, (7, timestamp_after_days(5), 0)]
            )
        ),
        [
            (
                7,
                timestamp_after_days(0),
                timestamp_after_days(2),
                timestamp_after_days(3),
                2,
                3,
            ),
            (7, timestamp_after_days(5), timestamp_after_days(5), None, 1, None),
        ],
    )


def test_purchase_is_overdue_after_supplier_p90_lead_time(spark):
    delivered = [
        (purchase_id, 7, 1, day(0), day(lead_time), 10, 9)
        for purchase_id, lead_time in enumerate([2, 4, -1])
    ]
    pending = [(offset, 7, 1, day(offset), None, 10, None) for offset in (5, 6, 10)]
    purchases = table(spark, "restock_orders", delivered + pending)
    assert_rows_equal(
        compute_lead_time_stats(purchases), [(1, 6, 3, 2, 3.0, 1.0, 2, 4, 0.9)]
    )
    assert_rows_equal(find_overdue_purchases(purchases), [(5, 7, 1, day(5), 10, 5, 4)])


def test_as_of_join_includes_stock_count_at_order_timestamp(spark):
    microsecond = timedelta(microseconds=1)
    checkouts = [
        (order, BASE_TIMESTAMP + (order - 2) * microsecond, BASE_TIMESTAMP)
        for order in (1, 2, 3, 4)
    ]
    result = aggregate_demand_by_stock_state(
        table(spark, "order_products", [(order, 7, 1, 0) for order in (1, 2, 2, 3, 4)]),
        table(spark, "checkouts", checkouts),
        table(
            spark,
            "stock_counts",
            [
                (7, BASE_TIMESTAMP, 0),
                (7, BASE_TIMESTAMP, 5),
                (7, BASE_TIMESTAMP + microsecond, None),
                (7, BASE_TIMESTAMP + 2 * microsecond, 1),
            ],
        ),
    )
    assert_rows_equal(result, [(7, 5, 1, 3, 1, 2, 0.75)])


def test_normal_quantile_is_accurate_in_centre_and_tails(spark):
    levels = [
        1e-15,
        0.01,
        0.3,
        0.5,
        0.9,
        0.925,
        0.95,
        0.999,
        1 - 1e-10,
        1 - 1e-12,
        1 - 2**-53,
    ]
    quantiles = create_small_df(spark, zip(levels), "level double").select(
        "level", normal_quantile(F.col("level"))
    )
    assert [z for _, z in sorted(quantiles.collect())] == pytest.approx(
        list(map(NormalDist().inv_cdf, levels)), rel=1e-13
    )
