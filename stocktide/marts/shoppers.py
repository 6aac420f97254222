"""Shopper behaviour metrics: order timing, order frequency and reorder rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.gaps import parse_gap_days
from stocktide.functions.statistics import sum_or_zero
from stocktide.operators.joins import join_dimension, deduplicate_by_key
from stocktide.operators.quantiles import median, rank_histogram
from stocktide.operators.running import aggregate_preceding_rows, running_min, total
from stocktide.plans.orders import (
    get_order_days,
    aggregate_order_totals,
    get_order_users,
)
from stocktide.sources.tables import union_by_name


def compute_demand_by_weekday_hour(
    orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Aggregate orders, units and reorders for all 168 hours of the week, including hours with no orders."""
    valid_orders = deduplicate_by_key(
        orders, "order_id", "order_dow", "order_hour_of_day"
    ).filter("order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23")
    hour_spine = orders.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "CAST(id DIV 24 AS INT) AS order_dow",
        "CAST(id % 24 AS INT) AS order_hour_of_day",
    )
    return (
        union_by_name(
            [
                valid_orders.join(
                    aggregate_order_totals(order_lines), "order_id", "left"
                ),
                hour_spine,
            ]
        )
        .groupBy("order_dow", "order_hour_of_day")
        .agg(
            F.expr("count(order_id) AS order_count"),
            F.expr("count(units) AS orders_with_lines"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("reorders").alias("reorders"),
        )
        .withColumn("avg_basket_size", F.expr("try_divide(units, orders_with_lines)"))
    )


def compute_reorder_rate_by_gap_and_position(
    orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compute the reorder rate by days since the prior order and cart position, where ``reordered`` is 0 or 1."""
    order_gaps = deduplicate_by_key(_with_gap_days(orders), "order_id", "gap_days")
    return (
        join_dimension(
            order_lines.filter("reordered IN (0, 1)"), order_gaps, "order_id", "left"
        )
        .groupBy("gap_days", "add_to_cart_order")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(reordered) AS reordered_lines"),
        )
        .withColumn("reorder_rate", F.expr("reordered_lines / line_count"))
    )


def build_order_timeline(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Sequence each user's orders, adding days since their first order and cumulative units.

    A missing or unparseable gap counts as zero days; ``unknown_gaps`` is the running count of these. A shared
    account can skew the data heavily, so running totals use balanced range partitions, not one window per user.
    """
    user_orders = deduplicate_by_key(
        _with_gap_days(orders), "order_id", "user_id", "order_number", "gap_days"
    )
    user_orders = user_orders.dropna(subset=["user_id", "order_number"])
    user_orders = user_orders.join(
        aggregate_order_totals(order_lines).drop("reorders"), "order_id", "left"
    ).fillna(0, ["units"])
    running_totals = aggregate_preceding_rows(
        user_orders,
        group=["user_id"],
        order=["order_number", "order_id"],
        folds={
            "orders_before": total(F.lit(1)),
            "days_before": total("gap_days"),
            "unknown_before": total(F.expr("nvl2(gap_days, 0, 1)")),
            "units_before": total("units"),
            "first_order": running_min(
                F.struct("order_number", "order_id", "gap_days")
            ),
        },
    )
    # The first order's gap predates the timeline, so subtract it from the running totals.
    first_gap = F.expr("IF(orders_before = 0, gap_days, first_order.gap_days)")
    return running_totals.withColumn("first_gap", first_gap).selectExpr(
        "order_id",
        "user_id",
        "order_number",
        "orders_before + 1 AS sequence_number",
        "gap_days",
        "days_before + coalesce(gap_days, 0) - coalesce(first_gap, 0) AS day_offset",
        "unknown_before + nvl2(gap_days, 0, 1) - nvl2(first_gap, 0, 1) AS unknown_gaps",
        "units",
        "units_before + units AS units_so_far",
    )


def compute_repurchase_intervals(
    orders: DataFrame, order_lines: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Compute each product's mean and exact median days between purchases by the same user.

    Purchases are deduplicated per day first, so each window partition sorts at most one row per calendar day.
    """
    dated_orders = get_order_users(orders).join(get_order_days(checkouts), "order_id")
    purchases = join_dimension(
        order_lines.filter("product_id IS NOT NULL"), dated_orders, "order_id"
    )
    purchase_window = Window.partitionBy("product_id", "user_id").orderBy("day")
    histogram = (
        purchases.select("product_id", "user_id", "day")
        .distinct()
        .select(
            "product_id",
            F.datediff("day", F.lag("day").over(purchase_window)).alias("days"),
            F.row_number().over(purchase_window).alias("purchase"),
        )
        .groupBy("product_id", "days")
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("count_if(purchase = 2) AS second_purchases"),
        )
    )
    return (
        rank_histogram(histogram, "product_id", "days", "purchases")
        .withColumn("intervals", F.expr("nvl2(days, purchases, 0)"))
        .groupBy("product_id")
        .agg(
            F.expr("sum(purchases - intervals) AS buyers"),
            F.expr("sum(second_purchases) AS repeat_buyers"),
            F.expr("sum(intervals) AS intervals"),
            F.expr("try_divide(sum(days * intervals), sum(intervals)) AS mean_days"),
            median("days").alias("median_days"),
        )
    )


def _with_gap_days(orders: DataFrame) -> DataFrame:
    return orders.withColumn("gap_days", parse_gap_days("days_since_prior_order"))
