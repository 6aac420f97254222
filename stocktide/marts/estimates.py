"""Approximate metrics from sketches: bounded-size summaries that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.clock import week_start
from stocktide.functions.statistics import sum_or_zero
from stocktide.operators.joins import join_dimension, deduplicate_by_key
from stocktide.plans.orders import (
    get_order_days,
    aggregate_order_totals,
    get_order_users,
)
from stocktide.sources.scratch import materialize_with_metrics

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_SKETCH_MERGE_BUCKETS = 256


def estimate_product_buyers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return exact units and approximate distinct counts of buyers and reordering buyers per product."""
    purchases = join_dimension(
        lines.filter("product_id IS NOT NULL"), get_order_users(orders), "order_id"
    )
    reordering_user = F.expr("IF(reordered = 1, user_id, NULL)")
    return purchases.groupBy("product_id").agg(
        F.expr("count(*) AS units"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", BUYER_SKETCH_BITS)).alias(
            "buyers"
        ),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(reordering_user, BUYER_SKETCH_BITS)
        ).alias("reordering_buyers"),
    )


def build_weekly_buyer_sketches(
    products: DataFrame, orders: DataFrame, lines: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Return units and a HyperLogLog sketch of buyers per department and week, for ``roll_up_buyers`` to merge."""
    dated_orders = get_order_users(orders).join(get_order_days(checkouts), "order_id")
    dated_orders = dated_orders.select(
        "order_id", "user_id", week_start("day").alias("week_start")
    )
    product_departments = deduplicate_by_key(products, "product_id", "department_id")
    return (
        join_dimension(
            join_dimension(lines, dated_orders, "order_id"),
            product_departments,
            "product_id",
            "left",
        )
        .groupBy("department_id", "week_start")
        .agg(
            F.expr("count(*) AS units"),
            F.hll_sketch_agg("user_id", BUYER_SKETCH_BITS).alias("buyer_sketch"),
        )
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up units and estimated distinct buyers by department and week, by department, by week and overall."""
    level = "elt(1 + CAST(grouping_id() AS INT), 'department_week', 'department', 'week', 'total') AS level"
    return (
        sketches.cube("department_id", "week_start")
        .agg(
            F.expr(level),
            F.expr("sum(units) AS units"),
            F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
        )
        .select("level", "department_id", "week_start", "units", "buyers")
    )


def estimate_basket_size_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the exact basket count and maximum size, and approximate p50, p90 and p99 sizes, per weekday."""
    baskets = aggregate_order_totals(lines).join(
        deduplicate_by_key(orders, "order_id", "order_dow"), "order_id", "left"
    )
    return (
        baskets.groupBy("order_dow")
        .agg(
            F.expr("count(*) AS baskets"),
            F.percentile_approx("units", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "sizes"
            ),
            F.expr("max(units) AS max_size"),
        )
        .selectExpr(
            "order_dow",
            "baskets",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
            "max_size",
        )
    )


def find_reorder_heavy_hitters(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products with at least ``min_share`` of all reorders. Counts are accurate to ``max_error`` times the total.

    Products below ``min_share - 2 * max_error`` are never returned. Each task keeps one frequent-items sketch
    regardless of catalogue size, and sketches are merged in buckets so that no single task has to merge them all.
    """
    # A sketch's error is at most 3.5 / max_items of its total count, and unreported items have a share below 1 / max_items.
    max_items = math.ceil(5 / max_error)
    frequent_items = (
        lines.filter("reordered = 1 AND product_id IS NOT NULL")
        .withColumn("merger", F.expr(f"spark_partition_id() % {_SKETCH_MERGE_BUCKETS}"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k(product_id, {max_items}, {max_items}) AS frequent"),
            F.expr("count(*) AS seen"),
        )
    )
    frequent_items, metrics = materialize_with_metrics(
        frequent_items, "frequent-reorders", total=sum_or_zero("seen")
    )
    return (
        frequent_items.selectExpr("inline(frequent) AS (product_id, reorders)")
        .groupBy("product_id")
        .agg(F.expr("sum(reorders) AS estimated_reorders"))
        .withColumn("total_reorders", F.lit(metrics["total"]).cast("bigint"))
        .filter(
            F.col("estimated_reorders") >= metrics["total"] * (min_share - max_error)
        )
    )
