"""Per-order attributes and totals, with duplicate orders and redelivered messages reduced to one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.statistics import sum_or_zero
from stocktide.operators.joins import deduplicate_by_key


def get_order_times(checkouts: DataFrame) -> DataFrame:
    """Return the earliest non-null ``placed_at`` for each ``order_id`` across its checkout messages."""
    return deduplicate_by_key(
        checkouts.filter("placed_at IS NOT NULL"), "order_id", "placed_at"
    )


def get_order_days(checkouts: DataFrame) -> DataFrame:
    """Return each ``order_id`` with the ``day`` on which it was placed."""
    return get_order_times(checkouts).selectExpr(
        "order_id", "CAST(placed_at AS DATE) AS day"
    )


def get_order_users(orders: DataFrame) -> DataFrame:
    """Return one ``user_id`` per ``order_id``, excluding orders without a user."""
    return deduplicate_by_key(
        orders.filter("user_id IS NOT NULL"), "order_id", "user_id"
    )


def get_numbered_orders(orders: DataFrame) -> DataFrame:
    """Return one ``user_id`` and ``order_number`` per ``order_id``, excluding orders missing either."""
    return deduplicate_by_key(orders, "order_id", "user_id", "order_number").dropna()


def aggregate_order_totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate ``units`` (the count of all lines) and ``reorders`` per ``order_id``."""
    return (
        order_lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.expr("count(*) AS units"), sum_or_zero("reordered").alias("reorders"))
    )
