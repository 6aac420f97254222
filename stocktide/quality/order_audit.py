"""Audits of orders against each user's order history, and of checkout message latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.operators.running import aggregate_preceding_rows, running_max
from stocktide.plans.orders import get_numbered_orders

_NUMBERS_PER_BLOCK = 4096


def audit_reorder_flags(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate the ``reordered`` flag against each user's purchase history and summarize per product.

    Every line is a true reorder except those with the user's lowest order number for the product.
    Three aggregations identify these lines, which avoids sorting a user's history or moving it to one partition.
    """
    numbered_lines = join_dimension(
        lines.filter("product_id IS NOT NULL"), get_numbered_orders(orders), "order_id"
    )
    per_order_number = numbered_lines.groupBy(
        "product_id", "user_id", "order_number"
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(reordered = 1) AS flagged"),
        F.expr("count_if(reordered = 0) AS unflagged"),
    )
    count_columns = ("lines", "flagged", "unflagged")
    per_user = per_order_number.groupBy("product_id", "user_id").agg(
        *(F.expr(f"sum({column}) AS {column}") for column in count_columns),
        *(
            F.expr(f"min_by({column}, order_number) AS first_{column}")
            for column in count_columns
        ),
    )
    return per_user.groupBy("product_id").agg(
        F.expr("sum(lines) AS checked_lines"),
        F.expr("sum(lines - first_lines) AS true_reorders"),
        F.expr("sum(flagged) AS flagged_reorders"),
        F.expr("sum(unflagged - first_unflagged) AS missed_flags"),
        F.expr("sum(first_flagged) AS false_flags"),
        F.expr("sum(lines - flagged - unflagged) AS unusable_flags"),
    )


def audit_order_numbers(orders: DataFrame) -> DataFrame:
    """Find gaps and duplicates in each user's order numbers, which should be unique and consecutive from 1."""
    order_counts = (
        orders.filter(
            "user_id IS NOT NULL AND order_id IS NOT NULL AND order_number >= 1"
        )
        .groupBy("user_id", "order_number")
        .agg(F.expr("count(DISTINCT order_id) AS orders"))
    )
    with_previous = aggregate_preceding_rows(
        order_counts,
        group=["user_id"],
        order=["order_number"],
        block=F.expr(f"order_number DIV {_NUMBERS_PER_BLOCK}"),
        folds={"previous": running_max("order_number")},
    ).fillna(0, ["previous"])
    gap_sql = "previous + 1, order_number - 1, IF(previous < order_number - 1, 'gap', NULL), 0L"
    duplicate_sql = "order_number, order_number, IF(orders > 1, 'repeat', NULL), orders"
    return with_previous.selectExpr(
        "user_id",
        f"stack(2, {gap_sql}, {duplicate_sql}) AS (first_number, last_number, fault, order_count)",
    ).filter("fault IS NOT NULL")


def audit_checkout_delays(checkouts: DataFrame) -> DataFrame:
    """Summarize the delay between order placement and checkout message arrival, per arrival date.

    Shows how many messages a lateness threshold would exclude, and on which days the feed lagged.
    """
    delay_seconds = F.expr("timestampdiff(SECOND, placed_at, received_at)")
    return checkouts.groupBy(
        F.col("received_at").cast("date").alias("received_on")
    ).agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(placed_at IS NULL) AS undated"),
        F.expr("count_if(received_at < placed_at) AS before_order"),
        *(
            F.expr(
                f"count_if(received_at > placed_at + INTERVAL 1 {unit}) AS over_one_{unit}"
            )
            for unit in ("minute", "hour", "day")
        ),
        F.max(delay_seconds).alias("longest_delay_seconds"),
    )
