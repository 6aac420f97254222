"""Supplier performance: observed lead times, fill rates and overdue purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.statistics import population_stddev, square
from stocktide.operators.joins import join_dimension
from stocktide.operators.quantiles import percentile, rank_histogram


def with_lead_days(purchases: DataFrame) -> DataFrame:
    """Add ``lead_days``. It is null while a purchase is open, or if its receipt is dated before the order."""
    lead_days = F.expr(
        "IF(received_on >= ordered_on, datediff(received_on, ordered_on), NULL)"
    )
    return purchases.withColumn("lead_days", lead_days)


def compute_lead_time_stats(purchases: DataFrame) -> DataFrame:
    """Compute each supplier's purchase counts, fill rate, and lead time mean, stddev, exact median and p90.

    Purchases are pre-aggregated by supplier and lead time, so even the largest supplier has only a few hundred rows.
    """
    fill_rate_condition = (
        "lead_days IS NOT NULL AND received_units IS NOT NULL AND ordered_units > 0"
    )
    histogram = (
        with_lead_days(purchases)
        .groupBy("supplier_id", "lead_days")
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("count(lead_days) AS measured"),
            F.expr("count_if(received_on IS NULL) AS open"),
            F.expr(
                f"sum(received_units) FILTER (WHERE {fill_rate_condition}) AS received_units"
            ),
            F.expr(
                f"sum(ordered_units) FILTER (WHERE {fill_rate_condition}) AS ordered_units"
            ),
        )
    )
    measured_count = F.sum("measured")
    total_lead_days = F.expr("sum(lead_days * measured)")
    return (
        rank_histogram(histogram, "supplier_id", "lead_days", "measured")
        .groupBy("supplier_id")
        .agg(
            F.expr("sum(purchases) AS order_count"),
            F.expr("sum(open) AS open_orders"),
            measured_count.alias("measured_orders"),
            F.try_divide(total_lead_days, measured_count).alias("mean_days"),
            population_stddev(
                measured_count,
                total_lead_days,
                F.sum(square("lead_days") * F.col("measured")),
            ).alias("stddev_days"),
            percentile("lead_days", 50).alias("median_days"),
            percentile("lead_days", 90).alias("p90_days"),
            F.expr("sum(received_units) / sum(ordered_units) AS fill_rate"),
        )
    )


def find_overdue_purchases(purchases: DataFrame) -> DataFrame:
    """Return purchases that have been open longer than their supplier's p90 lead time.

    These count as stock on order, so they suppress new restock proposals. Age is measured as of the latest
    purchase date. Purchases whose supplier is unknown or has no delivery history are excluded.
    """
    as_of_date = purchases.selectExpr("max(ordered_on)").scalar()
    open_purchases = purchases.filter("received_on IS NULL").withColumn(
        "days_waited", F.datediff(as_of_date, "ordered_on")
    )
    p90_lead_times = compute_lead_time_stats(purchases).select(
        "supplier_id", "p90_days"
    )
    return (
        join_dimension(open_purchases, p90_lead_times, "supplier_id")
        .filter("days_waited > p90_days")
        .select(
            "restock_id",
            "product_id",
            "supplier_id",
            "ordered_on",
            "ordered_units",
            "days_waited",
            "p90_days",
        )
    )
