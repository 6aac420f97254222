"""Reorder point calculations: average daily demand times lead time, plus safety stock.

``daily_demand`` is the daily aggregate from the ``demand`` module, which can be materialized once for all reports.
``trading_days`` is the result of ``demand.count_trading_days``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.statistics import normal_quantile, population_stddev, square
from stocktide.plans.orders import get_order_days
from stocktide.replenishment.demand import (
    get_dated_lines,
    cumulative_sum,
    count_trading_days,
)
from stocktide.replenishment.suppliers import with_lead_days
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import union_by_name

DEFAULT_SERVICE_LEVEL = 0.95
VALID_SERVICE_LEVEL_CONDITION = "service_level >= 0.5 AND service_level < 1"


def compute_reorder_points(
    sales: DataFrame, trading_days: Column, policies: DataFrame
) -> DataFrame:
    """Return each policy with its product's ``avg_daily_demand``, ``reorder_point`` and ``reorder_level``.

    Demand is the product's ``units`` averaged over all ``trading_days``, including days without sales. Only totals
    are used, so ``sales`` can be the daily demand or the dated order lines, which avoids the daily demand's shuffle.

    The reorder level is the reorder point rounded down using integer arithmetic. Stock is counted in whole units, so
    comparisons with the level are exact, while comparisons with the point are subject to floating-point error.
    Both are null if the lead time is missing or negative.
    """
    product_totals = sales.groupBy("product_id").agg(F.expr("sum(units) AS units"))
    return _with_reorder_point(
        policies.join(product_totals, "product_id", "left"), trading_days
    )


def compute_reorder_points_from_lines(
    order_lines: DataFrame, checkouts: DataFrame, policies: DataFrame
) -> DataFrame:
    """Compute reorder points without stored daily demand. Checkout messages are read and aggregated only once."""
    order_days = materialize(get_order_days(checkouts), "order-days")
    return compute_reorder_points(
        get_dated_lines(order_lines, order_days),
        count_trading_days(order_days),
        policies,
    )


def _with_reorder_point(policies: DataFrame, trading_days: Column) -> DataFrame:
    filled_policies = policies.fillna(0, ["units", "safety_stock"]).withColumn(
        "days", trading_days
    )
    lead_time_sql = "IF(lead_time_days >= 0, lead_time_days, NULL)"
    return filled_policies.selectExpr(
        *policies.columns,
        "days AS trading_days",
        "units / days AS avg_daily_demand",
        f"units / days * {lead_time_sql} + safety_stock AS reorder_point",
        f"CAST(units AS DECIMAL(20, 0)) * {lead_time_sql} DIV days + safety_stock AS reorder_level",
    )


def compute_dynamic_reorder_points(
    daily_demand: DataFrame,
    trading_days: Column,
    policies: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Compute reorder points with safety stock derived from observed variability instead of the policy value.

    Safety stock is the z-score times the standard deviation of demand over a variable lead time. Products with no
    observed lead time fall back to their policy's. A missing or invalid service level defaults to 95%.
    """
    demand_totals = daily_demand.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum(square("units")).alias("squares")
    )
    lead_time_stats = (
        with_lead_days(purchases)
        .groupBy("product_id")
        .agg(
            F.expr("avg(lead_days) AS measured_mean"),
            F.expr("stddev_pop(lead_days) AS measured_stddev"),
        )
    )
    inputs = (
        policies.join(demand_totals, "product_id", "left")
        .join(lead_time_stats, "product_id", "left")
        .select(
            "product_id",
            F.coalesce(F.col("units") / trading_days, F.lit(0.0)).alias("demand_mean"),
            F.coalesce(
                population_stddev(trading_days, F.col("units"), F.col("squares")),
                F.lit(0.0),
            ).alias("demand_stddev"),
            F.expr(
                "coalesce(measured_mean, IF(lead_time_days >= 0, lead_time_days, NULL)) AS lead_mean"
            ),
            F.expr(
                "coalesce(measured_stddev, IF(lead_time_days >= 0, 0, NULL)) AS lead_stddev"
            ),
            F.expr(
                f"IF({VALID_SERVICE_LEVEL_CONDITION}, service_level, {DEFAULT_SERVICE_LEVEL}D) AS service_level"
            ),
        )
    )
    lead_demand_stddev = F.expr(
        "sqrt(lead_mean * pow(demand_stddev, 2) + pow(demand_mean * lead_stddev, 2))"
    )
    return inputs.withColumn(
        "safety_stock", normal_quantile(F.col("service_level")) * lead_demand_stddev
    ).withColumn("reorder_point", F.expr("demand_mean * lead_mean + safety_stock"))


def backtest(
    daily_demand: DataFrame,
    trading_days: Column,
    policies: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Measure how often the reorder point would have covered the demand between a purchase and its delivery.

    A cycle's demand is the product's cumulative demand at the end of the cycle minus that at its start,
    which avoids a range join between cycles and daily demand.
    """
    cycle_key = ["product_id", "ordered_on", "received_on"]
    cycle_boundaries = (
        purchases.filter("received_on > ordered_on")
        .groupBy(*cycle_key)
        .agg(F.expr("count(*) AS purchases"))
        .selectExpr("*", "stack(2, ordered_on, -1, received_on, 1) AS (day, sign)")
    )
    cycles = (
        union_by_name([daily_demand, cycle_boundaries])
        .withColumn("sold_before", cumulative_sum("units", -1))
        .withColumn("sold", F.expr("sum(units) OVER (PARTITION BY product_id)"))
        .filter("sign IS NOT NULL")
        .groupBy(*cycle_key, "purchases")
        .agg(F.expr("sum(sign * sold_before) AS demand"), F.expr("max(sold) AS units"))
    )
    cycle_reorder_points = _with_reorder_point(
        cycles.join(policies.filter("lead_time_days >= 0"), "product_id"), trading_days
    )
    covered_cycles_sql = "sum(IF(demand <= reorder_level, purchases, 0))"
    return cycle_reorder_points.groupBy("product_id").agg(
        F.expr("max(reorder_point) AS reorder_point"),
        F.expr("sum(purchases) AS cycles"),
        F.expr(f"{covered_cycles_sql} AS covered_cycles"),
        F.expr(f"{covered_cycles_sql} / sum(purchases) AS achieved_service_level"),
        F.expr("max(demand) AS worst_demand"),
    )
