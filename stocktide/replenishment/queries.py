"""Replenishment planning queries. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktide.plans.gold import build_reorder_status
from stocktide.plans.orders import get_order_days
from stocktide.replenishment import demand, stock, suppliers
from stocktide.replenishment.policy_replay import replay_policies
from stocktide.replenishment.reorder_points import (
    backtest,
    compute_dynamic_reorder_points,
    compute_reorder_points_from_lines,
)
from stocktide.sources.lake import ScratchLake, overwrite_and_read_table
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import (
    load_tables_in_sized_session,
    load_table,
    load_tables,
)


def daily_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily demand series per product, with trailing weekly and four-week averages."""
    return demand.build_demand_series(_load_daily_demand(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a product's demand spiked above its trailing baseline."""
    lines, order_days = _load_lines_and_order_days(spark, data_dir)
    return demand.detect_demand_spikes(
        demand.daily_demand(lines, order_days), demand.get_first_order_day(order_days)
    )


def intermittent_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's current daily demand with Croston's method, which suits slow-moving products."""
    lines, order_days = _load_lines_and_order_days(spark, data_dir)
    return demand.estimate_intermittent_rate(
        demand.daily_demand(lines, order_days), demand.get_first_order_day(order_days)
    )


def status_crossing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates when each product first reached normal and critical restock status."""
    return demand.find_status_crossings(_load_daily_demand(spark, data_dir))


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's actual lead time, lead time variability and fill rate."""
    return suppliers.compute_lead_time_stats(
        load_table(spark, data_dir, "restock_orders")
    )


def overdue_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase orders that have been open longer than their supplier's usual lead time."""
    return suppliers.find_overdue_purchases(
        load_table(spark, data_dir, "restock_orders")
    )


def reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reorder point from its average demand and its policy's lead time and safety stock."""
    return _load_reorder_points(spark, data_dir).select(
        "product_id",
        "units",
        "avg_daily_demand",
        "lead_time_days",
        "safety_stock",
        "reorder_point",
    )


def dynamic_reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock and reorder points from demand variability, lead time variability and the service level."""
    lines, order_days = _load_lines_and_order_days(spark, data_dir)
    supply_tables = load_tables(spark, data_dir, "restock_policies", "restock_orders")
    return compute_dynamic_reorder_points(
        demand.daily_demand(lines, order_days),
        demand.count_trading_days(order_days),
        *supply_tables,
    )


def reorder_point_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each reorder point would have covered actual lead time demand."""
    lines, order_days = _load_lines_and_order_days(spark, data_dir)
    supply_tables = load_tables(spark, data_dir, "restock_policies", "restock_orders")
    return backtest(
        demand.daily_demand(lines, order_days),
        demand.count_trading_days(order_days),
        *supply_tables,
    )


def restock_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each product's reorder point policy from the first day, and return lost sales and average stock."""
    lines, order_days = _load_lines_and_order_days(spark, data_dir)
    replay_period = demand.get_first_order_day(order_days), demand.count_trading_days(
        order_days
    )
    return replay_policies(
        demand.daily_demand(lines, order_days),
        *replay_period,
        load_table(spark, data_dir, "restock_policies"),
    )


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's latest stock with its reorder point, and compute its days of cover."""
    reorder_points = _load_reorder_points(spark, data_dir)
    return stock.compute_stockout_risk(
        reorder_points, load_table(spark, data_dir, "stock_counts")
    )


def restock_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchase proposals in whole packs to the gold layer, and return them."""
    reorder_points = _load_reorder_points(spark, data_dir)
    proposals = stock.build_restock_proposals(
        reorder_points, *load_tables(spark, data_dir, "stock_counts", "restock_orders")
    )
    return overwrite_and_read_table(
        proposals, ScratchLake(spark).gold / stock.PROPOSALS_TABLE
    )


def excess_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stock would still be above the reorder point in four weeks, with the excess quantity."""
    reorder_points = _load_reorder_points(spark, data_dir)
    return stock.find_excess_stock(
        reorder_points, load_table(spark, data_dir, "stock_counts")
    )


def stockouts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed stockout frequency per restock status."""
    gold = build_reorder_status(
        *load_tables(spark, data_dir, "departments", "products", "order_products")
    )
    return stock.aggregate_stockouts_by_status(
        gold, load_table(spark, data_dir, "stock_counts")
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's out-of-stock periods from its stock counts."""
    return stock.find_stockout_spells(load_table(spark, data_dir, "stock_counts"))


def demand_while_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's demand during stockouts."""
    return stock.aggregate_demand_by_stock_state(
        *load_tables_in_sized_session(
            spark, data_dir, "order_products", "checkouts", "stock_counts"
        )
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stock count with the previous count plus deliveries minus demand."""
    table_names = "order_products", "checkouts", "stock_counts", "restock_orders"
    lines, checkouts, stock_counts, purchases = load_tables_in_sized_session(
        spark, data_dir, *table_names
    )
    return stock.reconcile_stock(
        demand.daily_demand(lines, get_order_days(checkouts)), stock_counts, purchases
    )


def _load_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, checkouts = load_tables_in_sized_session(
        spark, data_dir, "order_products", "checkouts"
    )
    return demand.daily_demand(lines, get_order_days(checkouts))


def _load_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_reorder_points_from_lines(
        *load_tables_in_sized_session(
            spark, data_dir, "order_products", "checkouts", "restock_policies"
        )
    )


def _load_lines_and_order_days(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load order lines and order days. The days are materialized, as both the join and the date range use them."""
    lines, checkouts = load_tables_in_sized_session(
        spark, data_dir, "order_products", "checkouts"
    )
    return lines, materialize(get_order_days(checkouts), "order-days")
