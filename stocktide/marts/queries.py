"""Dashboard query entry points. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktide.marts import dashboard, estimates, shoppers
from stocktide.plans.gold import GOLD_INPUTS, build_reorder_status
from stocktide.plans.gold_view import define_gold_view
from stocktide.plans.silver import replace_silver
from stocktide.sources.lake import ScratchLake, overwrite_and_read_table
from stocktide.sources.tables import (
    load_tables_in_sized_session,
    load_sources,
    load_table,
    load_tables,
)


def department_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by replenishment pressure, with product, unit, reorder and critical product counts."""
    return dashboard.compute_department_pressure(_build_gold(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of products, units and reorders across the three restock statuses."""
    return dashboard.compute_status_distribution(_build_gold(spark, data_dir))


def high_risk_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 gold rows by reorder count."""
    return dashboard.get_high_risk_products(_build_gold(spark, data_dir))


def dashboard_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a lake's silver layer, then build the three dashboard panels from its gold view."""
    lake = ScratchLake(spark)
    replace_silver(lake, load_sources(spark, data_dir, GOLD_INPUTS))
    define_gold_view(lake)
    return dashboard.build_lake_dashboard(lake)


def department_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reordered products in each department."""
    tables = load_tables(spark, data_dir, "departments", "products", "order_products")
    return dashboard.get_department_top_products(*tables)


def reorder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, reorders and orders to aisle, department and grand total levels."""
    return dashboard.roll_up_reorders(
        *load_tables_in_sized_session(spark, data_dir, "products", "order_products")
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each restock status under alternative thresholds."""
    return dashboard.compute_threshold_sensitivity(
        *load_tables(spark, data_dir, "products", "order_products")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of units sold."""
    return dashboard.assign_abc_classes(
        *load_tables(spark, data_dir, "products", "order_products")
    )


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and reorders by weekday and hour."""
    return shoppers.compute_demand_by_weekday_hour(
        *_load_orders_and_lines(spark, data_dir)
    )


def reorder_rate_by_gap_and_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate by days since the prior order and cart position."""
    return shoppers.compute_reorder_rate_by_gap_and_position(
        *_load_orders_and_lines(spark, data_dir)
    )


def user_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's order timeline, measured in days since their first order."""
    return shoppers.build_order_timeline(*_load_orders_and_lines(spark, data_dir))


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days between repeat purchases of each product by the same user."""
    return shoppers.compute_repurchase_intervals(
        *load_tables_in_sized_session(
            spark, data_dir, "grocery_orders", "order_products", "checkouts"
        )
    )


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who buy and who reorder each product."""
    return estimates.estimate_product_buyers(*_load_orders_and_lines(spark, data_dir))


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly buyer sketches per department, then estimate every rollup level from the sketches alone."""
    tables = load_tables_in_sized_session(
        spark, data_dir, "products", "grocery_orders", "order_products", "checkouts"
    )
    sketches = overwrite_and_read_table(
        estimates.build_weekly_buyer_sketches(*tables),
        ScratchLake(spark).gold / "weekly_buyers",
    )
    return estimates.roll_up_buyers(sketches)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket size quantiles per weekday."""
    return estimates.estimate_basket_size_quantiles(
        *_load_orders_and_lines(spark, data_dir)
    )


def approx_heavy_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of all reorders, with approximate counts."""
    return estimates.find_reorder_heavy_hitters(
        load_table(spark, data_dir, "order_products")
    )


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_reorder_status(
        *load_tables(spark, data_dir, "departments", "products", "order_products")
    )


def _load_orders_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables_in_sized_session(
        spark, data_dir, "grocery_orders", "order_products"
    )
