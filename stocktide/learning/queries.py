"""Entry points for the ML models, each taking a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktide.learning import next_basket
from stocktide.learning.departments import predict_departments
from stocktide.learning.forecast import forecast_held_out_weeks
from stocktide.learning.lead_times import predict_recent_lead_times
from stocktide.learning.segments import assign_demand_segments
from stocktide.plans.orders import get_order_days
from stocktide.replenishment.demand import daily_demand
from stocktide.sources.tables import (
    load_tables_in_sized_session,
    load_table,
    load_tables,
)


def predict_next_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each product a user bought before is in their held-out last basket."""
    return next_basket.predict_next_reorders(
        *load_tables_in_sized_session(
            spark, data_dir, "grocery_orders", "order_products"
        )
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual demand per product for the last four weeks, which are held out."""
    return forecast_held_out_weeks(
        *load_tables_in_sized_session(spark, data_dir, "order_products", "checkouts")
    )


def predict_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lead time in days for restock orders from the last eight weeks, including open orders."""
    return predict_recent_lead_times(load_table(spark, data_dir, "restock_orders"))


def predict_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's department from its name, to fill in missing departments and flag incorrect ones."""
    return predict_departments(*load_tables(spark, data_dir, "departments", "products"))


def product_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by demand volume, regularity and variability."""
    order_lines, checkouts = load_tables_in_sized_session(
        spark, data_dir, "order_products", "checkouts"
    )
    return assign_demand_segments(daily_demand(order_lines, get_order_days(checkouts)))
