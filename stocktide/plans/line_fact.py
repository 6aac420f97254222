"""The denormalized order line fact table that dashboards slice by user, time, product and department."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stocktide.operators.joins import join_dimension, deduplicate_by_key
from stocktide.plans.orders import get_order_days
from stocktide.sources.lake import Lake, read_table, replacing

FACT_TABLE = "order_line_fact"

_ORDER_COLUMNS = ("user_id", "order_number", "order_dow", "order_hour_of_day")


def widen_lines(silver: Mapping[str, DataFrame], checkouts: DataFrame) -> DataFrame:
    """Enrich order lines with order, product and department attributes, keeping one row per line.

    The order and product dimensions are built first, so the order lines go through two joins instead of four.
    """
    orders = deduplicate_by_key(silver["orders"], "order_id", *_ORDER_COLUMNS).join(
        get_order_days(checkouts).withColumnRenamed("day", "order_date"),
        "order_id",
        "full",
    )
    products = join_dimension(
        deduplicate_by_key(
            silver["products"], "product_id", "product_name", "department_id"
        ),
        deduplicate_by_key(silver["departments"], "department_id", "department"),
        "department_id",
        "left",
    )
    order_lines = silver["order_products"]
    return join_dimension(
        join_dimension(order_lines, orders, "order_id", "left"),
        products,
        "product_id",
        "left",
    ).select(
        *order_lines.columns,
        *_ORDER_COLUMNS,
        "order_date",
        "product_name",
        "department_id",
        "department",
    )


def write_line_fact(
    lake: Lake,
    silver: Mapping[str, DataFrame],
    checkouts: DataFrame,
    partition_by_date: bool = False,
) -> DataFrame:
    """Overwrite and return the gold fact table. Raise without replacing it if the joins changed the row count.

    ``partition_by_date`` partitions by order date, so dashboards read only the days they show. This costs
    an extra shuffle, which splits skewed dates and keeps every task from writing to every partition.
    """
    fact_df = widen_lines(silver, checkouts)
    if partition_by_date:
        fact_df = fact_df.hint("rebalance", "order_date")
    with replacing() as replacement:
        row_count = replacement.write(
            fact_df, lake.gold / FACT_TABLE, "order_date" if partition_by_date else None
        )
        expected_count = silver["order_products"].count()
        if row_count != expected_count:
            raise RuntimeError(
                f"{FACT_TABLE} would have {row_count} rows for {expected_count} order lines"
            )
    return read_table(lake.gold / FACT_TABLE, fact_df.schema)
