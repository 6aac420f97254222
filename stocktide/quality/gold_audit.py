"""Diagnose gold test failures and reconcile gold totals with the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.statistics import sum_or_zero
from stocktide.operators.joins import join_dimension
from stocktide.sources.tables import create_small_df, union_by_name

BUCKETS = (
    "null_product",
    "unlisted_product",
    "null_order",
    "counted_once",
    "counted_repeatedly",
)


def count_gold_rows_per_product(
    products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count ``product_rows`` and the resulting ``gold_rows`` per ``product_id``, including null.

    The join fan-out is computed without materializing the rows, so heavily duplicated ids add no extra cost.
    """
    department_counts = departments.groupBy("department_id").agg(
        F.expr("count(*) AS listings")
    )
    return (
        join_dimension(products, department_counts, "department_id", "left")
        .groupBy("product_id")
        .agg(
            F.expr("sum(coalesce(listings, 1)) AS gold_rows"),
            F.expr("count(*) AS product_rows"),
        )
    )


def find_gold_key_failures(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the product ids that fail gold's key tests.

    If ``gold_rows`` exceeds ``product_rows``, the product joins to a duplicated department id.
    """
    return (
        count_gold_rows_per_product(products, departments)
        .filter("product_id IS NULL OR gold_rows > 1")
        .selectExpr(
            "IF(product_id IS NULL, 'not_null', 'unique') AS test_name",
            "product_id",
            "gold_rows",
            "product_rows",
        )
    )


def reconcile_gold(
    departments: DataFrame, products: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Aggregate all order lines into five buckets, by whether gold drops them, counts them once or overcounts them."""
    source_totals = order_lines.groupBy(
        "product_id", F.expr("order_id IS NOT NULL AS has_order")
    ).agg(
        F.expr("count(*) AS source_lines"),
        sum_or_zero("reordered").alias("source_reorders"),
    )
    classified = source_totals.join(
        count_gold_rows_per_product(products, departments), "product_id", "left"
    ).selectExpr(
        """CASE WHEN product_id IS NULL THEN 'null_product'
                WHEN gold_rows IS NULL THEN 'unlisted_product'
                WHEN NOT has_order THEN 'null_order'
                WHEN gold_rows = 1 THEN 'counted_once'
                ELSE 'counted_repeatedly' END AS bucket""",
        "source_lines",
        "source_reorders",
        "IF(has_order, source_lines * gold_rows, 0) AS gold_units",
        "source_reorders * gold_rows AS gold_reorders",
    )
    all_buckets = create_small_df(
        order_lines.sparkSession, [(bucket,) for bucket in BUCKETS], "bucket string"
    )
    return (
        union_by_name([classified, all_buckets])
        .groupBy("bucket")
        .agg(
            *(sum_or_zero(measure).alias(measure) for measure in classified.columns[1:])
        )
    )
