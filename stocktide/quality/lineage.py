"""Lineage from bronze files to gold products, and the impact of removing a single file.

Runs are processed independently. Order lines are pre-aggregated per product and file, so even a high-volume
product has only one lineage row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.statistics import sum_or_zero
from stocktide.functions.status import (
    DEFAULT_THRESHOLDS,
    RestockThresholds,
    inventory_status,
)
from stocktide.operators.joins import join_dimension
from stocktide.plans.gold import GOLD_INPUTS
from stocktide.plans.silver import parse_typed_records
from stocktide.sources.schemas import DEPARTMENTS, ORDER_PRODUCTS, PRODUCTS
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import union_by_name

LINEAGE_TABLE = "product_lineage"

_FILE_KEY = ("folder", "run_id", "file_number")
_PRODUCT_KEY = ("run_id", "product_id")


def build_product_lineage(records: DataFrame) -> DataFrame:
    """Return one row for each product in a run's products table and each file it depends on.

    ``reorders`` is the file's contribution to the product's reorder total. ``places`` is true if the file contains
    either side of a join match between the product and a department.
    """
    products = parse_typed_records(records, PRODUCTS).filter("product_id IS NOT NULL")
    departments = parse_typed_records(records, DEPARTMENTS).selectExpr(
        "run_id", "department_id", "file_number AS department_file"
    )
    products = join_dimension(
        products, departments.distinct(), ["run_id", "department_id"], "left"
    )
    products = materialize(
        products.select(*_FILE_KEY, "product_id", "department_file").distinct(),
        "listings",
    )
    unpivot_expr = f"stack(2, folder, file_number, '{DEPARTMENTS.name}', department_file) AS (folder, file_number)"
    dimension_lineage = (
        products.selectExpr(*_PRODUCT_KEY, unpivot_expr, "department_file")
        .filter("file_number IS NOT NULL")
        .groupBy(*_FILE_KEY, "product_id")
        .agg(F.expr("count(department_file) > 0 AS places"), F.expr("0L AS reorders"))
    )
    sales = parse_typed_records(records, ORDER_PRODUCTS).groupBy(
        *_FILE_KEY, "product_id"
    )
    sales = sales.agg(
        F.expr("false AS places"), sum_or_zero("reordered").alias("reorders")
    )
    return dimension_lineage.unionByName(
        join_dimension(sales, products, _PRODUCT_KEY, "left_semi")
    )


def compute_file_removal_impact(
    records: DataFrame,
    lineage: DataFrame,
    thresholds: RestockThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the products that depend on each file.

    Also count those that would be dropped, lose their department or change status if the file were removed.
    """
    product_totals = lineage.groupBy(*_PRODUCT_KEY).agg(
        F.expr(f"count_if(folder = '{PRODUCTS.name}') AS listing_files"),
        F.expr(f"count_if(folder = '{PRODUCTS.name}' AND places) AS placing_listings"),
        F.expr(f"count_if(folder = '{DEPARTMENTS.name}') AS department_files"),
        F.expr("sum(reorders) AS all_reorders"),
    )
    current_status = inventory_status(F.col("all_reorders"), thresholds)
    status_without_file = inventory_status(
        F.expr("all_reorders - reorders"), thresholds
    )
    loses_department = f"IF(folder = '{PRODUCTS.name}', placing_listings = 1 AND listing_files > 1, department_files = 1)"
    all_files = (
        records.filter(F.col("folder").isin(*GOLD_INPUTS)).select(*_FILE_KEY).distinct()
    )
    return (
        union_by_name(
            [join_dimension(lineage, product_totals, _PRODUCT_KEY), all_files]
        )
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("count(product_id) AS products_fed"),
            F.expr(
                f"count_if(folder = '{PRODUCTS.name}' AND listing_files = 1) AS products_lost"
            ),
            F.expr(f"count_if(places AND {loses_department}) AS products_unplaced"),
            F.count_if(current_status != status_without_file).alias("status_changes"),
        )
    )
