"""The gold model: every product with its department, sales, reorders and restock status."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.status import (
    DEFAULT_THRESHOLDS,
    RestockThresholds,
    inventory_status,
)
from stocktide.operators.joins import join_dimension
from stocktide.quality.data_tests import (
    DataTest,
    DataTestReport,
    not_null,
    run_data_tests,
    unique,
)
from stocktide.sources.lake import Lake, overwrite_and_read_table

GOLD_MODEL = "gold_reorder_status"
GOLD_INPUTS = ("departments", "products", "order_products")
DESCRIPTION = (
    "Restock status of every product, from how often shoppers have bought it again"
)
COLUMN_DESCRIPTIONS = {
    "product_id": "The product; tested to be unique and not null",
    "product_name": "Its name, as the catalogue has it",
    "department": "The name of its department; null if that is missing or unknown",
    "total_units_sold": "Its order lines that belong to an order; one line is one unit",
    "total_times_reordered": "The sum of the reordered flag over all its lines",
    # Spark keeps only column comments on a temporary view, so the model description is repeated here.
    "inventory_status": DESCRIPTION,
}
DECLARED_TESTS = (
    DataTest("stg_order_products", "reordered", not_null),
    DataTest(GOLD_MODEL, "product_id", unique),
    DataTest(GOLD_MODEL, "product_id", not_null),
)


def aggregate_product_sales(order_lines: DataFrame) -> DataFrame:
    """Aggregate units and reorders per ``product_id``. Reorders are null if all of a product's flags are null.

    This is the model's only scan of the order lines. Partial aggregation limits skew: even a
    product that is in every order shuffles only one row per task.
    """
    return order_lines.groupBy("product_id").agg(
        F.count("order_id").alias("total_units_sold"),
        F.sum("reordered").alias("total_times_reordered"),
    )


def build_product_info(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Join products to their department names. Duplicates are kept so the data tests can detect them."""
    return products.join(departments, "department_id", "left").select(
        "product_id", "product_name", "department"
    )


def with_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Add sales totals to ``products``, defaulting to 0 for products with no sales."""
    return join_dimension(products, sales, "product_id", "left").fillna(
        0, ["total_units_sold", "total_times_reordered"]
    )


def with_status(
    totals: DataFrame, thresholds: RestockThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    return totals.withColumn(
        "inventory_status", inventory_status(F.col("total_times_reordered"), thresholds)
    )


def build_reorder_status(
    departments: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    thresholds: RestockThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the gold model. Order lines with no match in ``products`` are excluded."""
    return with_status(
        with_sales(
            build_product_info(products, departments),
            aggregate_product_sales(order_lines),
        ),
        thresholds,
    )


def publish_gold(
    silver: Mapping[str, DataFrame],
    thresholds: RestockThresholds = DEFAULT_THRESHOLDS,
    store_in: Lake | None = None,
) -> DataFrame:
    """Expose each silver table as the view ``stg_NAME`` and the model as ``gold_reorder_status``.

    The view recomputes the model on every read. With ``store_in``, the model is materialized once in that
    lake's gold layer and the view reads the stored table, which suits read-heavy workloads.
    """
    spark = silver["products"].sparkSession
    for name, df in silver.items():
        df.createOrReplaceTempView(f"stg_{name}")
    model = build_reorder_status(
        spark.table("stg_departments"),
        spark.table("stg_products"),
        spark.table("stg_order_products"),
        thresholds,
    )
    if store_in:
        model = overwrite_and_read_table(model, store_in.gold / GOLD_MODEL)

    # View comments can only be set in SQL, which needs a named view to select from.
    model.createOrReplaceTempView(f"{GOLD_MODEL}_rows")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {build_commented_view_ddl(GOLD_MODEL, f'{GOLD_MODEL}_rows')}"
    )
    return spark.table(GOLD_MODEL)


def build_commented_view_ddl(view_name: str, source: str) -> str:
    column_defs = ", ".join(
        f"{name} COMMENT '{comment}'" for name, comment in COLUMN_DESCRIPTIONS.items()
    )
    return f"{view_name} ({column_defs}) COMMENT '{DESCRIPTION}' AS SELECT {', '.join(COLUMN_DESCRIPTIONS)} FROM {source}"


@dataclass(frozen=True)
class GoldBuild:
    model: DataFrame
    tests: DataTestReport


def build_and_test(
    silver: Mapping[str, DataFrame],
    thresholds: RestockThresholds = DEFAULT_THRESHOLDS,
    store_in: Lake | None = None,
    tests: Sequence[DataTest] = DECLARED_TESTS,
) -> GoldBuild:
    """Publish the model, then run the ``tests``. Failures are reported but do not filter out any rows."""
    model = publish_gold(silver, thresholds, store_in)
    return GoldBuild(model, run_data_tests(model.sparkSession, tests))
