"""Audits of the manually entered policies and purchase orders that feed reorder points and restock proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.replenishment.reorder_points import VALID_SERVICE_LEVEL_CONDITION

# The SQL condition each policy setting must meet for planning to use it unchanged.
VALID_SETTING_RULES = {
    "lead_time_days": "lead_time_days >= 0",
    "safety_stock": "safety_stock >= 0",
    "service_level": VALID_SERVICE_LEVEL_CONDITION,
    "pack_size": "pack_size >= 1",
}
_PURCHASE_DEDUP_KEY = ("product_id", "supplier_id", "ordered_on", "ordered_units")


def audit_policies(policies: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product and ``problem``: a missing policy, an orphaned policy or an invalid setting.

    Planning handles these silently, by falling back to a default or omitting the reorder point.
    """
    listed_products = (
        products.select("product_id")
        .dropna()
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    joined = policies.withColumn("planned", F.lit(True)).join(
        listed_products, "product_id", "full"
    )
    problem_conditions = {
        "no_policy": "planned IS NULL",
        "unlisted_product": "listed IS NULL",
        **{
            f"unusable_{setting}": f"planned AND ({rule}) IS NOT TRUE"
            for setting, rule in VALID_SETTING_RULES.items()
        },
    }
    problems = F.array(
        *(
            F.when(F.expr(condition), problem)
            for problem, condition in problem_conditions.items()
        )
    )
    return joined.select(
        "product_id", F.explode(F.array_compact(problems)).alias("problem")
    )


def find_duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Find duplicate purchase orders by product, supplier, date and units. The lowest id is the ``original_id``.

    The comparison is null-safe. A duplicate that is ``still_open`` inflates the stock on order.
    """
    with_dedup_key = purchases.withColumn("purchase", F.struct(*_PURCHASE_DEDUP_KEY))
    originals = with_dedup_key.groupBy("purchase").agg(
        F.expr("min(restock_id) AS original_id"), F.expr("count(*) AS entries")
    )
    return (
        join_dimension(with_dedup_key, originals.filter("entries > 1"), "purchase")
        .filter("restock_id != original_id")
        .selectExpr(
            "restock_id",
            "original_id",
            *_PURCHASE_DEDUP_KEY,
            "received_on IS NULL AS still_open",
        )
    )
