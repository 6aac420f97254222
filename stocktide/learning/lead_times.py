"""Predict purchase lead times as the supplier's typical lead time plus a weekday effect.

Both terms are medians, which minimise absolute error and are robust to outliers such as a delivery
recorded months late. They are computed exactly from counts per supplier, weekday and lead time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.operators.quantiles import median, rank_histogram
from stocktide.replenishment.suppliers import with_lead_days
from stocktide.sources.scratch import materialize

# Pseudo-count that shrinks estimates based on few deliveries toward the global estimate.
_PRIOR_DELIVERIES = 1


def predict_recent_lead_times(purchases: DataFrame, recent_days: int = 56) -> DataFrame:
    """Predict lead times for purchases in the last ``recent_days``, training on deliveries received before then."""
    cutoff = purchases.selectExpr(f"date_sub(max(ordered_on), {recent_days})").scalar()
    purchases = with_lead_days(purchases).withColumn("weekday", F.weekday("ordered_on"))
    delivered = purchases.filter(
        F.isnotnull("lead_days") & (F.col("received_on") <= cutoff)
    )
    history = delivered.groupBy("supplier_id", "weekday", "lead_days").agg(
        F.expr("count(*) AS deliveries")
    )
    history = materialize(history, "deliveries")

    global_stats = _compute_group_stats(
        history.withColumn("everyone", F.lit(0)), "everyone", "lead_days"
    ).first()
    global_median, global_mean = (
        (global_stats["median"], global_stats["mean"]) if global_stats else (0.0, 0.0)
    )
    supplier_estimates = _compute_group_stats(
        history, "supplier_id", "lead_days"
    ).selectExpr(
        "supplier_id",
        f"{global_median}D + trust * (median - {global_median}D) AS supplier_days",
    )
    residual_days = F.expr("round(lead_days - supplier_days)")
    residuals = join_dimension(history, supplier_estimates, "supplier_id").withColumn(
        "extra", residual_days
    )
    weekday_effects = _compute_group_stats(residuals, "weekday", "extra").selectExpr(
        "weekday", "trust * median AS weekday_days"
    )

    holdout = purchases.filter(F.col("ordered_on") > cutoff)
    holdout = join_dimension(
        join_dimension(holdout, supplier_estimates, "supplier_id", "left"),
        weekday_effects,
        "weekday",
        "left",
    )
    return holdout.selectExpr(
        "restock_id",
        "lead_days AS actual_days",
        f"{global_mean}D AS baseline_days",
        f"greatest(coalesce(supplier_days, {global_median}D) + coalesce(weekday_days, 0), 0) AS predicted_days",
    )


def _compute_group_stats(
    history: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compute each group's ``median`` and ``mean`` of an integer-valued column, and its shrinkage weight ``trust``."""
    histogram = history.groupBy(group_col, value_col).agg(
        F.expr("sum(deliveries) AS deliveries")
    )
    return (
        rank_histogram(histogram, group_col, value_col, "deliveries")
        .groupBy(group_col)
        .agg(
            median(value_col).alias("median"),
            F.expr(f"sum({value_col} * deliveries) / sum(deliveries) AS mean"),
            F.expr(
                f"sum(deliveries) / (sum(deliveries) + {_PRIOR_DELIVERIES}) AS trust"
            ),
        )
    )
