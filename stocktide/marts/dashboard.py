"""Reorder pressure metrics by department, status and product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.statistics import sum_or_zero
from stocktide.functions.status import CRITICAL, DEFAULT_THRESHOLDS, RestockThresholds
from stocktide.operators.joins import (
    clear_output_partitioning,
    join_dimension,
    deduplicate_by_key,
)
from stocktide.operators.running import aggregate_preceding_rows, total
from stocktide.plans.gold import (
    build_product_info,
    aggregate_product_sales,
    with_sales,
    with_status,
)
from stocktide.plans.gold_view import open_gold
from stocktide.sources.lake import Lake
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import union_by_name

CANDIDATE_THRESHOLDS = tuple(
    RestockThresholds(normal, critical)
    for normal in (10, 100, 500, 1000, 2000)
    for critical in (50, 500, 2500, 5000, 10000)
    if critical > normal
)


def compute_department_pressure(gold: DataFrame) -> DataFrame:
    """Aggregate the gold table by department name. ``priority`` 1 has the most reorders, and ties share a priority.

    The unpartitioned window is safe: it ranks one row per department, and a shop has only a few dozen.
    """
    department_totals = gold.groupBy("department").agg(
        F.expr("count(*) AS product_count"),
        F.expr(f"count_if(inventory_status = '{CRITICAL}') AS critical_products"),
        F.expr("sum(total_units_sold) AS total_units_sold"),
        F.expr("sum(total_times_reordered) AS total_times_reordered"),
    )
    return department_totals.withColumn(
        "priority", F.rank().over(Window.orderBy(F.desc("total_times_reordered")))
    )


def compute_status_distribution(gold: DataFrame) -> DataFrame:
    """Aggregate the gold table by status and add each status's product share. The window covers at most three rows."""
    status_totals = gold.groupBy("inventory_status").agg(
        F.expr("count(*) AS product_count"),
        F.expr("sum(total_units_sold) AS total_units_sold"),
        F.expr("sum(total_times_reordered) AS total_times_reordered"),
    )
    return status_totals.selectExpr(
        "inventory_status",
        "product_count",
        "product_count / sum(product_count) OVER () AS product_share",
        "total_units_sold",
        "total_times_reordered",
    )


def get_high_risk_products(gold: DataFrame, top: int = 50) -> DataFrame:
    """Return the ``top`` gold rows by reorders. Each task keeps a local top-k, and only the final rows are ranked."""
    sort_order = [
        F.desc("total_times_reordered"),
        *map(F.asc_nulls_last, ("product_id", "product_name", "department")),
    ]
    return (
        gold.orderBy(*sort_order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("risk_rank"), "*"
        )
    )


def build_dashboard_panels(gold: DataFrame, top: int = 50) -> DataFrame:
    """Union the department, status and product panels, each ranked by reorders. ``gold`` is computed only once."""
    gold = materialize(gold, "dashboard-gold")
    critical_count = F.expr(
        f"IF(inventory_status = '{CRITICAL}', product_count, 0) AS critical_products"
    )
    statuses = compute_status_distribution(gold).select("*", critical_count)
    products = get_high_risk_products(gold, top).selectExpr("*", "1L AS product_count")
    panels = [
        compute_department_pressure(gold).selectExpr(
            "*", "'department' AS panel", "department AS label"
        ),
        statuses.selectExpr("*", "'status' AS panel", "inventory_status AS label"),
        products.select("*", critical_count).selectExpr(
            "*", "'product' AS panel", "product_name AS label"
        ),
    ]
    rank_window = Window.partitionBy("panel").orderBy(
        F.desc("total_times_reordered"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("label"),
    )
    return union_by_name(panels).select(
        "panel",
        F.row_number().over(rank_window).alias("position"),
        *("label", "product_id", "product_count", "critical_products"),
        F.col("total_units_sold").alias("units"),
        F.col("total_times_reordered").alias("reorders"),
    )


def build_lake_dashboard(lake: Lake) -> DataFrame:
    """Run ``build_dashboard_panels`` on the lake's gold view, as of its latest refresh or ingestion."""
    return build_dashboard_panels(open_gold(lake))


def get_department_top_products(
    departments: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    top: int = 5,
    thresholds: RestockThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each department's most reordered products, with their share of its reorders.

    Department totals are aggregated separately to leave a pure top-k window. Spark applies the limit
    in each task before the shuffle, so a large department is never fully sorted in a single task.
    """
    department_products = build_product_info(
        products.filter("product_id IS NOT NULL"), departments
    )
    department_products = with_sales(
        department_products.select("product_id", "department").distinct(),
        aggregate_product_sales(lines),
    )
    department_totals = department_products.groupBy(
        F.expr("department AS totalled")
    ).agg(F.expr("sum(total_times_reordered) AS reorders"))
    rank_window = Window.partitionBy("department").orderBy(
        F.desc("total_times_reordered"), "product_id"
    )
    top_products = department_products.withColumn(
        "department_rank", F.row_number().over(rank_window)
    ).filter(f"department_rank <= {top}")
    return (
        with_status(top_products, thresholds)
        .join(department_totals, F.expr("department <=> totalled"))
        .selectExpr(
            "department",
            "department_rank",
            "product_id",
            "total_times_reordered",
            "try_divide(total_times_reordered, reorders) AS reorder_share",
            "inventory_status",
        )
    )


def roll_up_reorders(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up unit, reorder, order and product counts by aisle, by department and overall.

    Only the distinct order counts need the order lines; the other measures roll up from per-product totals.
    Orders are counted separately per level to avoid tripling the lines in each task.
    """
    product_hierarchy = deduplicate_by_key(
        products, "product_id", "department_id", "aisle_id"
    )
    level = F.expr(
        "elt(1 + grouping(department_id) + grouping(aisle_id), 'aisle', 'department', 'total') AS level"
    )
    product_totals = lines.groupBy("product_id").agg(
        F.expr("count(order_id) AS units"),
        F.expr("sum(reordered) AS reorders"),
        F.expr("count(reordered) AS flags"),
    )
    rollup_totals = (
        product_totals.join(product_hierarchy, "product_id", "left")
        .rollup("department_id", "aisle_id")
        .agg(
            level,
            *(
                F.sum(measure).alias(measure)
                for measure in ("units", "reorders", "flags")
            ),
            F.expr("count(product_id) AS product_count"),
        )
    )
    enriched_lines = clear_output_partitioning(
        join_dimension(lines, product_hierarchy, "product_id", "left")
    )
    groupings = [
        enriched_lines.groupBy(
            F.lit("aisle").alias("level"), "department_id", "aisle_id"
        ),
        enriched_lines.groupBy(F.lit("department").alias("level"), "department_id"),
        lines.groupBy(F.lit("total").alias("level")),
    ]
    order_counts = [
        grouping.agg(F.expr("count(DISTINCT order_id) AS order_count"))
        for grouping in groupings
    ]
    return (
        union_by_name([rollup_totals, *order_counts])
        .groupBy("level", "department_id", "aisle_id")
        .agg(
            *(
                sum_or_zero(measure).alias(measure)
                for measure in ("units", "reorders", "order_count", "product_count")
            ),
            F.expr("try_divide(sum(reorders), sum(flags)) AS reorder_rate"),
        )
    )


def compute_threshold_sensitivity(
    products: DataFrame,
    lines: DataFrame,
    candidates: Sequence[RestockThresholds] = CANDIDATE_THRESHOLDS,
    current: RestockThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """For each candidate threshold pair, count the products per status and those that would change status.

    All metrics derive from a single aggregation that counts the products above each threshold.
    """
    thresholds = sorted(
        {
            threshold
            for pair in (*candidates, current)
            for threshold in (pair.normal, pair.critical)
        }
    )
    map_entries = ", ".join(
        f"{threshold}, count_if(total_times_reordered > {threshold})"
        for threshold in thresholds
    )
    counts = _aggregate_catalogue_sales(products, lines).selectExpr(
        "count(*) AS products", f"map({map_entries}) AS above"
    )

    def build_scenario_expr(pair: RestockThresholds) -> str:
        low_normal, high_normal = sorted((pair.normal, current.normal))
        low_critical, high_critical = sorted((pair.critical, current.critical))
        unchanged_normal = f"greatest(above[{high_normal}] - above[{low_critical}], 0)"
        return f"""struct({pair.normal} AS normal_threshold,
                          {pair.critical} AS critical_threshold,
                          above[{pair.critical}] AS critical_products,
                          above[{pair.normal}] - above[{pair.critical}] AS normal_products,
                          products - above[{pair.normal}] AS sufficient_products,
                          above[{low_normal}] - above[{high_critical}] - {unchanged_normal} AS changed_products)"""

    return counts.selectExpr(
        f"inline(array({', '.join(map(build_scenario_expr, candidates))}))"
    )


def assign_abc_classes(
    products: DataFrame, lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by units sold and assign ABC classes by the cumulative share of higher-ranked products.

    A product that crosses a cutoff gets the higher class, and unsold products are class 'C'.
    """
    product_sales = _aggregate_catalogue_sales(products, lines).selectExpr(
        "product_id", "total_units_sold AS units"
    )
    ranked = aggregate_preceding_rows(
        product_sales,
        group=[],
        order=[F.desc("units"), "product_id"],
        folds={"products_before": total(F.lit(1)), "units_before": total("units")},
    )
    return ranked.withColumn(
        "all_units", ranked.selectExpr("sum(units)").scalar()
    ).selectExpr(
        "product_id",
        "units",
        "products_before + 1 AS sales_rank",
        "try_divide(units_before + units, all_units) AS cumulative_share",
        f"""CASE WHEN units_before * 100 < all_units * {a_percent} THEN 'A'
                 WHEN units_before * 100 < all_units * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def _aggregate_catalogue_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales totals for each distinct product id in the catalogue, with zeros for unsold products."""
    product_ids = products.select("product_id").dropna().distinct()
    return product_ids.join(
        aggregate_product_sales(lines), "product_id", "left"
    ).fillna(0)
