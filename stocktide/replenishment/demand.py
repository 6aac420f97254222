"""Daily demand per product, and metrics derived from that time series.

Order lines are aggregated per product and day before any sort. Each product's window partition therefore
has at most one row per calendar day, regardless of how many lines the product has.
``order_days`` is the output of ``orders.get_order_days``, which jobs materialize if they use it more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stocktide.functions.statistics import (
    population_stddev,
    scaled_variance,
    square,
    sum_or_zero,
)
from stocktide.functions.status import DEFAULT_THRESHOLDS, RestockThresholds
from stocktide.operators.joins import join_dimension


def get_dated_lines(lines: DataFrame, order_days: DataFrame) -> DataFrame:
    """Return the order lines that have a product id and an order ``day``, with ``units`` set to 1."""
    dated_lines = join_dimension(
        lines.filter("product_id IS NOT NULL"), order_days, "order_id"
    )
    return dated_lines.withColumn("units", F.lit(1))


def daily_demand(lines: DataFrame, order_days: DataFrame) -> DataFrame:
    """Aggregate ``units`` and ``reorders`` per ``product_id`` and ``day``. Days without a sale have no row."""
    return (
        get_dated_lines(lines, order_days)
        .groupBy("product_id", "day")
        .agg(F.expr("count(*) AS units"), sum_or_zero("reordered").alias("reorders"))
    )


def get_first_order_day(order_days: DataFrame) -> Column:
    """Return the earliest order date as a scalar subquery."""
    return order_days.selectExpr("min(day)").scalar()


def count_trading_days(order_days: DataFrame) -> Column:
    """Count the days from the first to the last order, inclusive, as a scalar subquery; 1 if there are no orders."""
    return order_days.selectExpr(
        "coalesce(datediff(max(day), min(day)), 0) + 1L"
    ).scalar()


def product_day_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date. Range frame offsets are in days."""
    return Window.partitionBy("product_id").orderBy(F.unix_date("day"))


def cumulative_sum(column: Column | str, offset_days: int) -> Column:
    """Return the per-product cumulative sum of ``column`` through the row's ``day`` plus ``offset_days``.

    A trailing sum is the difference of two cumulative sums. Each takes a single pass, whereas a sliding
    frame is recomputed for every row.
    """
    cumulative_window = product_day_window().rangeBetween(
        Window.unboundedPreceding, offset_days
    )
    return F.coalesce(F.sum(column).over(cumulative_window), F.lit(0))


def build_demand_series(daily: DataFrame) -> DataFrame:
    """Return daily demand with trailing averages over 7 and 28 calendar days and the days since the last sale."""
    previous_day = F.lag("day").over(product_day_window())
    return daily.select(
        "product_id",
        F.col("day").alias("demand_date"),
        "units",
        "reorders",
        *(
            (
                (cumulative_sum("units", 0) - cumulative_sum("units", -days)) / days
            ).alias(f"avg_{days}_days")
            for days in (7, 28)
        ),
        F.datediff("day", previous_day).alias("days_since_last_sale"),
    )


def detect_demand_spikes(
    daily: DataFrame,
    first_day: Column,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_units: int = 5,
) -> DataFrame:
    """Find days when a product's demand is more than ``z_threshold`` standard deviations above its trailing mean.

    A day is evaluated only if a full baseline period has elapsed since ``first_day``. The comparison is
    squared and scaled to integers, so that rounding errors can't turn a tie into a spike.
    """
    with_baseline = daily.withColumn("squared", square("units")).withColumns(
        {
            "total": cumulative_sum("units", -1)
            - cumulative_sum("units", -1 - baseline_days),
            "squares": cumulative_sum("squared", -1)
            - cumulative_sum("squared", -1 - baseline_days),
        }
    )
    baseline_stats = F.lit(baseline_days), F.col("total"), F.col("squares")
    scaled_deviation = F.expr(f"units * {baseline_days} - total")
    return (
        with_baseline.filter(f"units >= {min_units}")
        .filter(F.datediff("day", first_day) >= baseline_days)
        .filter(
            (scaled_deviation > 0)
            & (
                square(scaled_deviation)
                > scaled_variance(*baseline_stats) * z_threshold**2
            )
        )
        .select(
            "product_id",
            F.col("day").alias("demand_date"),
            "units",
            F.expr(f"total / {baseline_days} AS baseline_mean"),
            population_stddev(*baseline_stats).alias("baseline_stddev"),
        )
    )


def estimate_intermittent_rate(
    daily: DataFrame, first_day: Column, smoothing: float = 0.1
) -> DataFrame:
    """Estimate daily demand with Croston's method: smoothed demand size divided by smoothed inter-demand interval.

    Exponential smoothing is expanded into a weighted sum, so no row depends on the previous row's result.
    """
    day_window = product_day_window()
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sales = daily.withColumns(
        {
            "previous_day": F.lag("day").over(day_window),
            "later_sales": F.count("day").over(unbounded_window)
            - F.row_number().over(day_window),
        }
    )
    weighted_sales = sales.withColumns(
        {
            "waited": F.datediff(
                "day", F.coalesce("previous_day", F.date_sub(first_day, 1))
            ),
            "weight": F.expr(
                f"pow(1 - {smoothing}D, later_sales) * nvl2(previous_day, {smoothing}D, 1)"
            ),
        }
    )
    return (
        weighted_sales.groupBy("product_id")
        .agg(
            F.expr("count(*) AS sale_days"),
            F.expr("sum(weight * units) AS smoothed_size"),
            F.expr("sum(weight * waited) AS smoothed_interval"),
        )
        .withColumn("daily_rate", F.expr("smoothed_size / smoothed_interval"))
    )


def find_status_crossings(
    daily: DataFrame, thresholds: RestockThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the dates when each product's cumulative reorders first exceeded the normal and critical thresholds."""
    return (
        daily.withColumn("so_far", cumulative_sum("reorders", 0))
        .groupBy("product_id")
        .agg(
            F.expr("min(day) AS first_sold_on"),
            F.expr("sum(reorders) AS dated_reorders"),
            F.expr(
                f"min(day) FILTER (WHERE so_far > {thresholds.normal}) AS normal_on"
            ),
            F.expr(
                f"min(day) FILTER (WHERE so_far > {thresholds.critical}) AS critical_on"
            ),
        )
        .withColumn("days_to_critical", F.datediff("critical_on", "first_sold_on"))
    )
