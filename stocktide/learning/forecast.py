"""Weekly demand forecasting with a single global model for all products.

A forecast is a linear combination of the product's average demand over several lookback windows. The weights,
and how they vary with the horizon, are fitted using every earlier week of every product as a forecast origin.
Pooling products gives reliable forecasts for slow movers with too few sales to fit on their own.
Only weeks with at least one order are used, so a store closure or a mistyped date adds no empty history.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.columns import evaluate_once
from stocktide.functions.ranges import long_array
from stocktide.learning.linear import linear_score
from stocktide.operators.joins import join_dimension
from stocktide.plans.orders import get_order_days
from stocktide.sources.scratch import materialize, materialize_with_metrics

HORIZON_WEEKS = 4
LOOK_BACK_WEEKS = {"last_week": 1, "last_month": 4, "last_quarter": 12, "last_year": 52}

_FEATURES = [*LOOK_BACK_WEEKS, "all_weeks", "drift"]


def forecast_held_out_weeks(order_lines: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Forecast the last four weeks from all earlier data, alongside actual demand and a naive baseline."""
    order_days, metrics = materialize_with_metrics(
        get_order_days(checkouts), "order-days", last=F.max(F.unix_date("day"))
    )
    origin = (metrics["last"] or 0) + 1 - 7 * HORIZON_WEEKS
    order_weeks = order_days.selectExpr(
        "order_id", f"CAST(floor((unix_date(day) - {origin}) / 7) AS INT) AS week"
    )
    trading_weeks = sorted(
        week
        for (week,) in order_weeks.filter("week < 0")
        .select("week")
        .distinct()
        .collect()
    )
    sales = join_dimension(
        order_lines.filter("product_id IS NOT NULL"), order_weeks, "order_id"
    )
    history = materialize(
        _with_rolling_averages(
            _cap_outlier_weeks(_build_weekly_series(sales, trading_weeks)),
            len(trading_weeks),
        ),
        "weekly-demand",
    )

    forecast = _fit(
        _build_examples(history, "usual_ahead").filter("actual_units IS NOT NULL")
    )
    return _build_examples(history.filter("weeks_back = 0"), "ahead").select(
        "product_id",
        F.expr("week + 1 AS week_ahead"),
        F.date_from_unix_date(origin + 7 * F.col("week")).alias("week_start"),
        "actual_units",
        "naive_units",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
    )


def _build_weekly_series(sales: DataFrame, trading_weeks: list[int]) -> DataFrame:
    """Build historical (``known``) and holdout (``ahead``) weekly unit sales for each product sold before week 0.

    ``known`` covers the ``trading_weeks`` since the product's first sale, most recent first.
    """

    def get_weekly_units(weeks: Column) -> Column:
        return F.transform(
            weeks, lambda week: F.coalesce(F.col("by_week")[week.cast("int")], F.lit(0))
        )

    history_weeks = F.filter(
        long_array(trading_weeks[::-1] or [-1]), lambda week: week >= F.col("oldest")
    )
    return (
        sales.groupBy("product_id", "week")
        .agg(F.expr("count(*) AS units"))
        .groupBy("product_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(week, units))) AS by_week"),
            F.expr("min(week) AS oldest"),
        )
        .filter("oldest < 0")
        .select(
            "product_id",
            get_weekly_units(history_weeks).alias("known"),
            get_weekly_units(F.lit(list(range(HORIZON_WEEKS)))).alias("ahead"),
            F.expr("coalesce(by_week[-1], 0) AS naive_units"),
        )
    )


def _cap_outlier_weeks(series: DataFrame) -> DataFrame:
    """Return one row per historical week, with ``usual`` capped at 1.5 times the third-highest week plus 3 units.

    A single bulk order would otherwise inflate every average for months. A product with only a few weeks
    of history has too little data to identify outliers, so it is not capped.
    """
    cap = F.expr(
        "sort_array(known, false)[CAST(least(size(known) DIV 4, 2) AS INT)] * 1.5D + 3"
    )
    weekly_sales = series.select("*", evaluate_once(cap).alias("ceiling")).selectExpr(
        "*", "posexplode(known)"
    )
    return weekly_sales.selectExpr(
        "product_id",
        "ahead",
        "naive_units",
        "pos AS weeks_back",
        "least(col, ceiling) AS usual",
    )


def _with_rolling_averages(
    weekly_sales: DataFrame, num_trading_weeks: int
) -> DataFrame:
    """Add the trailing average of capped units for each lookback window, and the following weeks' capped units."""
    window = Window.partitionBy("product_id").orderBy(F.desc("weeks_back"))
    elapsed_weeks = num_trading_weeks - F.col("weeks_back")
    rolling_averages = {
        name: (F.col("sold") - F.lag("sold", length, 0.0).over(window))
        / F.least(elapsed_weeks, F.lit(length))
        for name, length in LOOK_BACK_WEEKS.items()
    }
    future_units = F.array(
        *(F.lead("usual", week + 1).over(window) for week in range(HORIZON_WEEKS))
    )
    cumulative_sales = weekly_sales.withColumn("sold", F.sum("usual").over(window))
    return cumulative_sales.withColumns(
        {
            **rolling_averages,
            "all_weeks": F.col("sold") / elapsed_weeks,
            "usual_ahead": future_units,
        }
    )


def _build_examples(history: DataFrame, target_col: str) -> DataFrame:
    """Explode the ``target_col`` array into one example per zero-based horizon ``week``."""
    examples = history.selectExpr(
        "*", f"posexplode({target_col}) AS (week, actual_units)"
    )
    return examples.withColumn("drift", F.expr("week * (last_month - all_weeks)"))


def _fit(examples: DataFrame) -> Column:
    """Fit a linear regression and return the forecast as a column expression over the features.

    The model fits residuals from the long-run average, so it falls back to that average when there is no signal.
    Demand variance grows with volume, so errors are weighted inversely to the average. Otherwise a
    few best sellers would dominate the coefficients.
    """
    baseline = F.col("all_weeks")
    examples = examples.withColumns(
        {"label": F.col("actual_units") - baseline, "weight": 1 / (1 + baseline)}
    )
    if not examples.selectExpr("stddev_pop(label) > 1e-3").first()[0]:
        return baseline
    training_data = VectorAssembler(
        inputCols=_FEATURES, outputCol="features"
    ).transform(examples)
    model = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-6, solver="normal"
    ).fit(training_data)
    return baseline + linear_score(_FEATURES, model.coefficients.toArray())
