"""Predict which previously purchased products will be in a user's next basket.

Baskets are indexed by age, where 0 is the user's latest. Features for a basket use only older baskets.
The latest basket is held out, and the model is trained on the baskets immediately before it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.statistics import sum_or_zero
from stocktide.learning.linear import linear_score
from stocktide.operators.baskets import Baskets
from stocktide.operators.joins import clear_output_partitioning, join_dimension
from stocktide.plans.orders import get_numbered_orders
from stocktide.sources.scratch import materialize, materialize_with_metrics
from stocktide.sources.tables import union_by_name

_HELD_OUT_AGE = 0
_MAX_TRAINING_BASKETS = 20
_RECENT_BASKETS = 8

# `recent` is a bitmask of the latest prior baskets that contained the product; bit 0 is the most recent.
_FEATURES = {
    "log_purchases": "ln(earlier_baskets)",
    "log_user_baskets": "ln(user_baskets)",
    "purchase_share": "earlier_baskets / user_baskets",
    "bought_once": "IF(earlier_baskets = 1, 1, 0)",
    "in_last_basket": "getbit(recent, 0)",
    "in_basket_before": "getbit(recent, 1)",
    "recent_share": f"bit_count(recent) / least(user_baskets, {_RECENT_BASKETS})",
    "log_product_repeat_odds": "rint(4 * ln((product_repeats + 1) / (product_chances - product_repeats + 9))) / 4",
}


def predict_next_reorders(
    orders: DataFrame, order_lines: DataFrame, training_baskets: int = 1
) -> DataFrame:
    """Return the reorder ``probability`` and actual outcome in the latest basket, per user and prior product.

    Training labels come from ``training_baskets`` baskets per user; features use all earlier baskets.
    """
    if not 1 <= training_baskets <= _MAX_TRAINING_BASKETS:
        raise ValueError(
            f"training_baskets must be from 1 to {_MAX_TRAINING_BASKETS}, got {training_baskets}"
        )
    histories = materialize(
        _build_purchase_histories(orders, order_lines, training_baskets),
        "purchase-histories",
    )
    probability = _fit(
        union_by_name(
            _build_examples(histories, age) for age in range(1, training_baskets + 1)
        )
    )
    return _build_examples(histories, _HELD_OUT_AGE).select(
        "user_id",
        "product_id",
        "earlier_baskets",
        "bought_again",
        probability.alias("probability"),
    )


def _build_purchase_histories(
    orders: DataFrame, order_lines: DataFrame, training_baskets: int
) -> DataFrame:
    """Return the purchase count, total basket count and a bitmask of recent purchases per user and product.

    Rows have a fixed size and only each user's latest baskets are ranked, so a very large account causes
    neither a large sort nor an oversized row.
    """
    basket_products = (
        Baskets.of(order_lines, "order_id", "product_id")
        .slices()
        .toDF("order_id", "products")
    )
    baskets = get_numbered_orders(orders).join(
        basket_products.select("order_id").distinct(), "order_id", "left_semi"
    )
    baskets = materialize(baskets, "user-baskets")
    recency_window = Window.partitionBy("user_id").orderBy(
        F.desc("order_number"), F.desc("order_id")
    )
    age_bits = (
        baskets.withColumn("rank", F.row_number().over(recency_window))
        .filter(f"rank <= {training_baskets + 1 + _RECENT_BASKETS}")
        .selectExpr("order_id", "shiftleft(1, rank - 1) AS age_bit")
    )
    basket_counts = baskets.groupBy("user_id").agg(F.expr("count(*) AS all_baskets"))
    enriched_baskets = join_dimension(baskets, basket_counts, "user_id").join(
        age_bits, "order_id", "left"
    )
    return (
        clear_output_partitioning(
            join_dimension(basket_products, enriched_baskets, "order_id")
        )
        .withColumn("product_id", F.explode("products"))
        .groupBy("user_id", "product_id", "all_baskets")
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("coalesce(bit_or(age_bit), 0) AS age_bits"),
        )
    )


def _build_examples(histories: DataFrame, age: int) -> DataFrame:
    """Build features from baskets older than ``age``, and the ``bought_again`` label from the basket of that age."""
    num_excluded = age + 1
    prior_purchases = histories.selectExpr(
        "user_id",
        "product_id",
        f"purchases - bit_count(age_bits & {2**num_excluded - 1}) AS earlier_baskets",
        f"all_baskets - {num_excluded} AS user_baskets",
        f"shiftright(age_bits, {num_excluded}) & {2**_RECENT_BASKETS - 1} AS recent",
        f"getbit(age_bits, {age}) = 1 AS bought_again",
    ).filter("earlier_baskets > 0")
    product_stats = prior_purchases.groupBy("product_id").agg(
        F.expr("sum(earlier_baskets - 1) AS product_repeats"),
        F.expr("sum(user_baskets - 1) AS product_chances"),
    )
    features = [
        f"CAST({formula} AS DOUBLE) AS {name}" for name, formula in _FEATURES.items()
    ]
    return join_dimension(prior_purchases, product_stats, "product_id").selectExpr(
        "*", *features
    )


def _fit(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the reorder probability as a column expression over the features.

    Falls back to a smoothed positive rate if either class is missing. All features have low cardinality, so
    identical examples are aggregated into weighted rows first. The solver then iterates over a table that
    barely grows with the number of users.
    """
    weighted_examples, metrics = materialize_with_metrics(
        examples.groupBy(
            *_FEATURES, F.col("bought_again").cast("double").alias("label")
        ).count(),
        "reorder-examples",
        rows=sum_or_zero("count"),
        bought=sum_or_zero(F.expr("IF(label = 1, count, 0)")),
    )
    if metrics["bought"] in (0, metrics["rows"]):
        return F.lit((metrics["bought"] + 1) / (metrics["rows"] + 2))
    training_data = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(weighted_examples)
    model = LogisticRegression(
        weightCol="count", regParam=1 / metrics["rows"], tol=1e-6
    ).fit(training_data)
    return 1 / (
        1
        + F.exp(
            -linear_score(
                list(_FEATURES), model.coefficients.toArray(), model.intercept
            )
        )
    )
