"""Cluster products by demand pattern so that each segment can have its own replenishment policy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.statistics import scaled_variance, square
from stocktide.sources.scratch import materialize_with_metrics

_FEATURES = ("log_units", "regularity", "variability")


def compute_demand_features(daily_df: DataFrame) -> DataFrame:
    """Compute each product's log volume, fraction of days with sales, and coefficient of variation on those days."""
    n_days = F.count("day")
    total_units = F.sum("units")
    return daily_df.groupBy("product_id").agg(
        F.log(total_units).alias("log_units"),
        F.expr("count(day) / (datediff(max(day), min(day)) + 1) AS regularity"),
        (
            F.sqrt(scaled_variance(n_days, total_units, F.sum(square("units"))))
            / total_units
        ).alias("variability"),
    )


def assign_demand_segments(
    daily_df: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return demand features with a ``segment`` from k-means on their z-scores. Segment 0 has the lowest volume."""
    metric_exprs = {
        f"{stat}_{feature}": F.expr(f"{stat}({feature})")
        for feature in _FEATURES
        for stat in ("avg", "stddev_pop")
    }
    features_df, metrics = materialize_with_metrics(
        compute_demand_features(daily_df), "demand-traits", **metric_exprs
    )
    if not any(metrics[f"stddev_pop_{feature}"] for feature in _FEATURES):
        return features_df.withColumn("segment", F.lit(0))

    z_scores = [
        (F.col(feature) - metrics[f"avg_{feature}"])
        / (metrics[f"stddev_pop_{feature}"] or 1.0)
        for feature in _FEATURES
    ]
    scaled_df = features_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=1e-3).fit(scaled_df)

    volumes = [center[0] for center in model.clusterCenters()]
    clusters_by_volume = sorted(range(len(volumes)), key=volumes.__getitem__)
    segment = F.array_position(F.lit(clusters_by_volume), F.col("prediction")) - 1
    return model.transform(scaled_df).select(
        *features_df.columns, segment.cast("int").alias("segment")
    )
