"""Shared training utilities for the small classifiers: bounded stratified sampling, folds and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_per_label(df: DataFrame, rows_per_label: int, max_labels: int) -> DataFrame:
    """Sample up to about ``rows_per_label`` rows for each of the ``max_labels`` most frequent ``label`` values.

    Labels are counted first and rows are then filtered on ``draw``, a 64-bit hash, so unsampled rows aren't shuffled.
    At most ``2 * rows_per_label * max_labels`` rows are returned, even if many rows share a hash.
    """
    label_counts = (
        df.dropna(subset=["label"])
        .groupBy("label")
        .agg(F.count("label").alias("n_labelled"))
    )
    joined_df = df.join(
        F.broadcast(
            label_counts.orderBy(F.desc("n_labelled"), "label").limit(max_labels)
        ),
        "label",
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("n_labelled")
    sampled_df = (
        joined_df.filter(expected_rank <= rows_per_label)
        .orderBy(expected_rank)
        .limit(2 * rows_per_label * max_labels)
    )
    return sampled_df.select(*df.columns)


class AdamOptimizer:
    """Adam (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to zero over ``steps``."""

    def __init__(self, weights: list[np.ndarray], learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def descend(self, gradients: list[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            self._weights, gradients, self._moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weight -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**self._taken)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._taken)) + 1e-8)
            )


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs
