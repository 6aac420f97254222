"""Apply a fitted linear model as a plain column expression, without feature vectors or a model object."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(
    features: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    terms = [
        f"{float(weight)!r}D * {feature}"
        for feature, weight in zip(features, weights, strict=True)
    ]
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))
