"""Restock status classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three status labels that dashboards filter on.
CRITICAL = "Critical Restock"
NORMAL = "Normal Restock"
SUFFICIENT = "Stock Sufficient"


@dataclass(frozen=True)
class RestockThresholds:
    """Reorder counts that a product must exceed to need a normal or a critical restock."""

    normal: int = 1000
    critical: int = 5000

    def __post_init__(self) -> None:
        if self.critical <= self.normal:
            raise ValueError(
                f"the critical threshold must exceed the normal one, got {self}"
            )


DEFAULT_THRESHOLDS = RestockThresholds()


def inventory_status(
    reorder_count: Column, thresholds: RestockThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Map a reorder count to a restock status. A count equal to a threshold gets the lower status."""
    return (
        F.when(reorder_count > thresholds.critical, CRITICAL)
        .when(reorder_count > thresholds.normal, NORMAL)
        .otherwise(SUFFICIENT)
    )
