"""Basket analysis entry points that take a SparkSession and an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktide.baskets import affinity
from stocktide.sources.tables import load_tables_in_sized_session


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank centrality in the cart transition graph."""
    return affinity.compute_product_centrality(
        *load_tables_in_sized_session(spark, data_dir, "order_products")
    )
