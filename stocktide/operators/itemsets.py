"""Frequent itemset mining by pattern growth, with one aggregation per itemset size and no size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.baskets import Baskets
from stocktide.operators.joins import join_dimension
from stocktide.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)
from stocktide.sources.tables import union_by_name


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return each itemset in at least ``min_support`` baskets, as sorted ``items`` with a ``baskets`` count.

    The state has one row per frequent prefix per basket, with the suffix (``rest``) that may extend it.
    Counting suffix items yields the itemsets of the next size. Each suffix is then pruned to the frequent
    extensions of its prefix, so the frequent itemsets bound how many rows a basket generates.
    """
    frequent_items = materialize(
        baskets.item_counts().filter(f"baskets >= {min_support}"), "frequent-items"
    )
    state = _build_initial_state(baskets, frequent_items)
    itemsets_by_size = [frequent_items.selectExpr("array(item) AS items", "baskets")]
    checkpoint = IterationCheckpoint("itemsets")
    while True:
        prefixes = state.filter("size(rest) > 1").selectExpr(
            "items", "rest", "posexplode(rest) AS (position, item)"
        )
        prefixes = prefixes.selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, position + 2, size(rest)) AS rest",
        )
        candidates = prefixes.selectExpr("items", "explode(rest) AS item").groupBy(
            "items", "item"
        )
        candidates = candidates.agg(F.expr("count(*) AS baskets")).filter(
            f"baskets >= {min_support}"
        )
        frequent_itemsets, metrics = materialize_with_metrics(
            candidates, "frequent-sets", sets=F.count(F.lit(1))
        )
        itemsets_by_size.append(
            frequent_itemsets.selectExpr(
                "sort_array(array_append(items, item)) AS items", "baskets"
            )
        )
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= len(itemsets_by_size):
            return union_by_name(itemsets_by_size)
        extensions = frequent_itemsets.groupBy("items").agg(
            F.expr("collect_list(item) AS extensions")
        )
        pruned = join_dimension(
            prefixes.filter("size(rest) > 1"), extensions, "items"
        ).selectExpr("items", "array_intersect(rest, extensions) AS rest")
        state = checkpoint.advance(pruned.filter("size(rest) > 1"))


def _build_initial_state(baskets: Baskets, frequent_items: DataFrame) -> DataFrame:
    """Build one row per basket, with an empty prefix and the basket's frequent items as the suffix.

    The support threshold bounds the number of frequent items, and therefore the array length.
    Items are sorted by ascending support so that the longest suffixes belong to the rarest prefixes.
    """
    return (
        join_dimension(baskets.members(), frequent_items, "item")
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(struct(baskets, item))).item AS rest"))
        .selectExpr("slice(rest, 1, 0) AS items", "rest")
    )
