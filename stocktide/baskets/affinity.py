"""Product affinity: frequent pairs, frequent itemsets, restock groups and cart transitions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.columns import evaluate_once
from stocktide.operators.baskets import MAX_ITEMS_PER_ROW, Baskets
from stocktide.operators.components import connected_components
from stocktide.operators.cooccurrence import frequent_pairs
from stocktide.operators.itemsets import find_frequent_itemsets
from stocktide.operators.joins import join_dimension, salted_join
from stocktide.operators.pagerank import NodeGroups, pagerank
from stocktide.sources.scratch import materialize

MIN_SUPPORT = Fraction(1, 1000)

# Number of top products to search for staples. This only affects how much is pruned, not the resulting links.
_BEST_SELLERS = 256


def build_order_baskets(order_lines: DataFrame) -> Baskets:
    """Build one basket of distinct products per order."""
    return Baskets.of(order_lines, "order_id", "product_id")


def compute_product_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence both ways and lift."""
    item_counts = materialize(baskets.item_counts(), "product-baskets")
    return _with_basket_counts(
        frequent_pairs(baskets, min_baskets, item_counts), item_counts
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_baskets",
        "baskets_a",
        "baskets_b",
        "shared / baskets_a AS confidence_a_to_b",
        "shared / baskets_b AS confidence_b_to_a",
        f"shared * {baskets.count}D / (CAST(baskets_a AS DOUBLE) * baskets_b) AS lift",
    )


def find_frequent_product_sets(
    baskets: Baskets, min_baskets: int = 10, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return itemsets of two or more products that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    min_count = max(min_baskets, math.ceil(min_support * baskets.count))
    return (
        find_frequent_itemsets(baskets, min_count)
        .filter("size(items) > 1")
        .selectExpr(
            "concat_ws(',', CAST(items AS ARRAY<STRING>)) AS product_ids",
            "size(items) AS set_size",
            "baskets",
            f"baskets / {baskets.count}D AS support",
        )
    )


def compute_restock_groups(
    baskets: Baskets, min_baskets: int = 3, min_confidence_pct: int = 10
) -> DataFrame:
    """Assign each product to its connected component in the affinity graph, labelled by the smallest product id.

    Two products are linked if they co-occur in at least ``min_baskets`` baskets and reach ``min_confidence_pct``
    in both directions. Requiring both prevents a staple that is in every basket from merging all the groups.
    """
    item_counts = materialize(baskets.item_counts(), "product-baskets")
    pairs = frequent_pairs(baskets, min_baskets, item_counts)
    edges = _with_basket_counts(
        pairs.filter(_is_link_candidate(item_counts, min_confidence_pct)), item_counts
    )
    edges = edges.filter(
        f"shared * 100 >= greatest(baskets_a, baskets_b) * {min_confidence_pct}"
    )
    edges = materialize(edges.select("item_a", "item_b"), "links")

    endpoints = edges.selectExpr("explode(array(item_a, item_b)) AS item")
    degrees = endpoints.groupBy("item").agg(F.expr("count(*) AS links"))
    components = connected_components(edges).toDF("item", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    linked_items = join_dimension(components, group_sizes, "group_id").join(
        degrees, "item"
    )
    return item_counts.join(linked_items, "item", "left").selectExpr(
        "item AS product_id",
        "coalesce(group_id, item) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(links, 0) AS links",
    )


def _is_link_candidate(item_counts: DataFrame, min_confidence_pct: int) -> Column:
    """Build a predicate that prunes only pairs of a staple and a product too rare to reach the minimum confidence.

    The lowest basket count among the best sellers is an upper bound for all other products. The predicate
    references only the two item columns, so Spark can push it down below the pair aggregation.
    """
    top_counts = dict(
        item_counts.orderBy(F.desc("baskets"), "item").limit(_BEST_SELLERS).collect()
    )
    min_top_count = min(top_counts.values(), default=0)
    staples = [
        item
        for item, count in top_counts.items()
        if min_top_count * 100 < count * min_confidence_pct
    ]
    a, b = F.col("item_a"), F.col("item_b")
    return ~(a.isin(staples) | b.isin(staples)) | (
        a.isin(list(top_counts)) & b.isin(list(top_counts))
    )


def count_cart_transitions(
    order_lines: DataFrame, max_picks_per_row: int = MAX_ITEMS_PER_ROW
) -> tuple[DataFrame, NodeGroups | None]:
    """Count, as ``weight``, the orders in which product ``target`` was added to the cart right after ``source``.

    An oversized cart with many products at one position would produce a cross product with the next position.
    Such carts are returned separately, as edges between groups of products with identical positions in all of them.
    """
    cart_item = F.expr(
        "struct(CAST(add_to_cart_order AS BIGINT) AS position, product_id)"
    )
    cart_items = order_lines.dropna(
        subset=["add_to_cart_order", "product_id"]
    ).withColumn("pick", cart_item)
    carts = Baskets.of(cart_items, "order_id", "pick", max_picks_per_row)
    transitions = _extract_transitions_in_row(carts.packed)
    node_groups = None
    if carts.oversized is not None:
        cart_items = carts.oversized.select("basket", "item.*")
        skewed_carts = (
            cart_items.groupBy("basket", "position")
            .count()
            .filter(F.col("count") > math.isqrt(max_picks_per_row))
        )
        skewed_carts = materialize(
            skewed_carts.select("basket").distinct(), "crowded-carts"
        )
        transitions = transitions.unionByName(
            _extract_transitions_by_join(
                join_dimension(cart_items, skewed_carts, "basket", "left_anti")
            )
        )
        node_groups = (
            None
            if skewed_carts.isEmpty()
            else _group_equivalent_products(
                join_dimension(cart_items, skewed_carts, "basket", "left_semi")
            )
        )
    return _aggregate_edge_weights(transitions.filter("source != target")), node_groups


def _group_equivalent_products(cart_items: DataFrame) -> NodeGroups:
    """Group products with the same set of (basket, position) pairs, using a 64-bit hash of the set as the group id."""
    members = cart_items.groupBy("product_id").agg(
        F.expr("bit_xor(xxhash64(basket, position)) AS group")
    )
    members = materialize(members, "twin-products")
    group_items = join_dimension(cart_items, members, "product_id").selectExpr(
        "basket", "position", "group AS product_id"
    )
    edges = materialize(
        _aggregate_edge_weights(_extract_transitions_by_join(group_items.distinct())),
        "twin-edges",
    )
    return NodeGroups(members.toDF("node", "group"), edges)


def _aggregate_edge_weights(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("source", "target").agg(F.expr("count(*) AS weight"))


def _extract_transitions_in_row(carts: DataFrame) -> DataFrame:
    """The distinct transitions of each ordinary cart, found in its own row.

    Where no product and no position repeats, only neighbours in the sorted row can follow each other.
    """
    has_no_duplicates = " AND ".join(
        f"size(array_distinct(items.{field})) = size(items)"
        for field in ("position", "product_id")
    )
    adjacent_pairs = (
        carts.filter(has_no_duplicates)
        .selectExpr("items.position AS positions", "items.product_id AS products")
        .selectExpr("*", "posexplode(products) AS (place, source)")
        .filter("get(positions, place + 1) = positions[place] + 1")
        .selectExpr("source", "get(products, place + 1) AS target")
    )
    positions = F.expr("filter(items, pick -> pick.product_id = source).position")
    successors_sql = (
        "filter(items, pick -> array_contains(positions, pick.position - 1)).product_id"
    )
    return adjacent_pairs.unionByName(
        carts.filter(f"NOT ({has_no_duplicates})")
        .selectExpr("items", "explode(array_distinct(items.product_id)) AS source")
        .select("*", evaluate_once(positions).alias("positions"))
        .selectExpr("source", f"explode(array_distinct({successors_sql})) AS target")
    )


def _extract_transitions_by_join(cart_items: DataFrame) -> DataFrame:
    sources = cart_items.selectExpr(
        "basket", "position + 1 AS position", "product_id AS source"
    )
    targets = cart_items.selectExpr("basket", "position", "product_id AS target")
    return (
        salted_join(sources, targets, ["basket", "position"])
        .drop("position")
        .distinct()
        .drop("basket")
    )


def compute_product_centrality(
    order_lines: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the cart transition graph."""
    products = order_lines.selectExpr("product_id AS node").dropna().distinct()
    edges, node_groups = count_cart_transitions(order_lines)
    return pagerank(products, edges, damping, twins=node_groups).toDF(
        "product_id", "score", "next_products"
    )


def _with_basket_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    with_count_a = join_dimension(
        pairs, item_counts.toDF("item_a", "baskets_a"), "item_a"
    )
    return join_dimension(
        with_count_a, item_counts.toDF("item_b", "baskets_b"), "item_b"
    )
