"""Tests for market basket analysis, including a product (a carrier bag) that appears in every basket."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stocktide.baskets.affinity import (
    count_cart_transitions,
    build_order_baskets,
    compute_product_pairs,
    compute_restock_groups,
)
from stocktide.operators.pagerank import pagerank
from tests.support import assert_rows_equal, table
from tests.test_operators import compute_exact_pagerank

BAG, PASTA, SAUCE, CHEESE, TEA = 1, 2, 3, 10, 11


@pytest.mark.parametrize(
    "picks",
    [
        [],
        [(None, BAG), (None, TEA), (1, None)],
        [(1, TEA), (1, TEA), (1, None), (2, BAG)],
    ],
    ids=["no lines", "null keys", "one product per order"],
)
def test_orders_with_fewer_than_two_distinct_products_have_no_pairs(spark, picks):
    lines_df = table(spark, "order_products", [(*pick, 1, 0) for pick in picks])
    assert_rows_equal(
        compute_product_pairs(build_order_baskets(lines_df), min_baskets=1), []
    )


@pytest.mark.parametrize("best_sellers", [1, 2, 3, 10])
def test_edges_at_threshold_are_kept_for_any_best_seller_cutoff(
    spark, monkeypatch, best_sellers
):
    monkeypatch.setattr("stocktide.baskets.affinity._BEST_SELLERS", best_sellers)
    baskets = [[PASTA, SAUCE]] * 3 + [[PASTA, CHEESE]] * 3 + [[PASTA]] * 24 + [[]] * 270
    lines = [
        (order, product, 1, 0)
        for order, basket in enumerate(baskets)
        for product in (BAG, *basket)
    ]
    assert_rows_equal(
        compute_restock_groups(
            build_order_baskets(table(spark, "order_products", lines))
        ),
        [(BAG, BAG, 4, 1), (PASTA, BAG, 4, 3), (SAUCE, BAG, 4, 1), (CHEESE, BAG, 4, 1)],
    )


@pytest.mark.parametrize(
    "max_picks_per_row", [2, 100], ids=["oversized cart", "ordinary cart"]
)
def test_transition_is_counted_once_per_order(spark, max_picks_per_row):
    cart_items = [
        (1, PASTA),
        (2, SAUCE),
        (3, PASTA),
        (4, SAUCE),
        (5, SAUCE),
        (7, TEA),
        (None, BAG),
    ]
    lines = [(1, product, position, 0) for position, product in cart_items] + [
        (2, PASTA, 1, 0),
        (2, SAUCE, 2, 0),
    ]
    edges_df, _ = count_cart_transitions(
        table(spark, "order_products", lines), max_picks_per_row
    )
    assert_rows_equal(edges_df, [(PASTA, SAUCE, 2), (SAUCE, PASTA, 1)])


def test_pagerank_is_exact_for_oversized_carts_with_tied_positions(spark):
    rng = random.Random(6)
    lines = [
        (order, rng.randrange(40), rng.randint(1, 3), 0)
        for order in (1, 2)
        for _ in range(70)
    ]
    lines += [
        (order, rng.randrange(45), position, 0)
        for order in range(3, 60)
        for position in range(1, 5)
    ]
    transitions = {
        (a[0], a[1], b[1])
        for a in lines
        for b in lines
        if (a[0], a[2] + 1) == (b[0], b[2]) and a[1] != b[1]
    }
    weighted_edges = [
        (*pair, weight)
        for pair, weight in Counter(
            transition[1:] for transition in transitions
        ).items()
    ]

    edges_df, node_groups = count_cart_transitions(
        table(spark, "order_products", lines), max_picks_per_row=16
    )
    assert node_groups is not None
    assert_rows_equal(
        pagerank(spark.range(45).toDF("node"), edges_df, twins=node_groups),
        compute_exact_pagerank(list(range(45)), weighted_edges),
    )


def test_oversized_cart_with_tied_positions_avoids_pairwise_expansion(spark):
    lines_df = spark.range(4000).selectExpr(
        "1L AS order_id", "id AS product_id", "id % 2 AS add_to_cart_order"
    )
    edges_df, node_groups = count_cart_transitions(lines_df)
    assert (
        edges_df.count(),
        node_groups.members.count(),
        node_groups.edges.count(),
    ) == (0, 4000, 1)


def test_pagerank_without_broadcast_avoids_per_iteration_edge_join(spark, monkeypatch):
    rng = random.Random(8)
    lines = [
        (order, rng.randrange(20), rng.randint(1, 3), 0)
        for order in (1, 2)
        for _ in range(40)
    ]
    lines += [
        (order, rng.randrange(24), position, 0)
        for order in range(3, 400)
        for position in (1, 2, 3, 5, 6)
    ]
    lines += [(400, 0, 1, 0), (400, 24, 2, 0)]
    transitions = {
        (a[0], a[1], b[1])
        for a in lines
        for b in lines
        if (a[0], a[2] + 1) == (b[0], b[2]) and a[1] != b[1]
    }
    weighted_edges = [
        (*pair, weight)
        for pair, weight in Counter(
            transition[1:] for transition in transitions
        ).items()
    ]

    monkeypatch.delattr("stocktide.operators.pagerank._step")
    edges_df, node_groups = count_cart_transitions(
        table(spark, "order_products", lines), max_picks_per_row=16
    )
    assert node_groups is not None
    ranks_df = pagerank(
        spark.range(26).toDF("node"), edges_df, max_broadcast_nodes=0, twins=node_groups
    )
    assert_rows_equal(ranks_df, compute_exact_pagerank(list(range(26)), weighted_edges))
