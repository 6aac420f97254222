"""Tests for the generic operators against brute-force results. Low thresholds let small inputs cover every path."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.baskets import queries, sql
from stocktide.operators.components import connected_components
from stocktide.operators.joins import salted_join
from stocktide.operators.pagerank import pagerank
from stocktide.operators.quantiles import median, percentile, rank_histogram
from stocktide.operators.running import (
    aggregate_preceding_rows,
    running_max,
    running_min,
    total,
)
from stocktide.sources.tables import create_small_df
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    "block", [None, "place DIV 7", "0"], ids=["ranges", "given blocks", "one block"]
)
def test_running_aggregates_match_brute_force(spark, block):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, index]), index, rng.choice([None, *range(-5, 50)]))
        for index in range(300)
    ]
    expected = []
    for key, index, value in rows:
        preceding = [
            row[2] for row in rows[:index] if row[0] == key and row[2] is not None
        ]
        expected.append(
            (
                key,
                index,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )

    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "key int, place int, value int"
    )
    aggregates = {
        "total": total("value"),
        "smallest": running_min("value"),
        "largest": running_max("value"),
    }
    assert_rows_equal(
        aggregate_preceding_rows(
            df, ["key"], ["place"], aggregates, block and F.expr(block)
        ),
        expected,
    )


def test_histogram_quantiles_are_exact(spark):
    rng = random.Random(2)
    samples = {size: sorted(rng.choices(range(8), k=size)) for size in range(1, 22)}
    histogram = [
        (size, *bucket)
        for size, values in samples.items()
        for bucket in Counter([*values, None]).items()
    ]
    ranked = rank_histogram(
        create_small_df(spark, histogram, "size int, value int, n bigint"),
        "size",
        "value",
        "n",
    )
    assert_rows_equal(
        ranked.groupBy("size").agg(median("value"), percentile("value", 90)),
        [
            (size, statistics.median(values), values[(9 * size + 9) // 10 - 1])
            for size, values in samples.items()
        ],
    )


@pytest.mark.parametrize("rows_per_salt", [4, 1000], ids=["crowded", "plain"])
def test_salted_join_matches_unsalted_join(spark, rows_per_salt):
    left = [
        (key, index)
        for index, key in enumerate([1] * 30 + [2] * 5 + [3, 4] + [None] * 9)
    ] + [(1, 0)]
    right = [(key, index) for index, key in enumerate([1] * 10 + [2, 3, 3, 5, None])]
    joined = salted_join(
        create_small_df(spark, left, "key int, a int"),
        create_small_df(spark, right, "key int, b int"),
        ["key"],
        rows_per_salt,
    )
    assert_rows_equal(
        joined,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key is not None and key == right_key
        ],
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(6).sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    cycle_edges = [(-3, -2), (-2, -1), (-1, -3), (-2, -3), (-1, -1)]
    components = connected_components(
        create_small_df(
            spark,
            [*pairwise(path_nodes), *star_edges, *cycle_edges],
            "a bigint, b bigint",
        )
    )
    members = {0: range(200), 500: [*range(500, 600), 999], -3: [-3, -2, -1]}
    assert_rows_equal(
        components,
        [(node, component) for component, nodes in members.items() for node in nodes],
    )


def compute_exact_pagerank(nodes: list[int], edges: list[tuple]) -> list[tuple]:
    """Solve PageRank as a linear system and return (node, score, out-degree) tuples."""
    if not nodes:
        return []
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return list(
        zip(nodes, scores.tolist(), (weights > 0).sum(axis=1).tolist(), strict=True)
    )


def test_pagerank_converges_on_slow_mixing_graph(spark):
    cycle_edges = [(0, 1, 1), (1, 0, 1)]
    path_edges = [(node + 1, node, 3) for node in range(1, 8)]
    sink_edges = [(5, 9, 1)]
    nodes = list(range(11))
    edges = [*cycle_edges, *path_edges, *sink_edges]
    ranks = pagerank(
        create_small_df(spark, zip(nodes), "node bigint"),
        create_small_df(spark, edges, "source bigint, target bigint, weight bigint"),
    )
    assert_rows_equal(ranks, compute_exact_pagerank(nodes, edges))


def test_pagerank_above_broadcast_threshold(spark):
    nodes = list(range(12))
    edges = [
        (source, target, 1 + source * target % 5)
        for source, target in permutations(nodes[1:], 2)
    ]
    ranks = pagerank(
        create_small_df(spark, zip(nodes), "node bigint"),
        create_small_df(spark, edges, "source bigint, target bigint, weight bigint"),
        max_broadcast_nodes=0,
    )
    assert_rows_equal(ranks, compute_exact_pagerank(nodes, edges))


def test_product_centrality_matches_pagerank_of_cart_transitions(data):
    def check(spark, data_dir):
        products = [
            product
            for (product,) in collect_sorted_rows(
                run_sql(data_dir, sql.PICKED_PRODUCTS)
            )
        ]
        expected = compute_exact_pagerank(
            products, collect_sorted_rows(run_sql(data_dir, sql.CART_TRANSITIONS))
        )
        assert_rows_equal(queries.product_centrality(spark, data_dir), expected)

    data.check_each(check)
