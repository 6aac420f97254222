"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa

from stocktide.marts import queries, sql
from stocktide.marts.estimates import (
    find_reorder_heavy_hitters,
    estimate_product_buyers,
)
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


def assert_close_counts(
    approx: pa.Table, exact: pa.Table, key_columns: list[str], column: str
) -> None:
    row_pairs = zip(
        collect_sorted_rows(approx.select([*key_columns, column])),
        collect_sorted_rows(exact.select([*key_columns, column])),
        strict=True,
    )
    errors = [
        (abs(approx_row[-1] - exact_row[-1]), exact_row[-1])
        for approx_row, exact_row in row_pairs
    ]
    assert all(error <= max(0.2 * exact_count, 5) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)
    assert all(error == 0 for error, exact_count in errors if exact_count == 0)


def test_buyers_per_product(data):
    def check(spark, data_dir):
        approx = queries.approx_product_buyers(spark, data_dir).toArrow()
        exact = run_sql(data_dir, sql.EXACT_PRODUCT_BUYERS)
        assert_rows_equal(
            approx.select(["product_id", "units"]),
            exact.select(["product_id", "units"]),
        )
        for column in ("buyers", "reordering_buyers"):
            assert_close_counts(approx, exact, ["product_id"], column)

    data.check_each(check)


def test_buyers_per_product_when_cardinality_exceeds_sketch_exact_range(spark):
    orders_df = spark.range(400_000).selectExpr("id AS order_id", "id DIV 2 AS user_id")
    lines_df = spark.range(400_000).selectExpr(
        "id AS order_id", "7L AS product_id", "IF(id % 8 = 0, 1, 0) AS reordered"
    )
    ((_, units, buyers, reordering_buyers),) = collect_sorted_rows(
        estimate_product_buyers(orders_df, lines_df)
    )
    assert units == 400_000
    assert abs(buyers - 200_000) < 0.03 * 200_000
    assert abs(reordering_buyers - 50_000) < 0.03 * 50_000


def test_buyers_at_every_rollup_level(data):
    def check(spark, data_dir):
        approx = queries.approx_buyers_rollup(spark, data_dir).toArrow()
        exact = run_sql(data_dir, sql.EXACT_BUYERS_ROLLUP)
        assert_rows_equal(approx.drop("buyers"), exact.drop("buyers"))
        assert_close_counts(
            approx, exact, ["level", "department_id", "week_start"], "buyers"
        )

    data.check_each(check)


def test_basket_size_quantiles(data):
    def check(spark, data_dir):
        sizes_by_weekday = dict(
            collect_sorted_rows(run_sql(data_dir, sql.BASKET_SIZES_BY_WEEKDAY))
        )
        approx_rows = collect_sorted_rows(
            queries.approx_basket_quantiles(spark, data_dir)
        )
        assert [weekday for weekday, *_ in approx_rows] == list(sizes_by_weekday)
        for weekday, basket_count, *estimates, max_size in approx_rows:
            sizes = sizes_by_weekday[weekday]
            assert (basket_count, max_size) == (len(sizes), sizes[-1])
            for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
                assert estimate in sizes
                assert bisect_left(sizes, estimate) / basket_count <= quantile + 0.001
                assert bisect_right(sizes, estimate) / basket_count >= quantile - 0.001

    data.check_each(check)


def assert_heavy_hitters(
    approx_rows: list[tuple], exact_counts: dict[int, int], total: int
) -> None:
    products = [product for product, _, _ in approx_rows]
    assert len(products) == len(set(products))
    assert set(products) >= {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    }
    for product, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_reorder_heavy_hitters(data):
    def check(spark, data_dir):
        exact_counts = dict(collect_sorted_rows(run_sql(data_dir, sql.EXACT_REORDERS)))
        assert_heavy_hitters(
            collect_sorted_rows(queries.approx_heavy_reorders(spark, data_dir)),
            exact_counts,
            sum(exact_counts.values()),
        )

    data.check_each(check)


def test_reorder_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 338 THEN -2 WHEN id % 1000 < 341 THEN -3 ELSE id END"
    lines_df = spark.range(1_000_000, numPartitions=5).selectExpr(
        f"{product_expr} AS product_id", "1 AS reordered"
    )
    assert_heavy_hitters(
        collect_sorted_rows(find_reorder_heavy_hitters(lines_df)),
        {-1: 333_000, -2: 5_000, -3: 3_000},
        1_000_000,
    )
