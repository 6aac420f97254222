"""Tests for the physical plan properties that jobs need in order to scale to a large cluster."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide import session
from stocktide.baskets.affinity import build_order_baskets, compute_product_pairs
from stocktide.marts import queries as marts
from stocktide.marts.shoppers import build_order_timeline
from stocktide.operators.joins import join_dimension, deduplicate_by_key, salted_join
from stocktide.quality import queries as quality
from stocktide.quality.data_tests import unique
from stocktide.replenishment import queries as replenishment
from tests.support import assert_rows_equal, get_final_plan, override_sql_conf

NUM_ROWS = 90_000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id)"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE size thresholds to 16 KB."""
    with override_sql_conf(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="32",
        adaptive_coalescePartitions_enabled="false",
        adaptive_advisoryPartitionSizeInBytes="16k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
    ):
        yield


def get_max_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def find_parquet_scans(plan: str, first_column: str) -> list[str]:
    return re.findall(rf"FileScan parquet \[{first_column}.*", plan)


def test_null_filter_is_pushed_down_to_file_scan(spark, data):
    assert "PushedFilters: [IsNull(reordered)]" in get_final_plan(
        quality.dq_null_reordered_lines(spark, data.sample)
    )


def test_top_products_apply_limit_before_shuffle(spark, data):
    assert "TakeOrderedAndProject(limit=50" in get_final_plan(
        marts.high_risk_products(spark, data.sample)
    )
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_final_plan(marts.department_top_products(spark, data.sample)),
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.threshold_sensitivity,
        marts.product_abc_classes,
        replenishment.reorder_point_backtest,
        replenishment.demand_while_out_of_stock,
        replenishment.stock_reconciliation,
        replenishment.dynamic_reorder_point,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_nested_loop_joins_and_python_udfs(spark, data, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        get_final_plan(query(spark, data.awkward)),
    )


def test_dimension_join_splits_skewed_key_across_partitions(spark):
    facts = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        f"{SKEWED_KEY_EXPR} AS key", "xxhash64(id) AS payload"
    )
    dimension = deduplicate_by_key(
        spark.range(NUM_ROWS).selectExpr("id DIV 2 AS key", "id AS value"),
        "key",
        "value",
    )
    assert get_max_task_share(facts.join(dimension, "key", "left")) > 0.33
    assert get_max_task_share(join_dimension(facts, dimension, "key", "left")) < 0.1


def test_salted_join_splits_key_skewed_on_both_sides(spark):
    left, right = (
        spark.range(300).selectExpr("1 AS key", f"id AS {name}") for name in ("a", "b")
    )
    assert get_max_task_share(salted_join(left, right, ["key"], rows_per_salt=3)) < 0.15


def test_order_timeline_splits_skewed_user_across_partitions(spark):
    orders = spark.range(NUM_ROWS).selectExpr(
        "id AS order_id",
        f"{SKEWED_KEY_EXPR} AS user_id",
        "1 AS order_number",
        "'2' AS days_since_prior_order",
    )
    timeline = build_order_timeline(
        orders, orders.selectExpr("order_id", "0 AS reordered")
    )
    assert get_max_task_share(timeline) < 0.2
    max_values = timeline.selectExpr(
        "max(sequence_number)", "max(day_offset)", "max(units_so_far)"
    )
    assert_rows_equal(
        max_values, [(NUM_ROWS // 3, 2 * (NUM_ROWS // 3 - 1), NUM_ROWS // 3)]
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    """Exploding the basket's 30,000 products would generate 450 million pairs."""
    oversized_lines = spark.range(NUM_ROWS // 3).selectExpr(
        "-1L AS order_id", "id AS product_id"
    )
    regular_lines = spark.range(2 * NUM_ROWS // 3).selectExpr(
        "id DIV 2 AS order_id", f"id % {NUM_ROWS // 3} AS product_id"
    )
    pairs = compute_product_pairs(
        build_order_baskets(oversized_lines.union(regular_lines))
    ).select("product_a", "product_b", "pair_baskets")
    assert_rows_equal(
        pairs, [(product, product + 1, 3) for product in range(0, NUM_ROWS // 3, 2)]
    )


def test_rollup_plan_has_single_expand_node(spark, data):
    assert (
        get_final_plan(marts.reorder_rollup(spark, data.awkward)).count("Expand") == 1
    )


def test_narrow_row_session_preserves_smaller_partition_sizes_and_original_conf(spark):
    conf_keys = (
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    )
    original_values = [spark.conf.get(f"spark.sql.{key}") for key in conf_keys]
    cloned_session = session.clone_session_for_narrow_rows(spark, 4 << 30)
    assert [int(cloned_session.conf.get(f"spark.sql.{key}")) for key in conf_keys] == [
        1024,
        4 << 20,
        16 << 10,
    ]
    assert [spark.conf.get(f"spark.sql.{key}") for key in conf_keys] == original_values
