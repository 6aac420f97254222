"""Tests for the gold model: edge cases, views, data tests and the quality gate for publishing to the dashboard."""

from __future__ import annotations

import pytest

from stocktide.functions.status import CRITICAL, NORMAL, SUFFICIENT, RestockThresholds
from stocktide.plans import gated_publish, line_fact
from stocktide.plans.gated_publish import GatedTable
from stocktide.plans.gold import (
    COLUMN_DESCRIPTIONS,
    DECLARED_TESTS,
    DESCRIPTION,
    GOLD_MODEL,
    build_and_test,
    publish_gold,
    build_reorder_status,
)
from stocktide.plans.gold_view import define_gold_view, open_gold, register_views
from stocktide.plans.silver import read_silver, replace_silver
from stocktide.sources.lake import Lake, overwrite_table
from stocktide.sources.tables import load_sources
from tests.support import (
    SHOP_TABLES,
    SHOP_GOLD,
    assert_rows_equal,
    inject_write_failure,
    expect_injected_failure,
    table,
)


def test_total_equal_to_threshold_gets_lower_status(spark):
    statuses = {5001: CRITICAL, 5000: NORMAL, 1001: NORMAL, 1000: SUFFICIENT}
    products_df = table(spark, "products", [(total, "any", 1, 1) for total in statuses])
    lines_df = table(
        spark,
        "order_products",
        [(order, total, 1, 1) for total in statuses for order in range(total)],
    )
    gold_df = build_reorder_status(
        table(spark, "departments", []), products_df, lines_df
    )
    assert_rows_equal(
        gold_df,
        [
            (total, "any", None, total, total, status)
            for total, status in statuses.items()
        ],
    )


def test_null_join_keys_never_match_and_duplicate_keys_fan_out(spark):
    departments_df = table(
        spark, "departments", [(1, "dairy"), (1, "Dairy"), (None, "nameless")]
    )
    products_df = table(
        spark,
        "products",
        [(1, "twice", 0, 1), (2, "no flags", 0, None), (None, "no id", 0, 99)],
    )
    lines = [
        (1, 1, 1, 1),
        (None, 1, 1, 2),
        (1, 2, 2, None),
        (None, 2, 1, None),
        (1, None, 3, 1),
        (1, 77, 4, 1),
    ]
    assert_rows_equal(
        build_reorder_status(
            departments_df,
            products_df,
            table(spark, "order_products", lines),
            RestockThresholds(1, 2),
        ),
        [
            (1, "twice", "dairy", 1, 3, CRITICAL),
            (1, "twice", "Dairy", 1, 3, CRITICAL),
            (2, "no flags", None, 1, 0, SUFFICIENT),
            (None, "no id", None, 0, 0, SUFFICIENT),
        ],
    )


def test_critical_threshold_must_exceed_normal():
    with pytest.raises(ValueError, match="must exceed"):
        RestockThresholds(normal=10, critical=10)


def test_publish_gold_creates_silver_views_and_gold_view_with_column_comments(
    spark, shop
):
    publish_gold(shop)
    assert_rows_equal(spark.sql(f"SELECT * FROM {GOLD_MODEL}"), SHOP_GOLD)
    assert_rows_equal(spark.table("stg_orders"), SHOP_TABLES["orders"])
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(GOLD_MODEL)
    }
    assert comments == COLUMN_DESCRIPTIONS and DESCRIPTION in comments.values()


def test_registered_views_read_latest_files_in_other_sessions(spark, lake, shop):
    for table_name, df in shop.items():
        overwrite_table(
            df,
            lake.silver / table_name,
            partition_by="order_dow" if table_name == "orders" else None,
        )
    replace_silver(lake, {"products": shop["products"].limit(0)})
    register_views(lake, "replenishment")
    replace_silver(lake, {"products": shop["products"]})

    reader_session = spark.newSession()
    assert_rows_equal(reader_session.table(f"replenishment.{GOLD_MODEL}"), SHOP_GOLD)
    assert_rows_equal(
        reader_session.table("replenishment.stg_orders"), SHOP_TABLES["orders"]
    )
    assert (
        reader_session.catalog.getTable(f"replenishment.{GOLD_MODEL}").description
        == DESCRIPTION
    )


def test_new_session_loads_same_model_with_persisted_thresholds(spark, lake, data):
    replace_silver(lake, load_sources(spark, data.awkward))
    define_gold_view(lake, RestockThresholds(1, 3))
    silver = read_silver(lake)
    expected_df = build_reorder_status(
        silver["departments"],
        silver["products"],
        silver["order_products"],
        RestockThresholds(1, 3),
    )
    assert_rows_equal(open_gold(Lake(spark.newSession(), lake.root.uri)), expected_df)


def test_clean_tables_pass_the_data_tests(shop):
    assert build_and_test(shop).tests.passed


def test_each_failed_data_test_reports_its_failing_rows(spark, shop):
    build = build_and_test(
        {
            **shop,
            "products": table(
                spark, "products", [(1, "a", 0, 1)] * 3 + [(None, "b", 0, 1)] * 2
            ),
            "order_products": table(
                spark, "order_products", [(1, 1, 1, None), (1, 1, 2, 2)]
            ),
        }
    )
    null_flags, duplicate_ids, null_ids = (
        build.tests.failing_rows[test] for test in DECLARED_TESTS
    )
    assert not build.tests.passed
    assert build.model.count() == 5
    assert_rows_equal(null_flags, [(1, 1, 1, None)])
    assert_rows_equal(duplicate_ids, [(1, 3)])
    assert_rows_equal(null_ids, [(None, "b", "dairy", 0, 0, SUFFICIENT)] * 2)


@pytest.fixture
def gated(lake, shop) -> GatedTable:
    gated_table = GatedTable(lake)
    gated_table.publish(publish_gold(shop))
    return gated_table


def test_failed_publish_preserves_previous_release(gated, shop, monkeypatch):
    original_sort_out = gated_publish.sort_out
    monkeypatch.setattr(
        gated_publish,
        "sort_out",
        lambda gold_df: inject_write_failure(original_sort_out(gold_df)),
    )
    with expect_injected_failure():
        gated.publish(publish_gold(shop).limit(1))
    assert_rows_equal(gated.published().drop("copies", "outcome"), SHOP_GOLD)


def test_candidate_failing_key_tests_is_not_published(gated, shop, monkeypatch):
    duplicated_df = gated.published().unionByName(gated.published())
    monkeypatch.setattr(gated_publish, "sort_out", lambda gold_df: duplicated_df)
    with pytest.raises(RuntimeError, match="key tests"):
        gated.publish(publish_gold(shop))
    assert_rows_equal(gated.published().drop("copies", "outcome"), SHOP_GOLD)


def test_fact_row_count_mismatch_raises_and_preserves_existing_table(
    spark, lake, shop, monkeypatch
):
    existing_df = line_fact.write_line_fact(lake, shop, table(spark, "checkouts", []))
    monkeypatch.setattr(
        line_fact,
        "widen_lines",
        lambda silver, checkouts_df: silver["order_products"].limit(2),
    )
    with pytest.raises(RuntimeError, match="2 rows for 3 order lines"):
        line_fact.write_line_fact(lake, shop, table(spark, "checkouts", []))
    assert len(existing_df.collect()) == 3


def test_failed_write_preserves_all_existing_silver_tables(lake, shop):
    replace_silver(lake, shop)
    with expect_injected_failure():
        replace_silver(
            lake,
            {
                "departments": shop["departments"].limit(1),
                "products": inject_write_failure(shop["products"]),
            },
        )
    assert lake.silver.names() == sorted(SHOP_TABLES)
    for table_name, df in read_silver(lake).items():
        assert_rows_equal(df, SHOP_TABLES[table_name])
