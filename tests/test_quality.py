"""Tests for the data quality audits, using small inputs with hand-computed results. Invalid records are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from stocktide.plans.run_diff import diff_consecutive_runs
from stocktide.quality.bronze_audit import check_headers, build_run_manifest
from stocktide.quality.gold_audit import reconcile_gold
from stocktide.quality.order_audit import (
    audit_order_numbers,
    audit_reorder_flags,
    audit_checkout_delays,
)
from stocktide.quality.source_rules import (
    Relationship,
    check_relationship,
    find_duplicate_keys,
)
from stocktide.quality.supply_audit import audit_policies, find_duplicate_purchases
from stocktide.sources.schemas import LAKE_TABLES, ORDERS
from tests.support import assert_rows_equal, table

BASE_TIMESTAMP = datetime(2025, 3, 1, 9)


def create_orders_df(spark, *orders: tuple):
    """Create an orders DataFrame from (order_id, user_id, order_number) tuples."""
    return table(
        spark,
        "grocery_orders",
        [(order, user, "prior", n, 0, 9, None) for order, user, n in orders],
    )


def test_manifest_detects_missing_stale_and_empty_files(spark):
    files = [
        (1, BASE_TIMESTAMP, 2),
        (3, BASE_TIMESTAMP, 0),
        (5, BASE_TIMESTAMP - timedelta(hours=2), 1),
    ]
    records = [
        ("orders", "20250301", file, n, ts, "any")
        for file, ts, count in files
        for n in range(count + 1)
    ]
    manifest = build_run_manifest(table(spark, "bronze_records", records))
    assert_rows_equal(
        manifest, [("orders", "20250301", 3, 3, 1, 2, 1, BASE_TIMESTAMP, False)]
    )


def test_header_check_classifies_schema_drift(spark):
    expected_by_header = {
        '"department_id",department': ("ok", "", "", True),
        "DEPARTMENT_ID,Department": ("case_differs", "", "", True),
        "department,department_id": ("order_differs", "", "", False),
        "department_id,department,Floor": ("columns_differ", "", "floor", True),
        "department_id, department": (
            "columns_differ",
            "department",
            " department",
            False,
        ),
    }
    records = [
        ("departments", "20250301", file, 0, BASE_TIMESTAMP, header)
        for file, header in enumerate(expected_by_header)
    ]
    result = check_headers(table(spark, "bronze_records", records)).drop(
        "folder", "run_id", "data_records"
    )
    assert_rows_equal(
        result,
        [
            (file, *expected)
            for file, expected in enumerate(expected_by_header.values())
        ],
    )


def test_run_diff_skips_incomplete_runs(spark):
    orders = {
        "1": ["1,7,prior", "2,7,prior", "3,7,train"],
        "2": [],
        "3": ["1,9,x", "01,7,prior", "3,,prior", "4,7"],
    }
    records = [
        (name, run, 1, 0, BASE_TIMESTAMP, "header")
        for run in ("1", "3")
        for name in LAKE_TABLES
    ]
    records += [("orders", "2", 1, 0, BASE_TIMESTAMP, "header")]
    records += [
        ("orders", run, 1, n, BASE_TIMESTAMP, text)
        for run in orders
        for n, text in enumerate(orders[run], start=1)
    ]
    assert_rows_equal(
        diff_consecutive_runs(table(spark, "bronze_records", records), ORDERS),
        [
            ("3", 2, "1", "deleted", None),
            ("3", 3, "1", "updated", "user_id,eval_set"),
            ("3", 4, "1", "inserted", None),
        ],
    )


def test_gold_reconciliation_assigns_each_line_to_one_category(spark):
    result = reconcile_gold(
        table(spark, "departments", [(1, "twice"), (1, "twice")]),
        table(spark, "products", [(1, "once", 0, None), (2, "doubled", 0, 1)]),
        table(
            spark,
            "order_products",
            [(1, 1, 1, 1), (1, 2, 2, 1), (None, 2, 1, 1), (1, 9, 3, None)],
        ),
    )
    assert_rows_equal(
        result,
        [
            ("counted_once", 1, 1, 1, 1),
            ("counted_repeatedly", 1, 1, 2, 2),
            ("null_order", 1, 1, 0, 2),
            ("unlisted_product", 1, 0, 0, 0),
            ("null_product", 0, 0, 0, 0),
        ],
    )


def test_null_foreign_keys_are_not_orphans_and_parents_are_deduplicated(spark):
    tables = {
        "products": table(
            spark,
            "products",
            [(1, "any", 0, department) for department in (1, 8, 8, 9, None)],
        ),
        "departments": table(
            spark,
            "departments",
            [(department, "any") for department in (1, 1, 2, 2, None)],
        ),
    }
    result = check_relationship(
        Relationship("products", "department_id", "departments"), tables
    )
    assert_rows_equal(
        result, [("products", "department_id", "departments", 5, 1, 3, 2, 1, False)]
    )


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    df = table(
        spark,
        "departments",
        [(1, None), (1, None), (2, ""), (2, None), (3, "a"), (None, "b"), (None, "b")],
    )
    result = find_duplicate_keys("departments", df, ["department_id"]).drop(
        "table_name"
    )
    assert_rows_equal(result, [("1", 2, 1, "copy"), ("2", 2, 2, "conflict")])


def test_reorder_requires_purchase_with_strictly_lower_order_number(spark):
    orders = create_orders_df(
        spark, (1, 7, 1), (2, 7, 1), (3, 7, 2), (4, 7, 3), (5, 8, 5), (6, None, 1)
    )
    flags = {1: 0, 2: 1, 3: 0, 4: 2, 5: 1, 6: 1}
    lines = table(
        spark, "order_products", [(order, 1, 1, flag) for order, flag in flags.items()]
    )
    assert_rows_equal(audit_reorder_flags(orders, lines), [(1, 5, 2, 2, 1, 2, 1)])


def test_detects_gaps_and_duplicates_in_order_numbers(spark):
    orders = create_orders_df(
        spark,
        (1, 7, 3),
        (1, 7, 3),
        (2, 7, 4),
        (3, 7, 4),
        (4, 7, 9000),
        (5, 7, 0),
        (6, 8, 1),
    )
    assert_rows_equal(
        audit_order_numbers(orders),
        [(7, 1, 2, "gap", 0), (7, 4, 4, "repeat", 2), (7, 5, 8999, "gap", 0)],
    )


def test_checkout_delay_thresholds_are_exclusive(spark):
    delays = [
        timedelta(seconds=-5),
        timedelta(minutes=1),
        timedelta(hours=1),
        timedelta(days=2),
    ]
    checkouts = table(
        spark,
        "checkouts",
        [
            (1, None, BASE_TIMESTAMP),
            *((2, BASE_TIMESTAMP - delay, BASE_TIMESTAMP) for delay in delays),
        ],
    )
    assert_rows_equal(
        audit_checkout_delays(checkouts),
        [(BASE_TIMESTAMP.date(), 5, 1, 1, 2, 1, 1, 172_800)],
    )


def test_detects_missing_orphaned_and_invalid_policies(spark):
    policies = table(
        spark, "restock_policies", [(1, 0, 0, 0.5, 1), (3, None, 2, 95.0, 6)]
    )
    products = table(
        spark, "products", [(product, "any", 0, 0) for product in (1, 2, 2, None)]
    )
    assert_rows_equal(
        audit_policies(policies, products),
        [
            (2, "no_policy"),
            (3, "unlisted_product"),
            (3, "unusable_lead_time_days"),
            (3, "unusable_service_level"),
        ],
    )


def test_duplicate_purchase_references_original(spark):
    day = date(2025, 3, 1)
    purchases = [
        (5, 1, None, day, day, 12, 12),
        (8, 1, None, day, None, 12, None),
        (9, 1, None, day, None, 6, None),
    ]
    assert_rows_equal(
        find_duplicate_purchases(table(spark, "restock_orders", purchases)),
        [(8, 5, 1, None, day, 12, True)],
    )
