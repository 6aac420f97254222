"""Data quality queries. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators.profile import profile_columns
from stocktide.quality import lineage, supply_audit
from stocktide.quality.bronze_audit import check_headers, build_run_manifest
from stocktide.quality.data_tests import SHOP_TESTS, not_null
from stocktide.quality.gold_audit import find_gold_key_failures, reconcile_gold
from stocktide.quality.order_audit import (
    audit_order_numbers,
    audit_reorder_flags,
    audit_checkout_delays,
)
from stocktide.quality.source_rules import (
    ACCEPTED_VALUES,
    RELATIONSHIPS,
    check_relationship,
    find_duplicate_keys,
    find_unaccepted_values,
)
from stocktide.quality.suite import run_suite
from stocktide.sources.lake import ScratchLake, overwrite_and_read_table
from stocktide.sources.schemas import LAKE_TABLES
from stocktide.sources.tables import (
    load_tables_in_sized_session,
    load_table,
    load_tables,
    union_by_name,
)


def dq_null_reordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that fail the not-null test on ``reordered``."""
    return not_null(load_table(spark, data_dir, "order_products"), "reordered")


def dq_gold_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold product ids that fail the unique or not-null test, with source row counts to trace duplicates."""
    return find_gold_key_failures(
        *load_tables(spark, data_dir, "products", "departments")
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of order lines, products and checkouts."""
    table_names = {
        name
        for relationship in RELATIONSHIPS
        for name in (relationship.child, relationship.parent)
    }
    tables = {name: load_table(spark, data_dir, name) for name in table_names}
    return union_by_name(
        check_relationship(relationship, tables) for relationship in RELATIONSHIPS
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in orders and order lines that violate their column's accepted-values rule."""
    return union_by_name(
        find_unaccepted_values(name, load_table(spark, data_dir, name), rules)
        for name, rules in ACCEPTED_VALUES.items()
    )


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the four source tables, classified as exact copies or conflicting versions."""
    return union_by_name(
        find_duplicate_keys(
            table.source_name, load_table(spark, data_dir, table.source_name), table.key
        )
        for table in LAKE_TABLES.values()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four source tables: nulls, cardinality, range and most frequent value."""
    table_names = [table.source_name for table in LAKE_TABLES.values()]
    return profile_columns(
        spark, {name: load_table(spark, data_dir, name) for name in table_names}
    ).drop("value_total")


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order lines with the gold totals, showing which are dropped or counted more than once."""
    return reconcile_gold(
        *load_tables(spark, data_dir, "departments", "products", "order_products")
    )


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false negative, false positive and invalid ``reordered`` flags per product."""
    return audit_reorder_flags(
        *load_tables_in_sized_session(
            spark, data_dir, "grocery_orders", "order_products"
        )
    )


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in users' order numbers, a sign of rows lost or changed during extraction."""
    return audit_order_numbers(load_table(spark, data_dir, "grocery_orders"))


def checkout_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checkout messages per day that are undated, early, or more than a minute, an hour or a day late."""
    return audit_checkout_delays(load_table(spark, data_dir, "checkouts"))


def restock_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products without a policy, policies without a product, and invalid policy settings."""
    return supply_audit.audit_policies(
        *load_tables(spark, data_dir, "restock_policies", "products")
    )


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchase orders entered under a new id."""
    return supply_audit.find_duplicate_purchases(
        load_table(spark, data_dir, "restock_orders")
    )


def bronze_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and files per table and bronze run, and report missing files, stale files and incomplete runs."""
    return build_run_manifest(load_table(spark, data_dir, "bronze_records"))


def bronze_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bronze file's header against the fixed silver schema."""
    return check_headers(load_table(spark, data_dir, "bronze_records"))


def declared_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop's data test suite on the source tables and gold, and return each test's result."""
    return run_suite(spark, data_dir, SHOP_TESTS).summary()


def bronze_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's bronze file lineage, and return the impact of removing each file."""
    records = load_table(spark, data_dir, "bronze_records")
    product_lineage = overwrite_and_read_table(
        lineage.build_product_lineage(records),
        ScratchLake(spark).gold / lineage.LINEAGE_TABLE,
    )
    return lineage.compute_file_removal_impact(records, product_lineage)
