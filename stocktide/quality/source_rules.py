"""Data quality rules for the source tables: referential integrity, accepted values and key uniqueness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.sources.tables import union_by_name


@dataclass(frozen=True)
class Relationship:
    """A foreign key: every non-null ``column`` value in ``child`` should exist in the same column of ``parent``."""

    child: str
    column: str
    parent: str


RELATIONSHIPS = (
    Relationship("order_products", "product_id", "products"),
    Relationship("order_products", "order_id", "grocery_orders"),
    Relationship("products", "department_id", "departments"),
    Relationship("checkouts", "order_id", "grocery_orders"),
)

# Per table and column, the SQL condition that every non-null value should meet.
ACCEPTED_VALUES = {
    "order_products": {"reordered": "IN (0, 1)", "add_to_cart_order": ">= 1"},
    "grocery_orders": {
        "eval_set": "IN ('prior', 'train', 'test')",
        "order_number": ">= 1",
        "order_dow": "BETWEEN 0 AND 6",
        "order_hour_of_day": "BETWEEN 0 AND 23",
    },
}


def check_relationship(
    relationship: Relationship, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one summary row counting a relationship's orphaned child rows and unreferenced parent keys.

    Both tables are unioned and counted per key in one aggregation. This avoids a join, which could be
    skewed by hot keys or fan out on duplicate parent keys.
    """
    child_keys = tables[relationship.child].selectExpr(
        f"{relationship.column} AS value", "true AS is_child"
    )
    parent_keys = tables[relationship.parent].selectExpr(
        f"{relationship.column} AS value", "false AS is_child"
    )
    key_counts = (
        union_by_name([child_keys, parent_keys])
        .groupBy("value")
        .agg(
            F.expr("count_if(is_child) AS children"),
            F.expr("count_if(NOT is_child) AS parents"),
        )
    )
    summary = key_counts.withColumn(
        "orphan", F.expr("value IS NOT NULL AND parents = 0")
    ).selectExpr(
        "coalesce(sum(children), 0) AS child_rows",
        "coalesce(sum(children) FILTER (WHERE value IS NULL), 0) AS null_rows",
        "coalesce(sum(children) FILTER (WHERE orphan), 0) AS orphan_rows",
        "count_if(orphan) AS orphan_values",
        "count_if(value IS NOT NULL AND children = 0) AS unused_parent_values",
    )
    return summary.select(
        F.lit(relationship.child).alias("child_table"),
        F.lit(relationship.column).alias("column_name"),
        F.lit(relationship.parent).alias("parent_table"),
        "*",
        F.expr("orphan_rows = 0 AS passed"),
    )


def find_unaccepted_values(
    table_name: str, df: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Return each value that violates its column's rule, with its row count. One scan checks all rules."""
    violation_conditions = {
        column: f"NOT ({column} {rule})" for column, rule in rules.items()
    }
    stack_args = ", ".join(
        f"'{column}', IF({condition}, CAST({column} AS STRING), NULL)"
        for column, condition in violation_conditions.items()
    )
    return (
        df.filter(" OR ".join(violation_conditions.values()))
        .selectExpr(f"stack({len(rules)}, {stack_args}) AS (column_name, bad_value)")
        .filter("bad_value IS NOT NULL")
        .groupBy(F.lit(table_name).alias("table_name"), "column_name", "bad_value")
        .agg(F.expr("count(*) AS row_count"))
    )


def find_duplicate_keys(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Find duplicate keys, ignoring those with nulls. Label each 'copy' if its rows are identical, else 'conflict'."""
    versions = (
        df.dropna(subset=list(key_columns))
        .groupBy(*df.columns)
        .agg(F.expr("count(*) AS copies"))
    )
    key_counts = versions.groupBy(*key_columns).agg(
        F.expr("sum(copies) AS row_count"), F.expr("count(*) AS versions")
    )
    return key_counts.filter("row_count > 1").select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("/", *key_columns).alias("key_value"),
        "row_count",
        "versions",
        F.expr("IF(versions = 1, 'copy', 'conflict') AS kind"),
    )
