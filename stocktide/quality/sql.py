"""What the audits return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from __future__ import annotations

from pyspark.sql.types import StringType

from stocktide.plans.sql import (
    CELLS_EXPR,
    COMPLETE_RUNS,
    GOLD,
    SILVER,
    inventory_status_sql,
    union_all,
)
from stocktide.sources.schemas import LAKE_TABLES

NULL_REORDERED_LINES = "SELECT * FROM order_products WHERE reordered IS NULL"

GOLD_KEY_FAILURES = f"""
WITH {GOLD}
SELECT CASE WHEN product_id IS NULL THEN 'not_null' ELSE 'unique' END AS test_name, product_id, gold_rows,
       (SELECT count(*) FROM products WHERE products.product_id IS NOT DISTINCT FROM keyed.product_id) AS product_rows
FROM (SELECT product_id, count(*) AS gold_rows FROM gold GROUP BY ALL) keyed
WHERE product_id IS NULL OR gold_rows > 1"""

RELATIONSHIPS = union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table,
               count(*) AS child_rows, count(*) - count({column}) AS null_rows, count(orphan) AS orphan_rows,
               count(DISTINCT orphan) AS orphan_values,
               (SELECT count(DISTINCT {column}) FROM {parent} ANTI JOIN {child} USING ({column}))
                   AS unused_parent_values,
               count(orphan) = 0 AS passed
        FROM (SELECT {column}, CASE WHEN known IS NULL THEN {column} END AS orphan
              FROM {child} LEFT JOIN (SELECT DISTINCT {column}, true AS known FROM {parent}) USING ({column}))"""
    for child, column, parent in (
        ("order_products", "product_id", "products"),
        ("order_products", "order_id", "grocery_orders"),
        ("products", "department_id", "departments"),
        ("checkouts", "order_id", "grocery_orders"),
    )
)

UNACCEPTED_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS bad_value,
               count(*) AS row_count
        FROM {table} WHERE {column} {offence} GROUP BY {column}"""
    for table, column, offence in (
        ("order_products", "reordered", "NOT IN (0, 1)"),
        ("order_products", "add_to_cart_order", "< 1"),
        ("grocery_orders", "eval_set", "NOT IN ('prior', 'train', 'test')"),
        ("grocery_orders", "order_number", "< 1"),
        ("grocery_orders", "order_dow", "NOT BETWEEN 0 AND 6"),
        ("grocery_orders", "order_hour_of_day", "NOT BETWEEN 0 AND 23"),
    )
)

DUPLICATE_KEYS = union_all(
    f"""SELECT '{table.source_name}' AS table_name, ({" || '/' || ".join(table.key)})::VARCHAR AS key_value,
               count(*) AS row_count, count(DISTINCT ({", ".join(table.columns)})) AS versions,
               CASE WHEN versions = 1 THEN 'copy' ELSE 'conflict' END AS kind
        FROM {table.source_name} WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""
    for table in LAKE_TABLES.values()
)


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    measure = f"length({column})" if is_text else column
    commonest = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_values, count(DISTINCT {column}) AS distinct_values,
               min({measure})::BIGINT AS min_value, max({measure})::BIGINT AS max_value,
               (SELECT {column} {commonest})::VARCHAR AS top_value,
               ifnull((SELECT count(*) {commonest}), 0) AS top_count
        FROM {table}"""


COLUMN_PROFILE = union_all(
    _column_profile_sql(
        table.source_name, field.name, isinstance(field.dataType, StringType)
    )
    for table in LAKE_TABLES.values()
    for field in table.schema
)

GOLD_RECONCILIATION = f"""
WITH {GOLD},
weighted AS (
    SELECT *, (SELECT count(*) FROM gold WHERE gold.product_id = line.product_id) AS weight
    FROM order_products line),
sorted AS (
    SELECT *, CASE WHEN product_id IS NULL THEN 'null_product' WHEN weight = 0 THEN 'unlisted_product'
                   WHEN order_id IS NULL THEN 'null_order' WHEN weight = 1 THEN 'counted_once'
                   ELSE 'counted_repeatedly' END AS bucket
    FROM weighted),
buckets AS (
    SELECT unnest(['null_product', 'unlisted_product', 'null_order', 'counted_once', 'counted_repeatedly']) AS bucket)
SELECT bucket, count(weight) AS source_lines, ifnull(sum(reordered), 0)::BIGINT AS source_reorders,
       ifnull(sum(weight) FILTER (order_id IS NOT NULL), 0)::BIGINT AS gold_units,
       ifnull(sum(weight * reordered), 0)::BIGINT AS gold_reorders
FROM buckets LEFT JOIN sorted USING (bucket) GROUP BY bucket"""

REORDER_FLAG_AUDIT = """
WITH numbered AS (
    SELECT order_id, min(user_id) AS user_id, min(order_number) AS order_number FROM grocery_orders GROUP BY ALL),
checked AS (
    SELECT *, order_number > min(order_number) OVER (PARTITION BY user_id, product_id) AS repeated
    FROM order_products JOIN numbered USING (order_id)
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL)
SELECT product_id, count(*) AS checked_lines, count(*) FILTER (repeated) AS true_reorders,
       count(*) FILTER (reordered = 1) AS flagged_reorders,
       count(*) FILTER (repeated AND reordered = 0) AS missed_flags,
       count(*) FILTER (NOT repeated AND reordered = 1) AS false_flags,
       count(*) FILTER (reordered IS NULL OR reordered NOT IN (0, 1)) AS unusable_flags
FROM checked GROUP BY product_id"""

ORDER_SEQUENCE_AUDIT = """
WITH held AS (
    SELECT user_id, order_number, count(DISTINCT order_id) AS holders,
           lag(order_number, 1, 0) OVER (PARTITION BY user_id ORDER BY order_number) AS previous
    FROM grocery_orders WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND order_number >= 1
    GROUP BY user_id, order_number)
SELECT user_id, previous + 1 AS first_number, order_number - 1 AS last_number, 'gap' AS fault,
       0::BIGINT AS order_count
FROM held WHERE order_number - previous > 1
UNION ALL
SELECT user_id, order_number, order_number, 'repeat', holders FROM held WHERE holders > 1"""

BRONZE_RUN_MANIFEST = f"""
WITH {COMPLETE_RUNS},
files AS (
    SELECT folder, run_id, file_number, count(*) FILTER (record_number <> 0) AS records, max(landed_at) AS landed,
           first_value(max(landed_at)) OVER (PARTITION BY folder, run_id ORDER BY file_number) AS first_landed
    FROM bronze_records GROUP BY folder, run_id, file_number)
SELECT folder, run_id, count(*) AS file_count, sum(records)::BIGINT AS data_records,
       count(*) FILTER (records = 0) AS empty_files,
       greatest(max(file_number), 0) - count(*) FILTER (file_number > 0) AS missing_files,
       count(*) FILTER (landed < first_landed) AS stale_files, max(landed) AS last_landed_at,
       run_id IN (FROM complete_runs) AS run_complete
FROM files GROUP BY folder, run_id"""

_EXPECTED_HEADERS = ", ".join(
    f"('{name}', {table.columns})" for name, table in LAKE_TABLES.items()
)

BRONZE_HEADER_CHECK = f"""
WITH files AS (
    SELECT folder, run_id, file_number, max(record_text) FILTER (record_number = 0) AS record_text,
           count(*) FILTER (record_number <> 0) AS data_records
    FROM bronze_records GROUP BY ALL),
named AS (SELECT *, ifnull({CELLS_EXPR}, []) AS names FROM files),
compared AS (
    SELECT *, list_transform(names, lambda name: lower(name)) AS lowered
    FROM named JOIN (VALUES {_EXPECTED_HEADERS}) wanted (folder, expected) USING (folder))
SELECT folder, run_id, file_number,
       CASE WHEN names = expected THEN 'ok' WHEN lowered = expected THEN 'case_differs'
            WHEN list_sort(lowered) = list_sort(expected) THEN 'order_differs' ELSE 'columns_differ' END AS verdict,
       ifnull(array_to_string(list_filter(expected, lambda name: NOT list_contains(lowered, name)), ','), '')
           AS missing_columns,
       ifnull(array_to_string(list_filter(lowered, lambda name: NOT list_contains(expected, name)), ','), '')
           AS extra_columns,
       lowered[:len(expected)] = expected AS safe_by_position, data_records
FROM compared"""

CHECKOUT_DELAYS = """
SELECT received_at::DATE AS received_on, count(*) AS messages, count(*) - count(placed_at) AS undated,
       count(*) FILTER (delay < 0) AS before_order, count(*) FILTER (delay > 60) AS over_one_minute,
       count(*) FILTER (delay > 3600) AS over_one_hour, count(*) FILTER (delay > 86400) AS over_one_day,
       trunc(max(delay))::BIGINT AS longest_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(placed_at)) / 1000000 AS delay FROM checkouts)
GROUP BY received_on"""

POLICY_PROBLEMS = """
SELECT DISTINCT product_id, 'no_policy' AS problem
FROM products ANTI JOIN restock_policies USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT product_id, 'unlisted_product' FROM restock_policies ANTI JOIN products USING (product_id)
UNION ALL
SELECT product_id, 'unusable_lead_time_days' FROM restock_policies WHERE ifnull(lead_time_days, -1) < 0
UNION ALL
SELECT product_id, 'unusable_safety_stock' FROM restock_policies WHERE ifnull(safety_stock, -1) < 0
UNION ALL
SELECT product_id, 'unusable_service_level' FROM restock_policies
WHERE service_level IS NULL OR service_level < 0.5 OR service_level >= 1
UNION ALL
SELECT product_id, 'unusable_pack_size' FROM restock_policies WHERE ifnull(pack_size, 0) < 1"""

DUPLICATE_PURCHASES = """
SELECT restock_id,
       min(restock_id) OVER (PARTITION BY product_id, supplier_id, ordered_on, ordered_units) AS original_id,
       product_id, supplier_id, ordered_on, ordered_units, received_on IS NULL AS still_open
FROM restock_orders QUALIFY restock_id > original_id"""

_ORPHAN_CONDITION = "value IS NOT NULL AND NOT EXISTS (FROM {} WHERE {} = value)"
# Each test of the shop's suite, with the condition under which a ``value`` that occurs ``times`` times fails it.
_SUITE = (
    ("order_products", "reordered", "not_null", "value IS NULL"),
    ("grocery_orders", "user_id", "not_null", "value IS NULL"),
    ("gold_reorder_status", "product_id", "not_null", "value IS NULL"),
    ("gold_reorder_status", "department", "not_null", "value IS NULL"),
    ("gold_reorder_status", "product_id", "unique", "value IS NOT NULL AND times > 1"),
    ("departments", "department", "unique", "value IS NOT NULL AND times > 1"),
    ("restock_orders", "restock_id", "unique", "value IS NOT NULL AND times > 1"),
    (
        "grocery_orders",
        "eval_set",
        "accepted_values",
        "value NOT IN ('prior', 'train', 'test')",
    ),
    (
        "restock_orders",
        "product_id",
        "relationships",
        _ORPHAN_CONDITION.format("gold", "product_id"),
    ),
    (
        "order_products",
        "order_id",
        "relationships",
        _ORPHAN_CONDITION.format("checkouts", "order_id"),
    ),
)

SUITE_OUTCOMES = f"WITH {GOLD}, gold_reorder_status AS (FROM gold)\n" + union_all(
    f"""SELECT '{model}' AS model_name, '{column}' AS column_name, '{test}' AS test_name,
               (SELECT count(*) FROM {model}) AS rows_tested, ifnull(sum(times), 0)::BIGINT AS failing_rows,
               {"count(*)" if test in ("unique", "accepted_values") else "failing_rows"} AS failures,
               failures = 0 AS passed
        FROM (SELECT {column} AS value, count(*) AS times FROM {model} GROUP BY ALL) WHERE {fails}"""
    for model, column, test, fails in _SUITE
)

FILE_REMOVAL_IMPACT = f"""
WITH {SILVER},
files AS (
    SELECT DISTINCT folder, run_id, file_number AS file FROM bronze_records
    WHERE folder IN ('departments', 'products', 'order_products')),
listings AS (
    SELECT folder, run_id, file, product_id,
           bool_or(file = CASE folder WHEN 'products' THEN listed.file_number
                                      WHEN 'departments' THEN named.file_number END) AS described,
           bool_or((folder, file) <> ('products', listed.file_number)) AS remains,
           count(named.file_number) > 0 AS placed,
           count(named.file_number) FILTER (
               (folder, file) NOT IN (('products', listed.file_number), ('departments', named.file_number))
           ) > 0 AS stays_placed
    FROM files JOIN silver_products listed USING (run_id)
         LEFT JOIN silver_departments named USING (run_id, department_id)
    WHERE product_id IS NOT NULL GROUP BY ALL),
by_file AS (
    SELECT run_id, product_id, file_number, ifnull(sum(reordered), 0) AS reorders
    FROM silver_order_products GROUP BY ALL),
sales AS (
    SELECT folder, run_id, file, product_id, bool_or((folder, file) = ('order_products', file_number)) AS sold,
           sum(reorders) AS before, sum(reorders) FILTER ((folder, file) <> ('order_products', file_number)) AS after
    FROM files JOIN by_file USING (run_id) GROUP BY ALL)
SELECT folder, run_id, file AS file_number,
       count(*) FILTER (described OR sold) AS products_fed, count(*) FILTER (NOT remains) AS products_lost,
       count(*) FILTER (remains AND placed AND NOT stays_placed) AS products_unplaced,
       count(*) FILTER (remains AND {inventory_status_sql("before")} <> {inventory_status_sql("after")}) AS status_changes
FROM files LEFT JOIN listings USING (folder, run_id, file) LEFT JOIN sales USING (folder, run_id, file, product_id)
GROUP BY ALL"""
