"""Batch DuckDB SQL equivalents of the streaming jobs, used by the tests to verify the jobs' final output."""

from __future__ import annotations

from stocktide.plans.sql import SILVER, null_cell_count_sql, union_all
from stocktide.replenishment.sql import REORDER_POINT_CTES, READINGS
from stocktide.sources.schemas import LAKE_TABLES

LOADED_FILES = f"WITH {SILVER}\n" + union_all(
    f"""SELECT '{name}' AS folder, run_id, file_number, count(*) AS row_count,
               sum({null_cell_count_sql(table)})::BIGINT AS null_cells,
               ifnull(sum({table.columns[0]}), 0)::DECIMAL(38, 0) AS first_column_total
        FROM silver_{name} GROUP BY run_id, file_number"""
    for name, table in LAKE_TABLES.items()
)

CURRENT_CHECKOUTS = """
SELECT order_id, min(placed_at) AS placed_at, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(*) AS messages, count(DISTINCT placed_at) > 1 AS conflicting
FROM checkouts GROUP BY order_id"""

HOURLY_DEMAND = """
WITH timely AS (
    SELECT DISTINCT order_id, date_trunc('hour', placed_at) AS hour_start
    FROM checkouts WHERE received_at <= placed_at + INTERVAL 24 HOURS)
SELECT hour_start, count(DISTINCT timely.order_id) AS order_count, count(line.order_id) AS units,
       ifnull(sum(reordered), 0)::BIGINT AS reorders
FROM timely LEFT JOIN order_products line ON line.order_id = timely.order_id GROUP BY hour_start"""

ORDER_MATCHES = """
WITH heads AS (SELECT order_id, min(user_id) AS user_id, count(*) AS seen FROM grocery_orders GROUP BY ALL),
lines AS (SELECT order_id, count(*) AS seen, sum(reordered) AS flagged FROM order_products GROUP BY ALL)
SELECT order_id, user_id, ifnull(heads.seen, 0) AS headers, ifnull(lines.seen, 0) AS units,
       ifnull(flagged, 0)::BIGINT AS reorders,
       CASE WHEN lines.seen IS NULL THEN 'no_lines' WHEN heads.seen IS NULL THEN 'no_header' ELSE 'matched' END
           AS match_state
FROM heads FULL JOIN lines USING (order_id) WHERE order_id IS NOT NULL"""

STOCK_ALERTS = f"""
WITH {REORDER_POINT_CTES}, {READINGS}
SELECT product_id, counted_at, on_hand,
       lag(on_hand) OVER (PARTITION BY product_id ORDER BY counted_at) AS previous_on_hand, reorder_point
FROM readings JOIN points USING (product_id)
QUALIFY on_hand * days <= scaled_point AND ifnull(previous_on_hand * days > scaled_point, true)"""

STOCKOUT_RESPONSES = """
SELECT empty.product_id, stockout_date, count(restock_id) AS responses,
       ifnull(sum(ordered_units), 0)::BIGINT AS ordered_units, min(ordered_on) AS first_ordered_on
FROM (SELECT DISTINCT product_id, counted_at::DATE AS stockout_date FROM stock_counts WHERE on_hand <= 0) empty
     LEFT JOIN restock_orders purchase
     ON purchase.product_id = empty.product_id AND ordered_on BETWEEN stockout_date - 7 AND stockout_date + 2
GROUP BY ALL"""
