"""What the dashboard's figures are, stated in DuckDB SQL over the input tables. The tests compare the two."""

from __future__ import annotations

from stocktide.plans.sql import GOLD, ORDER_DAYS, inventory_status_sql

_CATALOGUE_SALES_CTE = f"""{GOLD}, listed AS (
    SELECT DISTINCT product_id, total_units_sold AS units, total_times_reordered AS reorders
    FROM gold WHERE product_id IS NOT NULL)"""

_ORDERS_CTE = r"""placed AS (
    SELECT order_id, min(user_id) AS user_id, min(order_number) AS order_number, min(order_dow) AS order_dow,
           min(order_hour_of_day) AS order_hour_of_day,
           min(CASE WHEN regexp_full_match(days_since_prior_order, ' *[0-9]{1,4}(\.0)? *')
                    THEN trim(days_since_prior_order)::DOUBLE::INT END) AS gap_days
    FROM grocery_orders WHERE order_id IS NOT NULL GROUP BY order_id)"""

_PRODUCT_HIERARCHY_CTE = """shelved AS (
    SELECT product_id, min(department_id) AS department_id, min(aisle_id) AS aisle_id FROM products GROUP BY ALL)"""

DEPARTMENT_PRESSURE = f"""
WITH {GOLD}
SELECT department, count(*) AS product_count,
       count(*) FILTER (inventory_status = 'Critical Restock') AS critical_products,
       sum(total_units_sold)::BIGINT AS total_units_sold, sum(total_times_reordered)::BIGINT AS total_times_reordered,
       (rank() OVER (ORDER BY sum(total_times_reordered) DESC))::INT AS priority
FROM gold GROUP BY department"""

STATUS_DISTRIBUTION = f"""
WITH {GOLD}
SELECT inventory_status, count(*) AS product_count, count(*) / (SELECT count(*) FROM gold) AS product_share,
       sum(total_units_sold)::BIGINT AS total_units_sold, sum(total_times_reordered)::BIGINT AS total_times_reordered
FROM gold GROUP BY inventory_status"""

HIGH_RISK_PRODUCTS = f"""
WITH {GOLD}
SELECT (row_number() OVER (ORDER BY total_times_reordered DESC, product_id NULLS LAST,
                                    product_name NULLS LAST, department NULLS LAST))::INT AS risk_rank, *
FROM gold QUALIFY risk_rank <= 50"""

DEPARTMENT_TOP_PRODUCTS = f"""
WITH {GOLD}
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY total_times_reordered DESC, product_id))::INT
           AS department_rank,
       product_id, total_times_reordered,
       total_times_reordered / nullif(sum(total_times_reordered) OVER (PARTITION BY department), 0) AS reorder_share,
       inventory_status
FROM (SELECT DISTINCT * EXCLUDE (product_name) FROM gold WHERE product_id IS NOT NULL)
QUALIFY department_rank <= 5"""

REORDER_ROLLUP = f"""
WITH {_PRODUCT_HIERARCHY_CTE}
SELECT CASE grouping(department_id, aisle_id) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' ELSE 'total' END AS level,
       department_id, aisle_id, count(order_id) AS units, ifnull(sum(reordered), 0)::BIGINT AS reorders,
       count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       avg(reordered) AS reorder_rate
FROM order_products LEFT JOIN shelved USING (product_id)
GROUP BY ROLLUP (department_id, aisle_id) HAVING count(*) > 0"""

THRESHOLD_SENSITIVITY = f"""
WITH {_CATALOGUE_SALES_CTE},
candidates AS (
    FROM unnest([10, 100, 500, 1000, 2000]) normals (normal_threshold)
         JOIN unnest([50, 500, 2500, 5000, 10000]) criticals (critical_threshold)
         ON critical_threshold > normal_threshold),
judged AS (
    SELECT *, CASE WHEN reorders <= normal_threshold THEN 'Stock Sufficient'
                   WHEN reorders <= critical_threshold THEN 'Normal Restock'
                   WHEN reorders IS NOT NULL THEN 'Critical Restock' END AS status
    FROM candidates LEFT JOIN listed ON true)
SELECT normal_threshold, critical_threshold, count(*) FILTER (status = 'Critical Restock') AS critical_products,
       count(*) FILTER (status = 'Normal Restock') AS normal_products,
       count(*) FILTER (status = 'Stock Sufficient') AS sufficient_products,
       count(*) FILTER (status <> {inventory_status_sql("reorders")}) AS changed_products
FROM judged GROUP BY ALL"""

PRODUCT_ABC_CLASSES = f"""
WITH {_CATALOGUE_SALES_CTE},
ranked AS (
    SELECT *, row_number() OVER by_units AS sales_rank, sum(units) OVER by_units AS so_far, sum(units) OVER () AS whole
    FROM listed WINDOW by_units AS (ORDER BY units DESC, product_id))
SELECT product_id, units, sales_rank, so_far / nullif(whole, 0) AS cumulative_share,
       CASE WHEN (so_far - units) * 5 < whole * 4 THEN 'A' WHEN (so_far - units) * 20 < whole * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked"""

DEMAND_BY_WEEKDAY_HOUR = f"""
WITH {_ORDERS_CTE},
slots AS (SELECT (slot // 24)::INT AS order_dow, (slot % 24)::INT AS order_hour_of_day FROM range(168) hours (slot))
SELECT order_dow, order_hour_of_day, count(DISTINCT placed.order_id) AS order_count,
       count(DISTINCT line.order_id) AS orders_with_lines, count(line.order_id) AS units,
       ifnull(sum(reordered), 0)::BIGINT AS reorders, units / nullif(orders_with_lines, 0) AS avg_basket_size
FROM slots LEFT JOIN placed USING (order_dow, order_hour_of_day)
     LEFT JOIN order_products line ON line.order_id = placed.order_id
GROUP BY order_dow, order_hour_of_day"""

REORDER_RATE_BY_GAP_AND_POSITION = f"""
WITH {_ORDERS_CTE}
SELECT gap_days, add_to_cart_order, count(*) AS line_count, sum(reordered)::BIGINT AS reordered_lines,
       avg(reordered) AS reorder_rate
FROM order_products LEFT JOIN placed USING (order_id) WHERE reordered IN (0, 1) GROUP BY ALL"""

USER_ORDER_TIMELINE = f"""
WITH {_ORDERS_CTE},
sequenced AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS sequence_number,
           (SELECT count(*) FROM order_products line WHERE line.order_id = placed.order_id) AS units
    FROM placed WHERE user_id IS NOT NULL AND order_number IS NOT NULL)
SELECT order_id, user_id, order_number, sequence_number, gap_days,
       (sum(CASE WHEN sequence_number > 1 THEN ifnull(gap_days, 0) ELSE 0 END) OVER so_far)::BIGINT AS day_offset,
       (sum((sequence_number > 1 AND gap_days IS NULL)::INT) OVER so_far)::BIGINT AS unknown_gaps,
       units, (sum(units) OVER so_far)::BIGINT AS units_so_far
FROM sequenced WINDOW so_far AS (PARTITION BY user_id ORDER BY sequence_number)"""

PRODUCT_REPURCHASE_INTERVAL = f"""
WITH {_ORDERS_CTE}, {ORDER_DAYS},
purchases AS (
    SELECT DISTINCT user_id, product_id, day
    FROM order_products JOIN placed USING (order_id) JOIN order_days USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
waits AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY day) AS waited FROM purchases)
SELECT product_id, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (waited IS NOT NULL) AS repeat_buyers, count(waited) AS intervals,
       avg(waited) AS mean_days, median(waited)::DOUBLE AS median_days
FROM waits GROUP BY product_id"""

# The exact figures that the sketches estimate.
EXACT_PRODUCT_BUYERS = f"""
WITH {_ORDERS_CTE}
SELECT product_id, count(*) AS units, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (reordered = 1) AS reordering_buyers
FROM order_products JOIN placed USING (order_id) WHERE product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

EXACT_BUYERS_ROLLUP = f"""
WITH {_ORDERS_CTE}, {ORDER_DAYS}, {_PRODUCT_HIERARCHY_CTE}
SELECT ['department_week', 'department', 'week', 'total'][1 + grouping(department_id, week_start)] AS level,
       department_id, week_start, count(*) AS units, count(DISTINCT user_id) AS buyers
FROM (SELECT *, date_trunc('week', day)::DATE AS week_start
      FROM order_products JOIN placed USING (order_id) JOIN order_days USING (order_id)
           LEFT JOIN shelved USING (product_id))
WHERE user_id IS NOT NULL GROUP BY CUBE (department_id, week_start) HAVING count(*) > 0"""

BASKET_SIZES_BY_WEEKDAY = f"""
WITH {_ORDERS_CTE}
SELECT order_dow, list(size ORDER BY size) AS sizes
FROM (SELECT order_id, count(*) AS size FROM order_products WHERE order_id IS NOT NULL GROUP BY ALL)
     LEFT JOIN placed USING (order_id)
GROUP BY ALL"""

EXACT_REORDERS = """
SELECT product_id, count(*) AS reorders
FROM order_products WHERE reordered = 1 AND product_id IS NOT NULL GROUP BY ALL"""

DASHBOARD_PANELS = f"""
WITH {GOLD},
covered AS (
    SELECT 'department' AS panel, department AS label, NULL AS id, 0 AS own_row, * FROM gold
    UNION ALL SELECT 'status', inventory_status, NULL, 0, * FROM gold
    UNION ALL SELECT 'product', product_name, product_id, row_number() OVER (), * FROM gold),
panels AS (
    SELECT panel, nullif(label, '') AS label, id, own_row, count(*) AS product_count,
           count(*) FILTER (inventory_status = 'Critical Restock') AS critical_products,
           sum(total_units_sold)::BIGINT AS units, sum(total_times_reordered)::BIGINT AS reorders
    FROM covered GROUP BY ALL)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY reorders DESC, id, label)::INT AS position,
       label, id AS product_id, product_count, critical_products, units, reorders
FROM panels QUALIFY panel <> 'product' OR position <= 50"""
