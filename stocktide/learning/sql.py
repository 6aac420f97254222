"""The columns of the learned models' results that are facts, in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from stocktide.replenishment.sql import DAILY

EARLIER_PRODUCTS = """
WITH numbered AS (
    SELECT order_id, min(user_id) AS user_id, min(order_number) AS order_number FROM grocery_orders GROUP BY ALL),
members AS (
    SELECT DISTINCT order_id, product_id, user_id,
           dense_rank() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1 AS held_out
    FROM order_products JOIN numbered USING (order_id)
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL)
SELECT user_id, product_id, count(*) FILTER (NOT held_out) AS earlier_baskets, bool_or(held_out) AS bought_again
FROM members GROUP BY ALL HAVING earlier_baskets > 0"""

HELD_OUT_WEEKS = f"""
WITH {DAILY},
timed AS (SELECT *, (SELECT final_day - 27 FROM span) AS origin, unnest([1, 2, 3, 4]) AS week_ahead FROM daily),
weeks AS (SELECT *, origin + 7 * (week_ahead - 1) AS week_start FROM timed)
SELECT product_id, week_ahead, week_start,
       ifnull(sum(units) FILTER (day BETWEEN week_start AND week_start + 6), 0)::BIGINT AS actual_units,
       ifnull(sum(units) FILTER (day BETWEEN origin - 7 AND origin - 1), 0)::BIGINT AS naive_units
FROM weeks GROUP BY product_id, week_ahead, week_start HAVING bool_or(day < origin)"""

RECENT_PURCHASES = """
WITH timed AS (
    SELECT *, CASE WHEN received_on >= ordered_on THEN (received_on - ordered_on)::INT END AS actual_days,
           (SELECT max(ordered_on) - 56 FROM restock_orders) AS cutoff
    FROM restock_orders)
SELECT restock_id, actual_days,
       (SELECT ifnull(avg(actual_days), 0) FROM timed WHERE received_on <= cutoff) AS baseline_days
FROM timed WHERE ordered_on > cutoff"""

KNOWN_DEPARTMENTS = """
SELECT product_id, min(departments.department_id) AS known_department_id
FROM products LEFT JOIN departments ON departments.department_id = products.department_id
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(product_name) > 0"""

DEMAND_FEATURES = f"""
WITH {DAILY}
SELECT product_id, ln(sum(units)) AS log_units, count(*) / (max(day) - min(day) + 1) AS regularity,
       stddev_pop(units) / avg(units) AS variability
FROM daily GROUP BY product_id"""
