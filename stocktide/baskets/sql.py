"""What basket analysis returns, stated in DuckDB SQL over the input tables. The tests compare the two."""

from __future__ import annotations

_BASKET_ITEMS_CTE = """members AS (
    SELECT DISTINCT order_id, product_id FROM order_products WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
everything AS (SELECT count(DISTINCT order_id) FROM members),
singles AS (SELECT product_id, count(*) AS baskets FROM members GROUP BY ALL)"""

_PAIRS_CTE = f"""{_BASKET_ITEMS_CTE},
pairs AS (
    SELECT shared.*, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
          FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 3) shared
         JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b)"""

BASKET_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT *, pair_baskets / baskets_a AS confidence_a_to_b, pair_baskets / baskets_b AS confidence_b_to_a,
       pair_baskets * (FROM everything) / (baskets_a * baskets_b) AS lift
FROM pairs"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKET_ITEMS_CTE},
needed AS (SELECT greatest(10, ((FROM everything) + 999) // 1000)),
common AS (SELECT order_id, product_id FROM members JOIN singles USING (product_id) WHERE baskets >= (FROM needed)),
holders AS (
    SELECT order_id, product_id AS highest, product_id::VARCHAR AS product_ids, 1 AS set_size FROM common
    UNION ALL
    SELECT order_id, product_id, product_ids || ',' || product_id, set_size + 1
    FROM holders JOIN common USING (order_id) WHERE product_id > highest
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM needed))
SELECT product_ids, set_size, count(*) AS baskets, count(*) / (FROM everything) AS support
FROM holders WHERE set_size > 1 GROUP BY product_ids, set_size"""

RESTOCK_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTE},
strong AS (FROM pairs WHERE pair_baskets * 10 >= baskets_a AND pair_baskets * 10 >= baskets_b),
linked AS (
    SELECT product_a AS product_id, product_b AS other FROM strong UNION ALL SELECT product_b, product_a FROM strong),
reached AS (
    SELECT product_id, product_id AS origin FROM singles
    UNION
    SELECT other, origin FROM reached JOIN linked USING (product_id) WHERE origin < other)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.product_id = grouped.product_id) AS links
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL) grouped"""

# The nodes and the edges of the graph that product centrality ranks.
PICKED_PRODUCTS = (
    "SELECT DISTINCT product_id FROM order_products WHERE product_id IS NOT NULL"
)

CART_TRANSITIONS = """
SELECT a.product_id AS source, b.product_id AS target, count(DISTINCT a.order_id) AS weight
FROM order_products a JOIN order_products b
     ON a.order_id = b.order_id AND b.add_to_cart_order = a.add_to_cart_order::BIGINT + 1
WHERE a.product_id <> b.product_id GROUP BY ALL"""
