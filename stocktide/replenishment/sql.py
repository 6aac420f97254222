"""DuckDB reference queries over the input tables. Tests compare their results with the planning jobs' output."""

from __future__ import annotations

from stocktide.plans.sql import GOLD, ORDER_DAYS

DAILY = f"""{ORDER_DAYS},
span AS (
    SELECT min(day) AS first_day, max(day) AS final_day, ifnull(max(day) - min(day), 0) + 1 AS days FROM order_days),
daily AS (
    SELECT product_id, day, count(*) AS units, ifnull(sum(reordered), 0)::BIGINT AS reorders
    FROM order_products JOIN order_days USING (order_id) WHERE product_id IS NOT NULL GROUP BY ALL)"""

# `scaled_point` is the reorder point times `days`. It is an integer, so comparisons are exact.
REORDER_POINT_CTES = f"""{DAILY},
points AS (
    SELECT product_id, ifnull(sold, 0)::BIGINT AS units, days, lead_time_days, pack_size,
           ifnull(safety_stock, 0) AS safety,
           CASE WHEN lead_time_days >= 0 THEN units::HUGEINT * lead_time_days + safety * days END AS scaled_point,
           scaled_point / days AS reorder_point
    FROM (SELECT *, (SELECT days FROM span) AS days FROM restock_policies)
         LEFT JOIN (SELECT product_id, sum(units) AS sold FROM daily GROUP BY ALL) USING (product_id))"""

READINGS = """readings AS (
    SELECT product_id, counted_at, min(on_hand) AS on_hand FROM stock_counts WHERE on_hand IS NOT NULL GROUP BY ALL)"""

_LATEST_READINGS = f"""{READINGS},
latest AS (FROM readings QUALIFY counted_at = max(counted_at) OVER (PARTITION BY product_id))"""

DAILY_PRODUCT_DEMAND = f"""
WITH {DAILY}
SELECT product_id, day AS demand_date, units, reorders,
       sum(units) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7_days,
       sum(units) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS avg_28_days,
       (day - lag(day) OVER by_day)::INT AS days_since_last_sale
FROM daily WINDOW by_day AS (PARTITION BY product_id ORDER BY day)"""

DEMAND_SPIKES = f"""
WITH {DAILY},
baselines AS (
    SELECT *, ifnull(sum(units) OVER baseline, 0) AS total, ifnull(sum(units * units) OVER baseline, 0) AS squares
    FROM daily
    WINDOW baseline AS (
        PARTITION BY product_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT product_id, day AS demand_date, units, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_stddev
FROM baselines
WHERE day - (SELECT first_day FROM span) >= 28 AND units >= 5 AND 28 * units > total
  AND (28 * units - total) * (28 * units - total) > 9 * (28 * squares - total * total)"""

INTERMITTENT_DEMAND_RATE = f"""
WITH {DAILY},
sales AS (
    SELECT *, day - ifnull(lag(day) OVER (PARTITION BY product_id ORDER BY day), (SELECT first_day - 1 FROM span))
                  AS waited
    FROM daily)
SELECT *, smoothed_size / smoothed_interval AS daily_rate FROM (
    SELECT product_id, count(*) AS sale_days,
           list_reduce(list(units::DOUBLE ORDER BY day), lambda was, now: 0.9 * was + 0.1 * now) AS smoothed_size,
           list_reduce(list(waited::DOUBLE ORDER BY day), lambda was, now: 0.9 * was + 0.1 * now) AS smoothed_interval
    FROM sales GROUP BY product_id)"""

STATUS_CROSSING_DATES = f"""
WITH {DAILY}
SELECT product_id, min(day) AS first_sold_on, sum(reorders)::BIGINT AS dated_reorders,
       min(day) FILTER (so_far > 1000) AS normal_on, min(day) FILTER (so_far > 5000) AS critical_on,
       (critical_on - first_sold_on)::INT AS days_to_critical
FROM (SELECT *, sum(reorders) OVER (PARTITION BY product_id ORDER BY day) AS so_far FROM daily)
GROUP BY product_id"""

LEAD_TIME_STATS = """
WITH timed AS (
    SELECT *, CASE WHEN received_on >= ordered_on THEN (received_on - ordered_on)::INT END AS waited,
           waited IS NOT NULL AND received_units IS NOT NULL AND ordered_units > 0 AS filled
    FROM restock_orders)
SELECT supplier_id, count(*) AS order_count, count(*) - count(received_on) AS open_orders,
       count(waited) AS measured_orders, avg(waited) AS mean_days, stddev_pop(waited) AS stddev_days,
       list(waited ORDER BY waited NULLS LAST)[(count(waited) + 1) // 2] AS median_days,
       list(waited ORDER BY waited NULLS LAST)[(9 * count(waited) + 9) // 10] AS p90_days,
       sum(received_units) FILTER (filled) / sum(ordered_units) FILTER (filled) AS fill_rate
FROM timed GROUP BY supplier_id"""

OVERDUE_PURCHASES = f"""
SELECT restock_id, product_id, supplier_id, ordered_on, ordered_units,
       ((SELECT max(ordered_on) FROM restock_orders) - ordered_on)::INT AS days_waited, p90_days
FROM restock_orders JOIN ({LEAD_TIME_STATS}) USING (supplier_id)
WHERE received_on IS NULL AND days_waited > p90_days"""

REORDER_POINT = f"""
WITH {REORDER_POINT_CTES}
SELECT product_id, units, units / days AS avg_daily_demand, lead_time_days, safety AS safety_stock, reorder_point
FROM points"""

# DuckDB has no normal quantile function, so this query returns only the inputs to the safety stock formula.
DYNAMIC_REORDER_POINT_INPUTS = f"""
WITH {DAILY},
calendar AS (
    SELECT product_id, (SELECT first_day FROM span) + unnest(range((SELECT days FROM span)))::INT AS day
    FROM restock_policies),
demand AS (
    SELECT product_id, avg(ifnull(units, 0)) AS demand_mean, stddev_pop(ifnull(units, 0)) AS demand_stddev
    FROM calendar LEFT JOIN daily USING (product_id, day) GROUP BY product_id),
waits AS (
    SELECT product_id, avg(received_on - ordered_on) AS mean, stddev_pop(received_on - ordered_on) AS deviation
    FROM restock_orders WHERE received_on >= ordered_on GROUP BY product_id)
SELECT product_id, demand_mean, demand_stddev,
       ifnull(mean, CASE WHEN lead_time_days >= 0 THEN lead_time_days END) AS lead_mean,
       ifnull(deviation, CASE WHEN lead_time_days >= 0 THEN 0 END) AS lead_stddev,
       CASE WHEN service_level >= 0.5 AND service_level < 1 THEN service_level ELSE 0.95 END AS service_level
FROM restock_policies JOIN demand USING (product_id) LEFT JOIN waits USING (product_id)"""

REORDER_POINT_BACKTEST = f"""
WITH {REORDER_POINT_CTES},
waits AS (
    SELECT product_id,
           (SELECT ifnull(sum(units), 0) FROM daily
            WHERE daily.product_id = purchase.product_id AND day >= ordered_on AND day < received_on) AS demand
    FROM restock_orders purchase WHERE received_on > ordered_on)
SELECT product_id, reorder_point, count(*) AS cycles, count(*) FILTER (demand * days <= scaled_point) AS covered_cycles,
       covered_cycles / cycles AS achieved_service_level, max(demand)::BIGINT AS worst_demand
FROM points JOIN waits USING (product_id) WHERE lead_time_days >= 0 GROUP BY product_id, reorder_point"""

STOCKOUT_RISK = f"""
WITH {REORDER_POINT_CTES}, {_LATEST_READINGS}
SELECT product_id, counted_at, on_hand, reorder_point,
       CASE WHEN on_hand < 0 THEN 0 ELSE on_hand END * days / nullif(units, 0) AS days_of_cover,
       CASE WHEN on_hand <= 0 THEN 'out_of_stock' WHEN on_hand * days <= scaled_point THEN 'reorder_now'
            WHEN on_hand * days > scaled_point THEN 'sufficient' ELSE 'unknown' END AS risk
FROM points LEFT JOIN latest USING (product_id)"""

RESTOCK_PROPOSALS = f"""
WITH {REORDER_POINT_CTES}, {_LATEST_READINGS},
positions AS (
    SELECT * REPLACE (greatest(on_hand, 0) AS on_hand), CASE WHEN pack_size > 0 THEN pack_size ELSE 1 END AS pack,
           (SELECT ifnull(sum(ordered_units), 0)::BIGINT FROM restock_orders purchase
            WHERE purchase.product_id = points.product_id AND received_on IS NULL AND ordered_units > 0) AS on_order
    FROM points JOIN latest USING (product_id))
SELECT product_id, on_hand, on_order, reorder_point,
       (((scaled_point - (on_hand + on_order) * days) // (days * pack) + 1) * pack)::BIGINT AS proposed_units
FROM positions WHERE (on_hand + on_order) * days <= scaled_point"""

EXCESS_STOCK = f"""
WITH {REORDER_POINT_CTES}, {_LATEST_READINGS}
SELECT product_id, counted_at, on_hand, reorder_point, on_hand * days / nullif(units, 0) AS days_of_cover,
       least((on_hand * days - 28 * units - scaled_point - 1) // days, on_hand)::BIGINT AS excess_units
FROM points JOIN latest USING (product_id)
WHERE on_hand > 0 AND (on_hand::BIGINT - 1) * days - 28 * units > scaled_point"""

STOCKOUTS_BY_STATUS = f"""
WITH {GOLD}, {READINGS}
SELECT inventory_status, count(DISTINCT product_id) AS product_count,
       count(DISTINCT product_id) FILTER (on_hand IS NOT NULL) AS counted_products,
       count(DISTINCT product_id) FILTER (on_hand <= 0) AS products_ever_out,
       count(on_hand) AS readings, count(*) FILTER (on_hand <= 0) AS empty_readings,
       empty_readings / nullif(count(on_hand), 0) AS empty_share
FROM (SELECT DISTINCT product_id, inventory_status FROM gold WHERE product_id IS NOT NULL)
     LEFT JOIN readings USING (product_id)
GROUP BY inventory_status"""

STOCKOUT_SPELLS = f"""
WITH {READINGS},
marked AS (
    SELECT *, sum((on_hand > 0)::INT) OVER in_time AS spell, lead(counted_at) OVER in_time AS next_at
    FROM readings WINDOW in_time AS (PARTITION BY product_id ORDER BY counted_at))
SELECT product_id, min(counted_at) AS started_at, max(counted_at) AS last_empty_at,
       last(next_at ORDER BY counted_at) AS recovered_at, count(*) AS empty_readings,
       (recovered_at::DATE - started_at::DATE)::INT AS days_out
FROM marked WHERE on_hand <= 0 GROUP BY product_id, spell"""

DEMAND_WHILE_OUT_OF_STOCK = f"""
WITH {ORDER_DAYS}, {READINGS},
timed AS (FROM order_products JOIN order_days USING (order_id) WHERE product_id IS NOT NULL)
SELECT timed.product_id, count(*) AS units, count(*) FILTER (on_hand > 0) AS units_in_stock,
       count(*) FILTER (on_hand <= 0) AS units_out_of_stock, count(*) - count(on_hand) AS units_unknown,
       count(DISTINCT order_id) FILTER (on_hand <= 0) AS orders_affected,
       units_out_of_stock / nullif(count(on_hand), 0) AS out_of_stock_share
FROM timed ASOF LEFT JOIN readings ON timed.product_id = readings.product_id AND placed_at >= counted_at
GROUP BY timed.product_id"""

STOCK_RECONCILIATION = f"""
WITH {DAILY},
counted AS (
    SELECT product_id, counted_at::DATE AS count_date, min(on_hand) AS on_hand
    FROM stock_counts WHERE on_hand IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, lag(count_date) OVER in_time AS previous_date, lag(on_hand) OVER in_time AS previous_on_hand
    FROM counted WINDOW in_time AS (PARTITION BY product_id ORDER BY count_date) QUALIFY previous_date IS NOT NULL)
SELECT *, on_hand - (previous_on_hand + received_units - demanded_units) AS difference FROM (
    SELECT *,
           (SELECT ifnull(sum(purchase.received_units), 0)::BIGINT FROM restock_orders purchase
            WHERE purchase.product_id = steps.product_id AND received_on > previous_date AND received_on <= count_date)
               AS received_units,
           (SELECT ifnull(sum(units), 0)::BIGINT FROM daily
            WHERE daily.product_id = steps.product_id AND day >= previous_date AND day < count_date) AS demanded_units
    FROM steps)"""
