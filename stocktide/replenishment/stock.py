"""Compare stock counts with reorder points and demand: stockout risk, stockout history and restock proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.statistics import sum_or_zero
from stocktide.operators.joins import clear_output_partitioning, join_dimension
from stocktide.operators.running import (
    aggregate_preceding_rows,
    running_max,
    running_min,
)
from stocktide.plans.orders import get_order_times
from stocktide.replenishment.demand import product_day_window, cumulative_sum
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import union_by_name

PROPOSALS_TABLE = "restock_proposals"


def deduplicate_readings(stock_counts: DataFrame) -> DataFrame:
    """Return one reading per product and ``counted_at``, keeping the lowest non-null ``on_hand``."""
    return (
        stock_counts.filter("on_hand IS NOT NULL")
        .groupBy("product_id", "counted_at")
        .agg(F.expr("min(on_hand) AS on_hand"))
    )


def get_latest_readings(stock_counts: DataFrame) -> DataFrame:
    """Return the latest stock reading for each product."""
    return (
        stock_counts.filter("on_hand IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr(
                "max(struct(counted_at, -CAST(on_hand AS BIGINT), on_hand)) AS latest"
            )
        )
        .select("product_id", "latest.counted_at", "latest.on_hand")
    )


def compute_stockout_risk(
    reorder_points: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Classify each product's latest stock against its reorder point and compute its days of cover."""
    return reorder_points.join(
        get_latest_readings(stock_counts), "product_id", "left"
    ).selectExpr(
        "product_id",
        "counted_at",
        "on_hand",
        "reorder_point",
        "try_divide(IF(on_hand < 0, 0, on_hand), avg_daily_demand) AS days_of_cover",
        """CASE WHEN on_hand <= 0 THEN 'out_of_stock'
                WHEN on_hand IS NULL OR reorder_level IS NULL THEN 'unknown'
                WHEN on_hand <= reorder_level THEN 'reorder_now'
                ELSE 'sufficient' END AS risk""",
    )


def build_restock_proposals(
    reorder_points: DataFrame, stock_counts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Propose the fewest whole packs that raise on-hand plus on-order stock above the reorder point, where needed."""
    units_on_order = (
        purchases.filter("received_on IS NULL AND ordered_units > 0")
        .groupBy("product_id")
        .agg(F.expr("sum(ordered_units) AS on_order"))
    )
    inventory_positions = (
        reorder_points.join(get_latest_readings(stock_counts), "product_id")
        .join(units_on_order, "product_id", "left")
        .withColumns(
            {
                "on_hand": F.expr("greatest(on_hand, 0)"),
                "on_order": F.expr("coalesce(on_order, 0)"),
                "pack_size": F.expr("greatest(pack_size, 1)"),
            }
        )
        .withColumn("shortfall", F.expr("reorder_level - on_hand - on_order"))
    )
    return inventory_positions.filter("shortfall >= 0").selectExpr(
        "product_id",
        "on_hand",
        "on_order",
        "reorder_point",
        "(shortfall DIV pack_size + 1) * pack_size AS proposed_units",
    )


def find_excess_stock(
    reorder_points: DataFrame, stock_counts: DataFrame, cover_days: int = 28
) -> DataFrame:
    """Return products that would still be above their reorder point after ``cover_days`` of average demand.

    ``excess_units`` is the stock that could be cleared without triggering a reorder in that period.
    """
    required_units_sql = f"CAST(units AS DECIMAL(20, 0)) * (lead_time_days + {cover_days}L) DIV trading_days + safety_stock + 1"
    return (
        reorder_points.filter("reorder_level IS NOT NULL")
        .join(get_latest_readings(stock_counts), "product_id")
        .selectExpr(
            "product_id",
            "counted_at",
            "on_hand",
            "reorder_point",
            "try_divide(on_hand, avg_daily_demand) AS days_of_cover",
            f"on_hand - greatest({required_units_sql}, 0) AS excess_units",
        )
        .filter("excess_units > 0")
    )


def find_stockout_spells(stock_counts: DataFrame) -> DataFrame:
    """Return one row per product and period of consecutive out-of-stock readings.

    A running minimum in reverse time order tags each reading with the time of the next in-stock reading.
    Out-of-stock readings with the same recovery time belong to the same period.
    """
    readings_with_recovery = aggregate_preceding_rows(
        deduplicate_readings(stock_counts),
        group=["product_id"],
        order=[F.desc("counted_at")],
        folds={
            "recovered_at": running_min(F.expr("IF(on_hand > 0, counted_at, NULL)"))
        },
    )
    stockout_periods = (
        readings_with_recovery.filter("on_hand <= 0")
        .groupBy("product_id", "recovered_at")
        .agg(
            F.expr("min(counted_at) AS started_at"),
            F.expr("max(counted_at) AS last_empty_at"),
            F.expr("count(*) AS empty_readings"),
        )
    )
    return stockout_periods.selectExpr(
        "product_id",
        "started_at",
        "last_empty_at",
        "recovered_at",
        "empty_readings",
        "datediff(recovered_at, started_at) AS days_out",
    )


def aggregate_demand_by_stock_state(
    order_lines: DataFrame, checkouts: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Split each product's units by the stock state of the latest reading at or before the order time.

    This implements an as-of join without a range join. Orders and readings are unioned and sorted by time per
    product, and running maximums give each order the times of the latest reading and latest out-of-stock reading.
    """
    readings = materialize(deduplicate_readings(stock_counts), "readings")
    timestamped_lines = join_dimension(
        order_lines.filter("product_id IS NOT NULL"),
        get_order_times(checkouts),
        "order_id",
    )
    events = union_by_name(
        [
            _preaggregate_demand(timestamped_lines, readings),
            readings.withColumnRenamed("counted_at", "at"),
        ]
    )
    # Readings have null units, so they sort before orders with the same timestamp.
    events_with_state = aggregate_preceding_rows(
        events,
        group=["product_id"],
        order=["at", "units", "order_id"],
        folds={
            "counted_at": running_max(F.expr("nvl2(on_hand, at, NULL)")),
            "empty_at": running_max(F.expr("IF(on_hand <= 0, at, NULL)")),
        },
    )
    product_totals = (
        events_with_state.filter("units IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr("sum(units) AS units"),
            F.expr("sum(IF(empty_at = counted_at, units, 0)) AS units_out_of_stock"),
            F.expr("sum(IF(counted_at IS NULL, units, 0)) AS units_unknown"),
            F.expr("count_if(empty_at = counted_at) AS orders_affected"),
        )
    )
    return product_totals.selectExpr(
        "product_id",
        "units",
        "units - units_out_of_stock - units_unknown AS units_in_stock",
        "units_out_of_stock",
        "units_unknown",
        "orders_affected",
        "try_divide(units_out_of_stock, units - units_unknown) AS out_of_stock_share",
    )


def _preaggregate_demand(
    timestamped_lines: DataFrame, readings: DataFrame
) -> DataFrame:
    """Pre-aggregate order lines into rows whose ``units`` all share the stock state at timestamp ``at``.

    A stockout can only last from a day with an out-of-stock reading to the next day with a reading.
    Lines in those date ranges are grouped per order. The rest, nearly all lines, reduce to at most two rows
    per product: before and after its first reading.
    """
    daily_readings = readings.groupBy(
        "product_id", F.col("counted_at").cast("date").alias("day")
    ).agg(
        F.expr("min(counted_at) AS counted_at"),
        F.expr("min(on_hand) <= 0 AS found_empty"),
    )
    stockout_ranges = (
        daily_readings.withColumn("next_day", F.lead("day").over(product_day_window()))
        .groupBy("product_id")
        .agg(
            F.expr("min(counted_at) AS first_counted_at"),
            F.expr(
                "collect_list(struct(day, next_day)) FILTER (WHERE found_empty) AS doubts"
            ),
        )
    )
    in_stockout_range = "exists(doubts, doubt -> order_day BETWEEN doubt.day AND coalesce(doubt.next_day, order_day))"
    return (
        clear_output_partitioning(
            join_dimension(timestamped_lines, stockout_ranges, "product_id", "left")
        )
        .selectExpr(
            "*",
            "CAST(placed_at AS DATE) AS order_day",
            "placed_at < first_counted_at AS uncounted",
        )
        .groupBy(
            "product_id",
            F.expr(f"IF({in_stockout_range}, order_id, NULL) AS order_id"),
            "uncounted",
        )
        .agg(F.expr("min(placed_at) AS at"), F.expr("count(*) AS units"))
        .drop("uncounted")
    )


def aggregate_stockouts_by_status(
    gold: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Compute the observed stockout frequency for each inventory status.

    The status is derived from reorders alone, so this shows how well it predicts actual stockouts.
    """
    statuses = (
        gold.filter("product_id IS NOT NULL")
        .select("product_id", "inventory_status")
        .distinct()
    )
    reading_counts = (
        deduplicate_readings(stock_counts)
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(on_hand <= 0) AS empty_readings"),
        )
    )
    return (
        statuses.join(reading_counts, "product_id", "left")
        .groupBy("inventory_status")
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("count(readings) AS counted_products"),
            F.expr("count_if(empty_readings > 0) AS products_ever_out"),
            *(
                sum_or_zero(measure).alias(measure)
                for measure in ("readings", "empty_readings")
            ),
        )
        .withColumn("empty_share", F.try_divide("empty_readings", "readings"))
    )


def reconcile_stock(
    daily_demand: DataFrame, stock_counts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compare each day's stock count with the previous count plus deliveries minus demand.

    Counts are taken in the morning, after the day's deliveries and before its sales. Counts, deliveries
    and demand are unioned into a ledger with one row per product and day, so running totals can replace joins.
    """
    ledger_entries = [
        stock_counts.selectExpr(
            "product_id", "CAST(counted_at AS DATE) AS day", "on_hand"
        ),
        purchases.filter("received_on IS NOT NULL").selectExpr(
            "product_id", "received_on AS day", "received_units"
        ),
        daily_demand.select("product_id", "day", "units"),
    ]
    ledger = (
        union_by_name(ledger_entries)
        .groupBy("product_id", "day")
        .agg(
            F.min("on_hand").alias("on_hand"),
            *(F.sum(measure).alias(measure) for measure in ("received_units", "units")),
        )
    )
    daily_counts = ledger.withColumns(
        {
            "received": cumulative_sum("received_units", 0),
            "demanded": cumulative_sum("units", -1),
        }
    ).filter("on_hand IS NOT NULL")
    previous_count = F.lag(F.struct("day", "on_hand", "received", "demanded"))
    counts_with_previous = daily_counts.withColumn(
        "previous", previous_count.over(product_day_window())
    )
    return (
        counts_with_previous.filter("previous IS NOT NULL")
        .selectExpr(
            "product_id",
            "day AS count_date",
            "on_hand",
            "previous.day AS previous_date",
            "previous.on_hand AS previous_on_hand",
            "received - previous.received AS received_units",
            "demanded - previous.demanded AS demanded_units",
        )
        .withColumn(
            "difference",
            F.expr("on_hand - (previous_on_hand + received_units - demanded_units)"),
        )
    )
