"""Simulate reorder point policies on historical demand to measure lost sales and average stock.

Stock starts just above the reorder point, and whole packs are ordered whenever the inventory position (on hand plus
on order) falls to it. Cumulative units ordered therefore always equal cumulative units fulfilled, rounded up to packs,
and no order is placed on a day without demand. Each product's replay is thus a single fold over its days with sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INITIAL_STATE = """named_struct(
    'served', 0L, 'bought', 0L, 'awaited', CAST(array() AS array<struct<due: bigint, units: bigint>>),
    'stockout_days', 0L, 'purchases', 0L, 'unit_days', 0D)"""


def replay_policies(
    daily: DataFrame, first_day: Column, num_days: Column, policies: DataFrame
) -> DataFrame:
    """Replay ``daily`` demand over ``num_days`` days from ``first_day``, for every policy with a valid lead time.

    Each day, due purchases arrive, demand is fulfilled or lost, and then packs are ordered, due after the lead time but
    no sooner than the next day. ``avg_stock`` is the mean end-of-day stock, or null if the date range is empty.
    """
    sale = F.struct(F.datediff("day", "first_day").cast("long").alias("day"), "units")
    sales_history = daily.withColumn("first_day", first_day).groupBy("product_id")
    sales_history = sales_history.agg(
        F.sort_array(F.collect_list(sale)).alias("sales"),
        F.sum("units").alias("demanded"),
    )
    replay_inputs = (
        policies.filter("lead_time_days >= 0")
        .join(sales_history, "product_id", "left")
        .fillna(0, ["demanded"])
        .withColumn("days", F.when(first_day.isNotNull(), num_days))
        .selectExpr(
            "*",
            "CAST(demanded AS DECIMAL(20, 0)) * lead_time_days DIV days + greatest(safety_stock, 0) + 1 AS opening",
            "greatest(pack_size, 1) AS pack",
        )
    )
    end_state = F.aggregate(
        F.coalesce("sales", F.array()), F.expr(_INITIAL_STATE), _apply_sale
    )
    return replay_inputs.withColumn("end_state", end_state).selectExpr(
        "product_id",
        "demanded AS demanded_units",
        "demanded - end_state.served AS lost_units",
        "end_state.stockout_days",
        "end_state.purchases",
        "end_state.bought AS purchased_units",
        "opening + end_state.unit_days / days AS avg_stock",
    )


def _apply_sale(state: Column, sale: Column) -> Column:
    """Apply one day's demand to the state. ``unit_days`` weights each stock change by the days remaining."""
    pack_size, num_days = F.col("pack"), F.col("days")
    open_purchases = F.filter(state.awaited, lambda purchase: purchase.due > sale.day)
    on_order = F.aggregate(
        open_purchases,
        F.lit(0).cast("long"),
        lambda acc, purchase: acc + purchase.units,
    )
    fulfilled_units = F.least(
        sale.units, F.col("opening") + state.bought - on_order - state.served
    )
    ordered_units = (
        state.served
        + fulfilled_units
        + F.pmod(-state.served - fulfilled_units, pack_size)
        - state.bought
    )
    due_day = sale.day + F.greatest("lead_time_days", F.lit(1))
    return F.struct(
        (state.served + fulfilled_units).alias("served"),
        (state.bought + ordered_units).alias("bought"),
        F.concat(
            open_purchases,
            F.array(F.struct(due_day.alias("due"), ordered_units.alias("units"))),
        ).alias("awaited"),
        (state.stockout_days + (fulfilled_units < sale.units).cast("long")).alias(
            "stockout_days"
        ),
        (state.purchases + (ordered_units > 0).cast("long")).alias("purchases"),
        (
            state.unit_days
            + ordered_units * F.greatest(num_days - due_day, F.lit(0))
            - fulfilled_units * (num_days - sale.day)
        ).alias("unit_days"),
    )
