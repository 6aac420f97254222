"""Live tables built from the stock count and purchase order streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktide.functions.clock import period_index_sql
from stocktide.functions.statistics import sum_or_zero
from stocktide.operators.joins import clear_output_partitioning, join_dimension
from stocktide.operators.running import aggregate_preceding_rows, running_max
from stocktide.sources.keyed_table import KeyedTable
from stocktide.sources.lake import Lake
from stocktide.sources.scratch import materialize, materialize_with_metrics
from stocktide.sources.tables import union_by_name
from stocktide.streaming.live_table import LiveTable

# Readings are partitioned by 28-day period. Next-reading placeholders (null timestamp) go in the last partition.
_PERIOD = f"coalesce({period_index_sql('counted_at', days=28)}, {2**31 - 1})"
# Daily totals are partitioned by week. Stockouts with a null date go in the last partition.
_WEEK = f"coalesce({period_index_sql('day', days=7)}, {2**31 - 1})"


class LiveStockAlerts(LiveTable):
    """Low-stock alerts, one for each time a product's stock falls to or below its reorder point.

    A stock count can arrive weeks late and out of order, which adds or retracts later alerts. Readings
    are therefore kept in a state table, and each batch re-evaluates its products from their earliest new
    count onward. Each stored reading includes the previous stock level, as does a null-timestamp placeholder
    for each product's next reading, so a batch never needs readings older than its own counts.
    """

    schema = "product_id bigint, counted_at timestamp_ntz, on_hand int, previous_on_hand int, reorder_point double"
    key = ("product_id", "counted_at")

    def __init__(self, lake: Lake, reorder_points: DataFrame):
        super().__init__(lake.gold / "stock_alerts")
        valid_points = reorder_points.filter("reorder_level IS NOT NULL").select(
            "product_id", "reorder_point", "reorder_level"
        )
        self._points = materialize(valid_points, "reorder-points")
        self._readings = KeyedTable(
            self.location / "readings",
            "product_id bigint, counted_at timestamp_ntz, on_hand int, previous_on_hand int",
            self.key,
            partition_by=_PERIOD,
        )

    def start(
        self, stock_counts: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        return self._follow(stock_counts, until_caught_up)

    def apply(self, batch_label: str, batch: DataFrame) -> bool:
        """Upsert or retract alerts for a batch. Readings are committed last, so a retry produces the same alerts."""
        if self._readings.has_applied(batch_label):
            return False
        evaluated = materialize(
            self._judge(batch.dropna(subset=["counted_at", "on_hand"])),
            "judged-readings",
        )
        self.table.upsert(
            batch_label,
            evaluated.filter("is_alert OR (was_stored AND is_low)"),
            delete_where="NOT is_alert",
        )
        return self._readings.upsert(batch_label, evaluated.filter("changed"))

    def _judge(self, stock_counts: DataFrame) -> DataFrame:
        """Return the readings from each product's earliest new count onward, with an ``is_alert`` flag."""
        affected_products = (
            stock_counts.groupBy("product_id")
            .agg(F.expr("min(counted_at) AS since"))
            .join(self._points, "product_id")
        )
        first_period = min(self._readings.partitions_of(stock_counts), default=math.inf)
        stored_readings = self._readings.read(
            affected_products.select("product_id"),
            partitions=lambda period: period >= first_period,
        )
        combined = union_by_name(
            [
                stored_readings.withColumn("stored", F.lit(True)),
                stock_counts,
                affected_products.select("product_id"),
            ]
        )
        readings = (
            clear_output_partitioning(
                join_dimension(combined, affected_products, "product_id")
            )
            .filter("counted_at IS NULL OR counted_at >= since")
            .groupBy(
                *self.key,
                "reorder_point",
                "reorder_level",
                F.isnull("counted_at").alias("to_come"),
            )
            .agg(
                F.expr("min(on_hand) AS on_hand"),
                F.expr("min(previous_on_hand) AS stored_previous"),
                F.expr("count(stored) > 0 AS was_stored"),
                F.expr("count(stored) < count(*) AS is_new"),
            )
        )
        order_cols = ["to_come", "counted_at"]
        opening_stock = readings.filter("was_stored").groupBy("product_id")
        opening_stock = opening_stock.agg(
            F.min(F.struct(*order_cols, "stored_previous"))["stored_previous"].alias(
                "opening"
            )
        )
        with_previous = aggregate_preceding_rows(
            join_dimension(readings, opening_stock, "product_id", "left"),
            group=["product_id"],
            order=order_cols,
            folds={"previous": running_max(F.struct(*order_cols, "on_hand"))},
        )
        return with_previous.withColumn(
            "previous_on_hand", F.expr("coalesce(previous.on_hand, opening)")
        ).selectExpr(
            *self.key,
            *("on_hand", "previous_on_hand", "reorder_point", "was_stored"),
            "is_new OR NOT previous_on_hand <=> stored_previous AS changed",
            "on_hand <= reorder_level AS is_low",
            "on_hand <= reorder_level AND (previous_on_hand IS NULL OR previous_on_hand > reorder_level) AS is_alert",
        )


class LiveStockoutResponses(LiveTable):
    """Stockouts by product and day, with totals for the purchase orders placed around that day.

    Both streams feed a state table with one row per product and day that had a stockout or a purchase. A batch
    reads only its own products and the nearby weekly partitions, then re-aggregates the affected stockouts.
    Unlike a stream-stream outer join, this emits unmatched stockouts immediately. There is no watermark, so
    late rows are always merged and a far-future row cannot cause others to be dropped.
    """

    schema = "product_id bigint, stockout_date date, responses bigint, ordered_units bigint, first_ordered_on date"
    key = ("product_id", "stockout_date")

    def __init__(self, lake: Lake, days_before: int = 7, days_after: int = 2):
        super().__init__(lake.gold / "stockout_responses")
        self._days_before = days_before
        self._days_after = days_after
        self._days = KeyedTable(
            self.location / "days",
            "product_id bigint, day date, was_empty boolean, purchases bigint, units bigint",
            key=("product_id", "day"),
            partition_by=_WEEK,
        )

    def start(
        self,
        stock_counts: DataFrame,
        purchases: DataFrame,
        until_caught_up: bool = False,
    ) -> StreamingQuery:
        stockouts = stock_counts.filter("on_hand <= 0").selectExpr(
            "product_id", "CAST(counted_at AS DATE) AS day", "true AS was_empty"
        )
        dated_purchases = purchases.filter("ordered_on IS NOT NULL").selectExpr(
            "product_id",
            "ordered_on AS day",
            "false AS was_empty",
            "1L AS purchases",
            "ordered_units AS units",
        )
        return self._follow(
            union_by_name([stockouts, dated_purchases]), until_caught_up
        )

    def apply(self, batch_label: str, batch: DataFrame) -> bool:
        """Upsert the stockouts a batch affects. Daily totals are committed last, so a retry does not double count."""
        if self._days.has_applied(batch_label):
            return False
        updates = materialize(
            self._with_responses(self._days_around(batch)), "changed-days"
        )
        self.table.upsert(
            batch_label,
            updates.filter("was_empty").withColumnRenamed("day", "stockout_date"),
        )
        return self._days.upsert(batch_label, updates.filter("is_new"))

    def _days_around(self, batch: DataFrame) -> DataFrame:
        """Return totals for the batch's days (flagged ``is_new``) and for days that can affect the same stockouts."""
        new_rows, metrics = materialize_with_metrics(
            batch, "arrived-rows", weeks=F.collect_set(F.expr(_WEEK))
        )
        window_weeks = math.ceil((abs(self._days_before) + abs(self._days_after)) / 7)
        weeks = {
            week + offset
            for week in metrics["weeks"]
            for offset in range(-window_weeks, window_weeks + 1)
        }
        affected_products = new_rows.selectExpr("product_id AS touched_id").distinct()
        stored_totals = self._days.read(partitions=lambda week: week in weeks)
        stored_totals = stored_totals.join(
            affected_products, F.expr("product_id <=> touched_id"), "left_semi"
        )
        return (
            union_by_name([stored_totals, new_rows.withColumn("is_new", F.lit(True))])
            .groupBy(*self._days.key)
            .agg(
                F.expr("bool_or(was_empty) AS was_empty"),
                F.expr("sum(purchases) AS purchases"),
                F.expr("sum(units) AS units"),
                F.expr("count(is_new) > 0 AS is_new"),
            )
        )

    def _with_responses(self, daily_totals: DataFrame) -> DataFrame:
        """Return the new days and the stockouts they affect, with purchases aggregated over the response window."""
        product_window = Window.partitionBy("product_id").orderBy("day_number")
        response_window = product_window.rangeBetween(
            -self._days_before, self._days_after
        )
        return (
            daily_totals.withColumn("day_number", F.unix_date("day"))
            .select(
                *daily_totals.columns,
                F.sum("purchases").over(response_window).alias("responses"),
                F.sum("units").over(response_window).alias("ordered_units"),
                F.min(F.expr("IF(purchases > 0, day, NULL)"))
                .over(response_window)
                .alias("first_ordered_on"),
                F.bool_or("is_new").over(response_window).alias("near_new"),
            )
            .filter("is_new OR (was_empty AND near_new)")
            .fillna(0, ["responses", "ordered_units"])
        )
