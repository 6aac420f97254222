"""Live tables built from the order line, order header and checkout streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktide.functions.clock import truncate_to_hour, period_index_sql
from stocktide.functions.statistics import sum_or_zero
from stocktide.functions.status import DEFAULT_THRESHOLDS, RestockThresholds
from stocktide.operators.joins import join_dimension
from stocktide.plans.gold import (
    build_product_info,
    aggregate_product_sales,
    with_status,
)
from stocktide.plans.orders import aggregate_order_totals
from stocktide.sources.keyed_table import KeyedTable
from stocktide.sources.lake import Lake, archive_folder
from stocktide.sources.ranged_table import RangePartitionedTable
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import union_by_name
from stocktide.streaming.live_table import LiveTable


class LiveReorderStatus(LiveTable):
    """Gold reorder status, updated as order lines arrive. Streaming state is one row per product.

    The product catalogue is snapshotted on the first start and published immediately with zero totals.
    Product ids may be duplicated or null, so each row gets a surrogate key for upserts.
    """

    schema = (
        "row_id bigint, product_id bigint, product_name string, department string, "
        "total_units_sold bigint, total_times_reordered bigint, inventory_status string"
    )
    key = ("row_id",)

    def __init__(
        self,
        lake: Lake,
        departments: DataFrame,
        products: DataFrame,
        thresholds: RestockThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(lake.gold / "live_reorder_status")
        self._catalogue = build_product_info(products, departments).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
        self._thresholds = thresholds

    def start(
        self, order_lines: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        if not self.table.has_applied("catalogue"):
            archive_folder(self.location / "catalogue")
            self._catalogue.write.parquet((self.location / "catalogue").uri)
            zero_sales = self._stored_catalogue().selectExpr(
                "*", "0L AS total_units_sold", "0L AS total_times_reordered"
            )
            self.table.upsert("catalogue", with_status(zero_sales, self._thresholds))
        return self._follow(
            aggregate_product_sales(order_lines.filter("product_id IS NOT NULL")),
            until_caught_up,
        )

    def apply(self, batch_label: str, batch: DataFrame) -> bool:
        updates = join_dimension(
            self._stored_catalogue(),
            batch.fillna(0, ["total_times_reordered"]),
            "product_id",
        )
        return self.table.upsert(batch_label, with_status(updates, self._thresholds))

    def read(self) -> DataFrame:
        return self.table.read().drop("row_id")

    def _stored_catalogue(self) -> DataFrame:
        return self.location.spark.read.schema(self._catalogue.schema).parquet(
            (self.location / "catalogue").uri
        )


class LiveCheckouts(LiveTable):
    """Checkout messages deduplicated to one record per order, no matter how late the duplicates arrive."""

    schema = (
        "order_id bigint, placed_at timestamp_ntz, first_received_at timestamp_ntz, "
        "last_received_at timestamp_ntz, messages bigint, conflicting boolean"
    )
    key = ("order_id",)

    def __init__(self, lake: Lake):
        super().__init__(lake.silver / "live_checkouts")

    def start(
        self, checkouts: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        orders = checkouts.groupBy("order_id").agg(
            F.expr("min(placed_at) AS placed_at"),
            F.expr("min(received_at) AS first_received_at"),
            F.expr("max(received_at) AS last_received_at"),
            F.expr("count(*) AS messages"),
            F.expr("NOT min(placed_at) <=> max(placed_at) AS conflicting"),
        )
        return self._follow(orders, until_caught_up)


class LiveOrderMatches(LiveTable):
    """Match state of orders whose headers and lines arrive on separate streams.

    The streams are unioned and aggregated by order, so state is four values per order. A stream-stream
    join would have to buffer every unmatched line, and would fan out on duplicate headers.
    """

    schema = "order_id bigint, user_id bigint, headers bigint, units bigint, reorders bigint, match_state string"
    key = ("order_id",)

    def __init__(self, lake: Lake):
        super().__init__(lake.silver / "order_matches")

    def read(self) -> DataFrame:
        return self.table.read().filter("order_id IS NOT NULL")

    def set_aside(self) -> DataFrame:
        """Return the counts of ``headers`` and ``units`` that cannot be matched because their order id is null."""
        return self.table.read().filter("order_id IS NULL").select("headers", "units")

    def start(
        self, headers: DataFrame, order_lines: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        streams = [
            headers.selectExpr("order_id", "user_id", "true AS is_header"),
            order_lines.selectExpr("order_id", "reordered", "false AS is_header"),
        ]
        orders = (
            union_by_name(streams)
            .groupBy("order_id")
            .agg(
                F.expr("min(user_id) AS user_id"),
                F.expr("count_if(is_header) AS headers"),
                F.expr("count_if(NOT is_header) AS units"),
                sum_or_zero("reordered").alias("reorders"),
            )
        )
        match_state_sql = "CASE WHEN headers = 0 THEN 'no_header' WHEN units = 0 THEN 'no_lines' ELSE 'matched' END"
        return self._follow(
            orders.withColumn("match_state", F.expr(match_state_sql)), until_caught_up
        )


class LiveHourlyDemand(LiveTable):
    """Hourly orders, units and reorders by event time. Undated and late messages are quarantined.

    Lateness is computed from each message's ``placed_at`` and ``received_at``. A watermark is avoided
    because one far-future message would advance it and cause on-time messages to be dropped. A state
    table tracks the orders already counted in each hour. A batch reads only the weekly partitions that
    it affects, and only the order totals in nearby order id ranges.
    """

    schema = (
        "hour_start timestamp_ntz, order_count bigint, units bigint, reorders bigint"
    )
    key = ("hour_start",)

    def __init__(self, lake: Lake, order_lines: DataFrame, late_after_hours: int = 24):
        super().__init__(lake.gold / "hourly_demand")
        self._order_totals = RangePartitionedTable(
            aggregate_order_totals(order_lines), "order_id"
        )
        self._counted = KeyedTable(
            self.location / "counted",
            "hour_start timestamp_ntz, order_id bigint",
            key=("hour_start", "order_id"),
            partition_by=period_index_sql("hour_start", days=7),
        )
        self._reason = f"""CASE WHEN placed_at IS NULL THEN 'undated'
                                WHEN received_at > placed_at + INTERVAL {late_after_hours} HOURS THEN 'late' END"""

    def start(
        self, checkouts: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        return self._follow(checkouts, until_caught_up)

    def apply(self, batch_label: str, batch: DataFrame) -> bool:
        """Add new orders to the hourly totals. State is committed last, so a retry finds the same new orders."""
        if self._counted.has_applied(batch_label):
            return False
        classified = batch.withColumn("reason", F.expr(self._reason))
        archive_folder(self.location / "set_aside" / batch_label)
        classified.filter("reason IS NOT NULL").write.parquet(
            (self.location / "set_aside" / batch_label).uri
        )

        on_time = classified.filter("reason IS NULL").select(
            truncate_to_hour("placed_at").alias("hour_start"), "order_id"
        )
        weeks = self._counted.partitions_of(on_time)
        counted_orders = self._counted.read(partitions=lambda week: week in weeks)
        new_orders = materialize(
            on_time.distinct().join(counted_orders, self._counted.key, "left_anti"),
            "new-orders",
        )
        self.table.upsert(batch_label, self._totals_with(new_orders))
        return self._counted.upsert(batch_label, new_orders)

    def set_aside(self) -> DataFrame:
        """Return the quarantined messages, each with its rejection ``reason``."""
        return self.location.spark.read.parquet(
            (self.location / "set_aside" / "[^_]*").uri
        )

    def _totals_with(self, new_orders: DataFrame) -> DataFrame:
        """Return updated totals for the hours that have new orders.

        Order totals are looked up with an inner join, so a small batch can be broadcast to avoid shuffling all orders.
        """
        increments = [
            new_orders.withColumn("order_count", F.lit(1)),
            self._order_totals.around(new_orders).join(new_orders, "order_id"),
        ]
        measures = [
            sum_or_zero(measure).alias(measure)
            for measure in ("order_count", "units", "reorders")
        ]
        return (
            union_by_name([*increments, self.table.read()])
            .groupBy("hour_start")
            .agg(*measures, F.expr("count(order_id) > 0 AS changed"))
            .filter("changed")
        )
