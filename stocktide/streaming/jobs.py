"""Streaming job definitions: each live table with its streaming and static inputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from stocktide.replenishment.reorder_points import compute_reorder_points_from_lines
from stocktide.sources.lake import Lake
from stocktide.sources.tables import load_table, load_tables
from stocktide.streaming.live_table import LiveTable
from stocktide.streaming.orders import (
    LiveCheckouts,
    LiveHourlyDemand,
    LiveOrderMatches,
    LiveReorderStatus,
)
from stocktide.streaming.stock import LiveStockAlerts, LiveStockoutResponses


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. ``table`` builds the live table from a lake and the input data folder.

    ``inputs`` maps each streaming table to the column that defines its arrival order, or None if there is none.
    """

    table: Callable[[Lake, str], LiveTable]
    inputs: Mapping[str, str | None]


def _create_reorder_status_table(lake: Lake, data_dir: str) -> LiveTable:
    return LiveReorderStatus(
        lake, *load_tables(lake.spark, data_dir, "departments", "products")
    )


def _create_hourly_demand_table(lake: Lake, data_dir: str) -> LiveTable:
    return LiveHourlyDemand(lake, load_table(lake.spark, data_dir, "order_products"))


def _create_stock_alerts_table(lake: Lake, data_dir: str) -> LiveTable:
    order_lines, checkouts, policies = load_tables(
        lake.spark, data_dir, "order_products", "checkouts", "restock_policies"
    )
    return LiveStockAlerts(
        lake, compute_reorder_points_from_lines(order_lines, checkouts, policies)
    )


STREAM_JOBS = {
    "reorder-status": StreamJob(_create_reorder_status_table, {"order_products": None}),
    "checkouts": StreamJob(
        lambda lake, _: LiveCheckouts(lake), {"checkouts": "received_at"}
    ),
    "hourly-demand": StreamJob(
        _create_hourly_demand_table, {"checkouts": "received_at"}
    ),
    "order-matches": StreamJob(
        lambda lake, _: LiveOrderMatches(lake),
        {"grocery_orders": None, "order_products": None},
    ),
    "stock-alerts": StreamJob(_create_stock_alerts_table, {"stock_counts": None}),
    "stockout-responses": StreamJob(
        lambda lake, _: LiveStockoutResponses(lake),
        {"stock_counts": "counted_at", "restock_orders": "ordered_on"},
    ),
}
