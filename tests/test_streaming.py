"""Tests for live table state between micro-batches and after recovery from a mid-batch failure."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stocktide.functions.status import SUFFICIENT
from stocktide.sources.keyed_table import KeyedTable
from stocktide.sources.tables import create_small_df, stream_table
from stocktide.streaming.live_table import LiveTable
from stocktide.streaming.orders import (
    LiveCheckouts,
    LiveHourlyDemand,
    LiveOrderMatches,
    LiveReorderStatus,
)
from stocktide.streaming.stock import LiveStockAlerts, LiveStockoutResponses
from tests.support import (
    SHOP_TABLES,
    SHOP_GOLD,
    assert_rows_equal,
    override_sql_conf,
    expect_injected_failure,
    table,
    write_parquet,
)

BASE_TIMESTAMP = datetime(2025, 3, 1, 9)


def timestamp_after_days(days: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(days=days)


@pytest.fixture
def arrive(spark, tmp_path):
    """Append rows to each named stream and run the live table until all available input is processed."""

    def run(live_table: LiveTable, **rows_by_stream) -> None:
        for name, rows in rows_by_stream.items():
            write_parquet(
                tmp_path / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet", name, rows
            )
        streams = [stream_table(spark, str(tmp_path), name) for name in rows_by_stream]
        live_table.start(*streams, until_caught_up=True).awaitTermination()

    return run


@pytest.fixture
def arrive_and_stop(arrive, monkeypatch):
    """Like ``arrive``, but inject a failure after the batch's first upsert, before the checkpoint commit."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(keyed_table, label, *args, **kwargs):
        applied = original_upsert(keyed_table, label, *args, **kwargs)
        if label.startswith("batch"):
            raise RuntimeError("made to fail by the test")
        return applied

    def run(live_table: LiveTable, **rows_by_stream) -> None:
        with monkeypatch.context() as patch, expect_injected_failure():
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            arrive(live_table, **rows_by_stream)

    return run


def test_reorder_status_batch_replay_is_idempotent(lake, shop, arrive, arrive_and_stop):
    def create_live_table() -> LiveReorderStatus:
        return LiveReorderStatus(lake, shop["departments"], shop["products"])

    arrive(create_live_table(), order_products=[])
    assert_rows_equal(
        create_live_table().read(), [(*row[:3], 0, 0, SUFFICIENT) for row in SHOP_GOLD]
    )
    arrive_and_stop(
        create_live_table(), order_products=SHOP_TABLES["order_products"][:1]
    )
    arrive(create_live_table(), order_products=SHOP_TABLES["order_products"][1:])
    assert_rows_equal(create_live_table().read(), SHOP_GOLD)


def test_checkouts_apply_correction_arriving_a_year_late(lake, arrive):
    live_table = LiveCheckouts(lake)
    arrive(
        live_table,
        checkouts=[
            (1, timestamp_after_days(1), timestamp_after_days(1)),
            (2, None, BASE_TIMESTAMP),
            (3, BASE_TIMESTAMP, timestamp_after_days(400)),
        ],
    )
    arrive(
        live_table,
        checkouts=[
            (1, BASE_TIMESTAMP, timestamp_after_days(365)),
            (2, BASE_TIMESTAMP, BASE_TIMESTAMP),
        ],
    )
    assert_rows_equal(
        live_table.read().filter("order_id < 3"),
        [
            (
                1,
                BASE_TIMESTAMP,
                timestamp_after_days(1),
                timestamp_after_days(365),
                2,
                True,
            ),
            (2, BASE_TIMESTAMP, BASE_TIMESTAMP, BASE_TIMESTAMP, 2, False),
        ],
    )


def test_order_headers_and_lines_match_regardless_of_arrival_order(lake, arrive):
    def make_header_row(order_id: int | None) -> tuple:
        return order_id, 7, "prior", 1, 0, 9, None

    live_table = LiveOrderMatches(lake)
    arrive(
        live_table,
        grocery_orders=[make_header_row(1), make_header_row(None)],
        order_products=[(2, 5, 1, 1), (None, 5, 1, 1)] * 2,
    )
    assert_rows_equal(
        live_table.read(),
        [(1, 7, 1, 0, 0, "no_lines"), (2, None, 0, 2, 2, "no_header")],
    )
    arrive(
        live_table,
        grocery_orders=[make_header_row(2)] * 2,
        order_products=[(1, None, 1, None)],
    )
    assert_rows_equal(
        live_table.read(), [(1, 7, 1, 1, 0, "matched"), (2, 7, 2, 2, 2, "matched")]
    )
    assert_rows_equal(live_table.set_aside(), [(1, 2)])


def test_hourly_demand_deduplicates_orders_and_quarantines_late_checkouts(
    spark, lake, arrive, arrive_and_stop
):
    order_lines_df = table(
        spark,
        "order_products",
        [(1, 5, 1, 1), (1, 6, 2, 0), (2, 5, 1, None), (3, 5, 1, 1)],
    )
    just_past_cutoff = timestamp_after_days(1) + timedelta(microseconds=1)
    arrive_and_stop(
        LiveHourlyDemand(lake, order_lines_df),
        checkouts=[
            (1, BASE_TIMESTAMP, BASE_TIMESTAMP),
            (3, BASE_TIMESTAMP, just_past_cutoff),
            (4, None, BASE_TIMESTAMP),
        ],
    )
    live_table = LiveHourlyDemand(lake, order_lines_df)
    arrive(
        live_table,
        checkouts=[
            (1, BASE_TIMESTAMP + timedelta(minutes=59), timestamp_after_days(1)),
            (2, BASE_TIMESTAMP, timestamp_after_days(1)),
        ],
    )
    assert_rows_equal(live_table.read(), [(BASE_TIMESTAMP, 2, 3, 1)])
    assert_rows_equal(
        live_table.set_aside().select("order_id", "reason"),
        [(3, "late"), (4, "undated")],
    )


def test_late_stock_counts_add_and_retract_alerts(spark, lake, arrive, arrive_and_stop):
    reorder_points_df = create_small_df(
        spark,
        [(1, 5.5, 5)],
        "product_id bigint, reorder_point double, reorder_level bigint",
    )
    live_table = LiveStockAlerts(lake, reorder_points_df)
    arrive(
        live_table,
        stock_counts=[
            (1, timestamp_after_days(day), on_hand)
            for day, on_hand in [(0, 9), (2, 5), (4, 3), (6, 8)]
        ],
    )
    assert_rows_equal(live_table.read(), [(1, timestamp_after_days(2), 5, 9, 5.5)])

    arrive_and_stop(
        live_table,
        stock_counts=[
            (1, timestamp_after_days(1), 4),
            (1, timestamp_after_days(3), 6),
            (2, BASE_TIMESTAMP, 0),
        ],
    )
    arrive(
        live_table,
        stock_counts=[
            (1, timestamp_after_days(5), 7),
            (1, timestamp_after_days(6), 2),
            (1, timestamp_after_days(4), 99),
        ],
    )
    assert_rows_equal(
        live_table.read(),
        [
            (1, timestamp_after_days(1), 4, 9, 5.5),
            (1, timestamp_after_days(4), 3, 6, 5.5),
            (1, timestamp_after_days(6), 2, 7, 5.5),
        ],
    )


def test_stockout_is_emitted_immediately_and_updated_by_later_restock_orders(
    lake, arrive
):
    def make_restock_order_row(restock_id: int, days: int) -> tuple:
        return restock_id, 1, 1, timestamp_after_days(days).date(), None, 12, None

    live_table = LiveStockoutResponses(lake)
    arrive(
        live_table,
        stock_counts=[
            (1, BASE_TIMESTAMP, 0),
            (1, BASE_TIMESTAMP, -1),
            (2, BASE_TIMESTAMP, None),
        ],
        restock_orders=[make_restock_order_row(1, -8)],
    )
    assert_rows_equal(live_table.read(), [(1, BASE_TIMESTAMP.date(), 0, 0, None)])
    arrive(
        live_table,
        stock_counts=[],
        restock_orders=[
            make_restock_order_row(2, -7),
            make_restock_order_row(3, 2),
            make_restock_order_row(4, 3),
        ],
    )
    assert_rows_equal(
        live_table.read(), [(1, BASE_TIMESTAMP.date(), 2, 24, date(2025, 2, 22))]
    )


def test_late_rows_are_not_dropped_after_far_future_rows(lake, arrive):
    def make_restock_order_row(restock_id: int, days: int) -> tuple:
        return restock_id, 1, 1, timestamp_after_days(days).date(), None, 12, None

    live_table = LiveStockoutResponses(lake)
    for days in (10_000, 1, -365):
        arrive(
            live_table,
            stock_counts=[(1, timestamp_after_days(days), 0)],
            restock_orders=[make_restock_order_row(days, days)],
        )
    assert_rows_equal(
        live_table.read(),
        [
            (
                1,
                timestamp_after_days(days).date(),
                1,
                12,
                timestamp_after_days(days).date(),
            )
            for days in (10_000, 1, -365)
        ],
    )


def corrupt_parquet_files(files: Iterable[Path]) -> None:
    """Overwrite Parquet files with invalid bytes so that any attempt to read them fails."""
    assert [file.write_bytes(b"unreadable") for file in files]


def test_hourly_demand_batch_prunes_unrelated_weeks_and_order_ranges(
    spark, lake, arrive, working_folder
):
    order_lines_df = spark.range(100).selectExpr("id AS order_id", "1 AS reordered")
    with override_sql_conf(spark, adaptive_coalescePartitions_enabled="false"):
        live_table = LiveHourlyDemand(lake, order_lines_df)
    arrive(live_table, checkouts=[(1, BASE_TIMESTAMP, BASE_TIMESTAMP)])
    corrupt_parquet_files(Path(live_table.location.uri, "counted").rglob("*.parquet"))
    corrupt_parquet_files(Path(working_folder.uri).rglob("key_range=0/*.parquet"))
    arrive(
        live_table,
        checkouts=[
            (99, timestamp_after_days(-30), timestamp_after_days(-30)),
            (98, timestamp_after_days(30), timestamp_after_days(30)),
        ],
    )
    assert_rows_equal(
        live_table.read(),
        [(timestamp_after_days(days), 1, 1, 1) for days in (-30, 0, 30)],
    )


def test_stock_alert_batch_does_not_scan_older_readings(spark, lake, arrive):
    reorder_points_df = create_small_df(
        spark,
        [(1, 5.5, 5)],
        "product_id bigint, reorder_point double, reorder_level bigint",
    )
    live_table = LiveStockAlerts(lake, reorder_points_df)
    arrive(live_table, stock_counts=[(1, BASE_TIMESTAMP, 9)])
    corrupt_parquet_files(
        Path(live_table.location.uri, "readings").rglob(
            "partition_number=???/*.parquet"
        )
    )
    arrive(live_table, stock_counts=[(1, timestamp_after_days(60), 2)])
    assert_rows_equal(live_table.read(), [(1, timestamp_after_days(60), 2, 9, 5.5)])


def bought(product_id: int | None, days: int | None, units: int | None = 12) -> tuple:
    """Build a restock order row dated ``days`` after ``BASE_TIMESTAMP``. Rows share an ID but are all counted."""
    return (
        1,
        product_id,
        1,
        None if days is None else timestamp_after_days(days).date(),
        None,
        units,
        None,
    )


def test_restock_order_is_stored_once_instead_of_per_window_day(spark, lake, tmp_path):
    rows_by_stream = {
        "stock_counts": [(0, BASE_TIMESTAMP, 0), (1, BASE_TIMESTAMP, 5)],
        "restock_orders": [bought(n, 1) for n in range(50)],
    }
    for name, rows in rows_by_stream.items():
        write_parquet(tmp_path / f"{name}.parquet" / "rows.parquet", name, rows)
    live_table = LiveStockoutResponses(lake)
    query = live_table.start(
        *(stream_table(spark, str(tmp_path), name) for name in rows_by_stream),
        until_caught_up=True,
    )
    query.awaitTermination()
    state_row_count = sum(
        state.numRowsUpdated
        for progress in query.recentProgress
        for state in progress.stateOperators
    )
    file_row_count = sum(
        pq.read_metadata(file).num_rows
        for file in Path(live_table.location.uri).rglob("*.parquet")
    )
    assert_rows_equal(
        live_table.read(),
        [(0, BASE_TIMESTAMP.date(), 1, 12, timestamp_after_days(1).date())],
    )
    assert state_row_count + file_row_count < 2 * len(rows_by_stream["restock_orders"])


def test_stockout_batch_scans_only_nearby_weeks(lake, arrive):
    live_table = LiveStockoutResponses(lake)
    arrive(
        live_table, stock_counts=[(1, BASE_TIMESTAMP, 0)], restock_orders=[bought(1, 0)]
    )
    corrupt_parquet_files(Path(live_table.location.uri, "days").rglob("*.parquet"))
    arrive(
        live_table,
        stock_counts=[
            (1, timestamp_after_days(-30), 0),
            (1, timestamp_after_days(30), 0),
        ],
        restock_orders=[],
    )
    unmatched_stockouts = [
        (1, timestamp_after_days(days).date(), 0, 0, None) for days in (-30, 30)
    ]
    assert_rows_equal(
        live_table.read(),
        [
            (1, BASE_TIMESTAMP.date(), 1, 12, BASE_TIMESTAMP.date()),
            *unmatched_stockouts,
        ],
    )


def test_restock_orders_at_window_bounds_count_once_on_any_weekday_and_after_restart(
    lake, arrive, arrive_and_stop
):
    """Product n stocks out on day n. The later order is ingested first for n < 7, the earlier one otherwise."""
    window_bounds = {n: (n + 2, n - 7) if n < 7 else (n - 7, n + 2) for n in range(14)}
    live_table = LiveStockoutResponses(lake)
    arrive(
        live_table,
        stock_counts=[],
        restock_orders=[bought(n, days) for n, (days, _) in window_bounds.items()],
    )
    arrive(
        live_table,
        stock_counts=[(n, timestamp_after_days(n), 0) for n in window_bounds],
        restock_orders=[],
    )
    arrive_and_stop(
        live_table,
        stock_counts=[],
        restock_orders=[bought(n, days) for n, (_, days) in window_bounds.items()],
    )
    arrive(live_table, stock_counts=[], restock_orders=[])
    assert_rows_equal(
        live_table.read(),
        [
            (
                n,
                timestamp_after_days(n).date(),
                2,
                24,
                timestamp_after_days(n - 7).date(),
            )
            for n in window_bounds
        ],
    )


def test_stockout_responses_aggregate_across_batches_with_nulls_and_duplicates(
    lake, arrive
):
    stock_counts = [
        (1, BASE_TIMESTAMP, 0),
        (1, None, 0),
        (None, BASE_TIMESTAMP, -1),
        (2, BASE_TIMESTAMP, 0),
        (3, BASE_TIMESTAMP, None),
    ]
    restock_orders = [
        bought(1, 0),
        bought(1, 0),
        bought(1, None),
        bought(None, 1),
        bought(2, -1, None),
        bought(3, 0),
    ]
    live_table = LiveStockoutResponses(lake)
    for _ in range(2):
        arrive(live_table, stock_counts=stock_counts, restock_orders=restock_orders)
    assert_rows_equal(
        live_table.read(),
        [
            (1, BASE_TIMESTAMP.date(), 4, 48, BASE_TIMESTAMP.date()),
            (1, None, 0, 0, None),
            (None, BASE_TIMESTAMP.date(), 2, 24, timestamp_after_days(1).date()),
            (2, BASE_TIMESTAMP.date(), 2, 0, timestamp_after_days(-1).date()),
        ],
    )
