"""Entry points that run the streaming jobs, given a Spark session and a directory of input tables.

Each replays its input in several micro-batches, restarting the query partway through, and returns
the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktide.sources.lake import ScratchLake
from stocktide.sources.tables import load_table
from stocktide.streaming.jobs import STREAM_JOBS, StreamJob
from stocktide.streaming.replay import ReplaySource, replay, replay_bronze
from stocktide.tasks import run_concurrently


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze runs into silver as they land, and return load statistics for each file."""
    return replay_bronze(load_table(spark, data_dir, "bronze_records")).loaded_files()


def stream_reorder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold reorder status from the order line stream."""
    return _replay_stream_job(spark, data_dir, STREAM_JOBS["reorder-status"])


def stream_checkout_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected checkout messages to one record per order."""
    return _replay_stream_job(spark, data_dir, STREAM_JOBS["checkouts"])


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and reorders by hour from checkout messages that are at most a day late."""
    return _replay_stream_job(spark, data_dir, STREAM_JOBS["hourly-demand"])


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the order header and order line streams, and return each order's match state."""
    return _replay_stream_job(spark, data_dir, STREAM_JOBS["order-matches"])


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a product's stock falls to its reorder point. Stock counts arrive out of order."""
    return _replay_stream_job(spark, data_dir, STREAM_JOBS["stock-alerts"])


def stream_stockout_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stockout with totals for the purchase orders, if any, placed around its date."""
    return _replay_stream_job(spark, data_dir, STREAM_JOBS["stockout-responses"])


def _replay_stream_job(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    live_table = job.table(ScratchLake(spark), data_dir)
    sources = run_concurrently(
        spark,
        lambda name: ReplaySource(load_table(spark, data_dir, name), job.inputs[name]),
        job.inputs,
    )
    replay(live_table, list(sources.values()))
    return live_table.read()
