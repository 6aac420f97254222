"""Replay stored tables through a streaming job to check its output and its recovery after a restart."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktide.session import changed_settings
from stocktide.sources.archive import restore_bronze
from stocktide.sources.bronze_area import BronzeArea
from stocktide.sources.lake import ScratchLake, overwrite_table
from stocktide.sources.schemas import LAKE_TABLES
from stocktide.sources.scratch import ScratchFolder
from stocktide.streaming.live_table import LiveTable
from stocktide.streaming.silver import StreamedSilver

NUM_REPLAY_BATCHES = 3

_BATCHES_BEFORE_RESTART = 2
_ROUND_ROBIN_CHUNK_ROWS = 32
_ROWS_PER_STATE_PARTITION = 250_000


class ReplaySource:
    """File stream source that splits a table into batches and moves them into its input directory one at a time.

    If ``arrival_col`` names a date or timestamp column, batches are consecutive date ranges with similar row counts.
    Otherwise small chunks of adjacent rows are assigned round-robin, so most rows arrive out of order.
    """

    def __init__(self, rows: DataFrame, arrival_col: str | None = None):
        self._rows = rows
        self._scratch = ScratchFolder(rows.sparkSession, "feed")
        self._waiting, self._inbox = (
            self._scratch.folder / "waiting",
            self._scratch.folder / "inbox",
        )
        batch_index = (
            _batch_index_by_date(rows, arrival_col)
            if arrival_col
            else _batch_index_round_robin()
        )
        self.row_count = overwrite_table(
            rows.withColumn("delivery", batch_index),
            self._waiting,
            partition_by="delivery",
        )
        self._inbox.make_folder()

    def stream(self) -> DataFrame:
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            (self._inbox / "*").uri
        )

    def deliver(self, batch_index: int) -> None:
        staged_batch = self._waiting / f"delivery={batch_index}"
        if staged_batch.exists():
            staged_batch.move_to(self._inbox / f"{batch_index:06d}")

    def discard(self) -> None:
        self._scratch.discard()


def _batch_index_by_date(rows: DataFrame, arrival_col: str) -> Column:
    day = F.unix_date(F.col(arrival_col).cast("date"))
    probabilities = [
        batch_index / NUM_REPLAY_BATCHES for batch_index in range(1, NUM_REPLAY_BATCHES)
    ]
    upper_bounds = rows.select(day.alias("day")).approxQuantile(
        "day", probabilities, relativeError=0.01
    )
    return sum(
        (F.when(day > upper_bound, 1).otherwise(0) for upper_bound in upper_bounds),
        F.lit(0),
    )


def _batch_index_round_robin() -> Column:
    return F.expr(
        f"pmod(monotonically_increasing_id() DIV {_ROUND_ROBIN_CHUNK_ROWS}, {NUM_REPLAY_BATCHES})"
    )


def replay(live_table: LiveTable, sources: Sequence[ReplaySource]) -> None:
    """Replay ``sources`` into a live table one batch at a time, restarting the query once."""

    def deliver_batch(batch_index: int) -> None:
        for source in sources:
            source.deliver(batch_index)

    for first_index, *remaining_indices in (
        range(_BATCHES_BEFORE_RESTART),
        range(_BATCHES_BEFORE_RESTART, NUM_REPLAY_BATCHES),
    ):
        deliver_batch(first_index)
        query = _start(live_table, sources)
        try:
            query.processAllAvailable()
            for batch_index in remaining_indices:
                deliver_batch(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
    for source in sources:
        source.discard()


def _start(live_table: LiveTable, sources: Sequence[ReplaySource]) -> StreamingQuery:
    """Start the query with shuffle partitions sized to the input, since Spark never coalesces state partitions."""
    spark = live_table.location.spark
    conf_key = "spark.sql.shuffle.partitions"
    estimated_partitions = (
        sum(source.row_count for source in sources) // _ROWS_PER_STATE_PARTITION
    )
    num_partitions = min(
        int(spark.conf.get(conf_key)),
        max(estimated_partitions, spark.sparkContext.defaultParallelism),
    )
    with changed_settings(spark, {conf_key: str(num_partitions)}):
        return live_table.start(*(source.stream() for source in sources))


def replay_bronze(records: DataFrame) -> StreamedSilver:
    """Replay archived bronze runs into a new lake, oldest first, restarting the silver streams for each batch."""
    lake = ScratchLake(records.sparkSession)
    staging = BronzeArea(lake.root / "waiting")
    bronze = BronzeArea(lake.bronze)
    silver = StreamedSilver(lake)
    restore_bronze(records, staging)
    table_runs = sorted(
        (run_id, table) for table in LAKE_TABLES for run_id in staging.runs(table)
    )
    bounds = [
        len(table_runs) * batch_index // NUM_REPLAY_BATCHES
        for batch_index in range(NUM_REPLAY_BATCHES + 1)
    ]
    for start, end in pairwise(bounds):
        for run_id, table in table_runs[start:end]:
            staging.run_folder(table, run_id).move_to(bronze.run_folder(table, run_id))
        silver.catch_up()
    return silver
