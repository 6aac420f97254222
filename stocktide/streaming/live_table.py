"""Base class for keyed tables updated by a streaming query."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stocktide.session import default_settings
from stocktide.sources.keyed_table import KeyedTable
from stocktide.sources.location import Location
from stocktide.sources.scratch import scratch_scope

# Per-order state doesn't fit in executor memory; RocksDB keeps it on disk and checkpoints only the changes.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class LiveTable(ABC):
    """A keyed table and its streaming checkpoint, stored under one folder.

    Each micro-batch upsert is labelled with its batch ID. If the query stops before checkpointing a batch,
    Spark replays it, and the table skips it if that ID has already been applied.
    """

    schema: str
    key: tuple[str, ...]

    def __init__(self, location: Location):
        self.location = location
        self.table = KeyedTable(location / "table", self.schema, self.key)

    @abstractmethod
    def start(
        self, *streams: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start or resume from the checkpoint. With ``until_caught_up``, stop after processing available data."""

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, label: str, batch_df: DataFrame) -> bool:
        """Apply one micro-batch to the table. Return False if it was already applied."""
        return self.table.upsert(label, batch_df)

    def _follow(self, stream: DataFrame, until_caught_up: bool) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                applied = self.apply(f"batch-{batch_id}", batch_df)
            if not applied:
                # Consume the replayed batch: Spark commits its state only after all rows have been read.
                batch_df.write.format("noop").mode("overwrite").save()

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        if until_caught_up:
            writer = writer.trigger(availableNow=True)
        # A query copies the session configuration when it starts.
        with default_settings(stream.sparkSession, _STREAM_DEFAULTS):
            return writer.start(checkpointLocation=(self.location / "progress").uri)
