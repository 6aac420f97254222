"""A Parquet table with one row per key, where upsert cost is roughly proportional to the number of changed rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.operators.joins import join_dimension
from stocktide.sources.location import Location
from stocktide.sources.scratch import observe_metrics
from stocktide.sources.tables import create_empty_df
from stocktide.sources.versions import VersionedFolder

_MANIFEST = "_layers.json"
_PARTITION = "partition_number"


class Layer(NamedTuple):
    """One data folder of a partition: its path relative to the table root, and its row count."""

    folder: str
    rows: int


class KeyedTable:
    """A merge-on-read table: each upsert appends a layer of changed rows, and reads return the latest row per key.

    When a partition exceeds ``max_layers``, its newest layers are compacted. An older layer is included only once
    the newer layers total half its row count, so a large layer is never rewritten for a few changes.
    ``partition_by`` is a low-cardinality integer expression over the key, such as a week number, that lets
    readers prune partitions.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        key: Sequence[str],
        partition_by: str | None = None,
        max_layers: int = 8,
    ):
        self.history = VersionedFolder(location)
        self.key = list(key)
        self._location = location
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version bigint, _deleted boolean"
        )
        self._partition_by = partition_by
        self._max_layers = max_layers

    def has_applied(self, label: str) -> bool:
        return label in self.history.labels()

    def layers(self) -> dict[int, list[Layer]]:
        """Return the layers of each partition, oldest first."""
        if not self.history.versions():
            return {}
        manifest = json.loads((self.history.latest().folder / _MANIFEST).read_text())
        return {
            int(partition): [Layer(*layer) for layer in layers]
            for partition, layers in manifest.items()
        }

    def superseded(self) -> list[Location]:
        """Return version folders that are no longer referenced and can be expired by storage retention policies."""
        active_uris = [
            (self._location / layer.folder).uri
            for layers in self.layers().values()
            for layer in layers
        ]
        return [
            folder
            for folder in self.history.superseded()
            if not any(uri.startswith(folder.uri) for uri in active_uris)
        ]

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that the keys in ``rows`` map to."""
        return {
            partition
            for (partition,) in rows.selectExpr(self._partition_by or "0")
            .distinct()
            .collect()
        }

    def read(
        self,
        matching: DataFrame | None = None,
        partitions: Callable[[int], bool] = lambda _: True,
    ) -> DataFrame:
        """Read the current rows of the selected ``partitions``. Filters on key columns are pushed down to the scan.

        ``matching`` holds a subset of the key columns. It is semi-joined before deduplication, so a small
        batch doesn't require sorting every stored row.
        """
        selected_layers = [
            layers
            for partition, layers in self.layers().items()
            if partitions(partition)
        ]
        stored_df = self._stored(
            layer for layers in selected_layers for layer in layers
        )
        if matching is not None:
            stored_df = join_dimension(
                stored_df, matching, matching.columns, "left_semi"
            ).select(*stored_df.columns)
        latest_df = (
            self._newest(stored_df)
            if any(len(layers) > 1 for layers in selected_layers)
            else stored_df
        )
        return latest_df.filter("NOT _deleted").drop("_version", "_deleted")

    def upsert(self, label: str, rows: DataFrame, delete_where: str = "false") -> bool:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` delete their key instead.

        Returns False without changing the table if ``label`` has already been applied.
        """
        if self.has_applied(label):
            return False
        layers = self.layers()
        with self.history.commit(label) as version:
            changes = rows.selectExpr(
                "*",
                f"{version.number}L AS _version",
                f"({delete_where}) IS TRUE AS _deleted",
            )
            for partition, layer in self._write(
                changes.to(self._stored_schema), version.folder / "changes"
            ).items():
                layers.setdefault(partition, []).append(layer)
            self._merge_crowded(layers, version.folder / "merged")
            (version.folder / _MANIFEST).write_text(json.dumps(layers))
        return True

    def _merge_crowded(self, layers: dict[int, list[Layer]], folder: Location) -> None:
        skip_counts = {
            partition: _count_layers_to_skip_compacting(partition_layers)
            for partition, partition_layers in layers.items()
            if len(partition_layers) > self._max_layers
        }
        if not skip_counts:
            return
        layers_to_compact = [
            layer
            for partition, count in skip_counts.items()
            for layer in layers[partition][count:]
        ]
        latest_df = self._newest(self._stored(layers_to_compact))
        # Tombstones can be dropped once the partition has no older layers left.
        is_full_compaction = F.expr(self._partition_by or "0").isin(
            [partition for partition, count in skip_counts.items() if not count]
        )
        compacted_layers = self._write(
            latest_df.filter(~(F.col("_deleted") & is_full_compaction)), folder
        )
        for partition, count in skip_counts.items():
            layers[partition][count:] = (
                [compacted_layers[partition]] if partition in compacted_layers else []
            )

    def _write(self, rows: DataFrame, folder: Location) -> dict[int, Layer]:
        relative_path = folder.uri.removeprefix(self._location.uri).lstrip("/")
        if self._partition_by is None:
            rows, observation = observe_metrics(rows, rows=F.count(F.lit(1)))
            rows.write.parquet(folder.uri)
            return (
                {0: Layer(relative_path, observation.get["rows"])}
                if observation.get["rows"]
                else {}
            )
        rebalanced_df = rows.withColumn(
            _PARTITION, F.expr(self._partition_by).cast("long")
        ).hint("rebalance", _PARTITION)
        rebalanced_df.write.parquet(folder.uri, partitionBy=_PARTITION)
        row_counts = (
            folder.spark.read.schema(rebalanced_df.schema)
            .parquet(folder.uri)
            .groupBy(_PARTITION)
            .count()
            .collect()
        )
        return {
            partition: Layer(f"{relative_path}/{_PARTITION}={partition}", count)
            for partition, count in row_counts
        }

    def _stored(self, layers: Iterable[Layer]) -> DataFrame:
        folders = [(self._location / layer.folder).uri for layer in layers]
        if not folders:
            return create_empty_df(self._location.spark, self._stored_schema)
        return self._location.spark.read.schema(self._stored_schema).parquet(*folders)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return (
            stored_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )


def _count_layers_to_skip_compacting(layers: Sequence[Layer]) -> int:
    """Count the oldest layers that each have over twice the rows of all newer ones. At least two are compacted."""
    for index, layer in enumerate(layers):
        if layer.rows <= 2 * sum(
            newer_layer.rows for newer_layer in layers[index + 1 :]
        ):
            return index
    return len(layers) - 2
