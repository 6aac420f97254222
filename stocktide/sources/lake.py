"""Folder layout of a dataset in the data lake: ``ROOT/LAYER/DATASET/TABLE``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.sources.location import Location
from stocktide.sources.scratch import ScratchFolder, observe_metrics

DEFAULT_DATASET = "grocery"

# The top-level folder of each layer.
STAGING_LAYER = "staging"
BRONZE_LAYER = "bronze_raw"
SILVER_LAYER = "silver_cleaned"
GOLD_LAYER = "gold_curated"

# Archive of overwritten data, stored next to a layer's tables until storage retention policies expire it.
REPLACED_FOLDER = "_replaced"


class Lake:
    """The storage location of each layer of a dataset. Multiple datasets can share a root."""

    def __init__(
        self, spark: SparkSession, root: str | None, dataset: str = DEFAULT_DATASET
    ):
        if not root or not root.strip():
            raise ValueError(
                "a storage root is required, such as s3a://bucket or /data/lake"
            )
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", dataset or ""):
            raise ValueError(
                f"a dataset is named with letters, digits, '_' and '-', got {dataset!r}"
            )
        self.spark = spark
        self.dataset = dataset
        self.root = Location(spark, root)
        self.staging = self.root / STAGING_LAYER / dataset
        self.bronze = self.root / BRONZE_LAYER / dataset
        self.silver = self.root / SILVER_LAYER / dataset
        self.gold = self.root / GOLD_LAYER / dataset


class ScratchLake(Lake):
    """An empty temporary lake for a single job, created in the cluster's shared scratch folder."""

    def __init__(self, spark: SparkSession):
        self.scratch = ScratchFolder(spark, "lake")
        super().__init__(spark, self.scratch.folder.uri)


class TableReplacement:
    """Stages new data next to the target tables. The existing tables are unchanged until ``swap`` is called."""

    def __init__(self):
        self._name = _generate_unique_suffix()
        self._incoming: dict[Location, ScratchFolder] = {}

    def write(
        self, df: DataFrame, table: Location, partition_by: str | None = None
    ) -> int:
        """Stage ``df`` as the new contents of ``table`` and return the row count."""
        self._incoming[table] = ScratchFolder(
            table.spark, f"_incoming-{table.name}", inside=table.parent
        )
        df, observation = observe_metrics(df, rows=F.count(F.lit(1)))
        df.write.parquet(self._incoming[table].folder.uri, partitionBy=partition_by)
        return observation.get["rows"]

    def swap(self) -> None:
        """Archive existing tables under ``_replaced`` and move staged ones into place. Roll back on failure."""
        with ExitStack() as rollback:
            for table, staged in self._incoming.items():
                archive_moves = (
                    [(table, table.parent / REPLACED_FOLDER / self._name / table.name)]
                    if table.exists()
                    else []
                )
                for source, target in [*archive_moves, (staged.folder, table)]:
                    source.move_to(target)
                    rollback.callback(target.move_to, source)
            rollback.pop_all()

    def discard(self) -> None:
        for staged in self._incoming.values():
            staged.discard()


@contextmanager
def replacing() -> Iterator[TableReplacement]:
    """Yield a replacement for staging and validating tables, and swap them in only if the block succeeds."""
    replacement = TableReplacement()
    try:
        yield replacement
        replacement.swap()
    finally:
        replacement.discard()


def overwrite_table(
    df: DataFrame, table: Location, partition_by: str | None = None
) -> int:
    """Overwrite a Parquet table, including all partitions, and return the number of rows written."""
    with replacing() as replacement:
        return replacement.write(df, table, partition_by)


def overwrite_partitions(df: DataFrame, table: Location, partition_by: str) -> None:
    """Overwrite only the Parquet partitions present in ``df``, after staging all of them."""
    staged = ScratchFolder(table.spark, f"_incoming-{table.name}", inside=table.parent)
    try:
        df.write.parquet(staged.folder.uri, partitionBy=partition_by)
        table.make_folder()
        for name in staged.folder.names():
            if name.startswith(f"{partition_by}="):
                archive_folder(table / name)
                (staged.folder / name).move_to(table / name)
    finally:
        staged.discard()


def archive_folder(folder: Location) -> None:
    """Move ``folder``, if it exists, under ``_replaced`` so its path can be reused without deleting data."""
    if folder.exists():
        folder.move_to(
            folder.parent / REPLACED_FOLDER / _generate_unique_suffix() / folder.name
        )


def overwrite_and_read_table(df: DataFrame, table: Location) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and read it back."""
    overwrite_table(df, table)
    return read_table(table, df.schema)


def read_table(table: Location, schema: StructType) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in schema order."""
    return (
        table.spark.read.schema(schema).parquet(table.uri).select(*schema.fieldNames())
    )


def _generate_unique_suffix() -> str:
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
