"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stocktide.sources.location import Location

_scoped_scratch_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stocktide-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


class ScratchFolder:
    """A uniquely named temporary folder, under the shared folder by default. The library deletes data nowhere else."""

    def __init__(
        self, spark: SparkSession, prefix: str, inside: Location | None = None
    ):
        self.folder = (inside or shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
        if (scoped_folders := _scoped_scratch_folders.get()) is not None:
            scoped_folders.append(self)

    def discard(self, part: Location | None = None) -> None:
        """Delete the folder, or only the subpath ``part``. Paths outside the folder raise ``ValueError``."""
        target = part or self.folder
        root_segments = self.folder.uri.split("/")
        target_segments = target.uri.split("/")
        if (
            target_segments[: len(root_segments)] != root_segments
            or ".." in target_segments[len(root_segments) :]
        ):
            raise ValueError(
                f"{target.uri} lies outside the scratch folder {self.folder.uri}"
            )
        target.file_system.delete(target.hadoop_path, True)

    def hold(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` to this folder as Parquet and read them back."""
        rows.write.parquet(self.folder.uri, partitionBy=partition_by)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch folders created inside the block on exit.

    DataFrames read scratch tables lazily, so results must be written or shown inside the block.
    """
    scoped_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch in scoped_folders:
            scratch.discard()


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the shared folder and reading them back.

    Unlike a cache, the result survives executor loss, and downstream joins are planned using its actual size.
    """
    return ScratchFolder(rows.sparkSession, prefix).hold(rows, partition_by)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows, prefix), observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an observation that reports ``metrics`` once the rows are written.

    Call this immediately before the write so that retried tasks are counted only once.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


class IterationCheckpoint:
    """Checkpoints the state of an iterative job, deleting the previous checkpoint after each new one is written."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._current: ScratchFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        previous, self._current = self._current, ScratchFolder(
            state.sparkSession, self._purpose
        )
        checkpointed_df = self._current.hold(state)
        if previous:
            previous.discard()
        return checkpointed_df
