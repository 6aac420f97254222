"""Tests that scratch tables are written to the shared folder and that cleanup deletes nothing else."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from stocktide.sources.scratch import (
    IterationCheckpoint,
    ScratchFolder,
    materialize,
    scratch_scope,
    shared_folder,
)
from stocktide.tasks import run_concurrently


def test_shared_folder_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=None
    )
    assert shared_folder(session).uri == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_discard_rejects_paths_outside_scratch_folder(spark, folder):
    scratch = ScratchFolder(spark, "own")
    sibling = shared_folder(spark) / f"{scratch.folder.uri.rsplit('/', 1)[1]}2"
    for outside_path in (folder, sibling, scratch.folder / "..", shared_folder(spark)):
        with pytest.raises(ValueError, match="outside"):
            scratch.discard(outside_path)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark, working_folder):
    existing_df = materialize(spark.range(3), "older")
    names_before = working_folder.names()
    with scratch_scope():
        run_concurrently(
            spark, lambda num_rows: materialize(spark.range(num_rows), "scoped"), [1, 2]
        )
        assert len(working_folder.names()) == len(names_before) + 2
    assert working_folder.names() == names_before
    assert existing_df.count() == 3


def test_iteration_checkpoint_retains_only_latest_state(spark, working_folder):
    checkpoint = IterationCheckpoint("counting")
    state = spark.range(1)
    for _ in range(3):
        state = checkpoint.advance(state.selectExpr("id + 1 AS id"))
    assert state.first().id == 3
    assert len(working_folder.names()) == 1
