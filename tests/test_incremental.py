"""Tests that incremental loads are idempotent and recover from failures without losing or duplicating data."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stocktide.functions.status import NORMAL, SUFFICIENT, RestockThresholds
from stocktide.plans.incremental import KeyedOrderLines, ProductHistory, ProductTotals
from stocktide.sources.keyed_table import KeyedTable
from stocktide.sources.tables import create_small_df
from tests.support import (
    assert_rows_equal,
    inject_write_failure,
    write_bronze_file,
    expect_injected_failure,
    table,
)

SCHEMA = "id bigint, value int"
FIRST = "20250101"
SECOND = "20250102"
THIRD = "20250103"


def test_upserts_and_deletes_match_reference_dict(spark, folder):
    rng, expected = random.Random(5), {}
    keyed_table = KeyedTable(folder, SCHEMA, ["id"], max_layers=3)
    for batch in range(8):
        changes = {
            key: rng.choice([-1, 1, 2, None])
            for key in rng.sample([None, *range(9)], 5)
        }
        keyed_table.upsert(
            f"batch/{batch}",
            create_small_df(spark, changes.items(), SCHEMA),
            delete_where="value < 0",
        )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value != -1
        }
        assert_rows_equal(keyed_table.read(), expected.items())
        assert len(keyed_table.layers()[0]) <= 3
    assert len(keyed_table.superseded()) == 6
    keys_df = create_small_df(spark, [(1,), (2,), (2,), (3,)], "id bigint")
    assert_rows_equal(
        keyed_table.read(matching=keys_df),
        [row for row in expected.items() if row[0] in (1, 2, 3)],
    )


def test_small_upserts_never_rewrite_a_large_table(spark, folder):
    keyed_table = KeyedTable(folder, SCHEMA, ["id"])
    keyed_table.upsert("all", spark.range(50_000).selectExpr("id", "0 AS value"))
    for key in range(40):
        keyed_table.upsert(str(key), create_small_df(spark, [(key, 1)], SCHEMA))
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in Path(folder.uri).rglob("*.parquet")
    )
    assert rows_written < 50_000 + 40 * 5
    assert_rows_equal(
        keyed_table.read().groupBy("value").count(), [(0, 49_960), (1, 40)]
    )


def test_partitions_are_compacted_and_read_independently(spark, folder):
    keyed_table = KeyedTable(
        folder, SCHEMA, ["id"], partition_by="id DIV 10", max_layers=2
    )
    keyed_table.upsert("all", spark.range(30).selectExpr("id", "0 AS value"))
    layers_before = keyed_table.layers()[2]
    for key in range(3):
        keyed_table.upsert(
            str(key),
            create_small_df(spark, [(key, -1)], SCHEMA),
            delete_where="value < 0",
        )
    assert keyed_table.layers()[2] == layers_before
    assert_rows_equal(
        keyed_table.read(partitions=lambda partition: partition == 0),
        [(key, 0) for key in range(3, 10)],
    )


def test_failed_upsert_commits_nothing_and_retry_is_idempotent(spark, folder):
    keyed_table = KeyedTable(folder, SCHEMA, ["id"])
    updates_df = create_small_df(spark, [(1, 1)], SCHEMA)
    with expect_injected_failure():
        keyed_table.upsert("first", inject_write_failure(updates_df))
    assert keyed_table.read().isEmpty()
    assert keyed_table.upsert("first", updates_df)
    assert not keyed_table.upsert("first", create_small_df(spark, [(1, 2)], SCHEMA))
    assert_rows_equal(keyed_table.read(), [(1, 1)])


def test_reader_sees_latest_commit_even_after_old_versions_expire(spark, folder):
    writer, reader = (
        KeyedTable(folder / "table", SCHEMA, ["id"], max_layers=2) for _ in range(2)
    )

    def upsert_values(*values: int) -> None:
        for value in values:
            writer.upsert(str(value), create_small_df(spark, [(1, value)], SCHEMA))

    for value in (1, 2):
        upsert_values(value)
        assert_rows_equal(reader.read(), [(1, value)])
    upsert_values(3, 4, 5)
    for version in writer.superseded():
        shutil.rmtree(Path(version.uri).parent)
    assert_rows_equal(reader.read(), [(1, 5)])
    assert reader.has_applied("1")


def test_totals_apply_positive_and_negative_deltas_once_per_delivery(spark, lake):
    def merge(delivery_id: str, *lines) -> bool:
        return ProductTotals(lake, RestockThresholds(1, 5)).merge(
            delivery_id, table(spark, "order_products", lines)
        )

    assert merge("january", (1, 1, 1, 1), (1, 2, 2, 2), (1, None, 3, 1))
    assert merge("february", (2, 1, 1, 1), (None, 2, 2, -1), (2, 3, 3, None))
    assert merge("march", (3, 1, 1, 1))
    assert not merge("january", (1, 1, 1, 1))
    assert_rows_equal(
        ProductTotals(lake).table.read(),
        [
            (1, 3, 3, NORMAL, "march", "february"),
            (2, 1, 1, SUFFICIENT, "february", "february"),
            (3, 1, 0, SUFFICIENT, "february", "february"),
        ],
    )


def test_restart_resumes_from_first_unprocessed_run(lake, area, monkeypatch):
    # The swapped header and the records with missing keys are synthetic test data.
    write_bronze_file(area, "order_products", FIRST, ["1,1,1,0", "1,2,2,0", "1,,3,0"])
    write_bronze_file(area, "order_products", SECOND, ["1,1,1,1", "1,1,1,", "x,2,2,0"])
    write_bronze_file(
        area,
        "order_products",
        SECOND,
        ["2,1,9,9"],
        number=2,
        header="product_id,order_id,a,b",
    )
    write_bronze_file(area, "order_products", THIRD, ["1,1,1,", "3,3,3,1"])

    failing_loader = KeyedOrderLines(lake)
    original_upsert = failing_loader.table.upsert
    monkeypatch.setattr(
        failing_loader.table,
        "upsert",
        lambda run_id, df: original_upsert(
            run_id, df if run_id == FIRST else inject_write_failure(df)
        ),
    )
    with expect_injected_failure():
        failing_loader.catch_up(area.records())

    loader = KeyedOrderLines(lake)
    assert loader.catch_up(area.records()) == [SECOND, THIRD]
    assert loader.catch_up(area.records()) == []
    assert_rows_equal(
        loader.table.read(),
        [
            (1, 1, 1, None, FIRST, SECOND),
            (1, 2, 2, 0, FIRST, FIRST),
            (3, 3, 3, 1, THIRD, THIRD),
        ],
    )
    assert_rows_equal(loader.skipped_files(), [(SECOND, 2, "columns_differ", 1)])
    assert_rows_equal(
        loader.skipped_records(),
        [
            (FIRST, 1, 3, "1,,3,0", "missing_key"),
            (SECOND, 1, 3, "x,2,2,0", "missing_key"),
            (SECOND, 2, 1, "2,1,9,9", "unexpected_header"),
        ],
    )


def test_external_run_ids_are_preserved_as_strings(spark, lake):
    run_ids = ["", "007", "7"]
    history = ProductHistory(lake)
    history.catch_up(
        table(
            spark,
            "bronze_records",
            [
                ("products", run_id, 1, 1, None, f"1,as of {run_id}")
                for run_id in run_ids
            ],
        )
    )
    assert_rows_equal(
        history.table.read().select("valid_from_run", "product_name"),
        [(run_id, f"as of {run_id}") for run_id in run_ids],
    )


def test_scd2_history_closes_and_opens_versions_across_runs(lake, area):
    history = ProductHistory(lake)
    snapshots = {
        FIRST: ["1,Tea,1,1", "2,Oat,,1"],
        SECOND: ["1,tea,1,1"],
        THIRD: ["1,tea,1,1", "2,Oat,,1"],
    }
    for run_id, records in snapshots.items():
        write_bronze_file(area, "products", run_id, records)
        assert history.catch_up(area.records()) == [run_id]
    assert_rows_equal(
        history.table.read(),
        [
            (1, FIRST, SECOND, False, "Tea", 1, 1),
            (1, SECOND, None, True, "tea", 1, 1),
            (2, FIRST, SECOND, False, "Oat", None, 1),
            (2, THIRD, None, True, "Oat", None, 1),
        ],
    )

    write_bronze_file(area, "products", "20241231", ["1,Old,1,1"])
    with pytest.raises(ValueError, match="older than"):
        history.catch_up(area.records())
