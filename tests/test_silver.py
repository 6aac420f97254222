"""Tests for the permissive and strict silver loads. Malformed records are synthetic."""

from __future__ import annotations

import pytest

from stocktide.plans.silver import (
    load_silver,
    load_silver_strictly,
    read_quarantine,
    read_silver,
)
from stocktide.sources.lake import Lake
from stocktide.sources.schemas import LAKE_TABLES
from tests.support import assert_rows_equal, write_bronze_file, override_sql_conf

ORDER_LINES_TABLE = "order_products"


def read_silver_order_lines(lake):
    return read_silver(lake, [ORDER_LINES_TABLE])[ORDER_LINES_TABLE]


@pytest.mark.parametrize("root", [None, "", "  "])
def test_lake_requires_storage_root(spark, root):
    with pytest.raises(ValueError, match="storage root"):
        Lake(spark, root)


def test_empty_folder_loads_as_empty_table(lake):
    assert load_silver(lake) == dict.fromkeys(LAKE_TABLES, 0)
    for name, df in read_silver(lake).items():
        assert df.schema == LAKE_TABLES[name].schema and df.isEmpty()


def test_loads_all_runs_unless_filtered(lake, area):
    for run_id in ("20250101", "20250102"):
        write_bronze_file(area, ORDER_LINES_TABLE, run_id, ["1,2,3,1"])
    assert load_silver(lake, [ORDER_LINES_TABLE]) == {ORDER_LINES_TABLE: 2}
    assert load_silver(lake, [ORDER_LINES_TABLE], runs=["20250102"]) == {
        ORDER_LINES_TABLE: 1
    }
    assert_rows_equal(read_silver_order_lines(lake), [(1, 2, 3, 1)])


def test_partitioned_overwrite_removes_stale_partitions(spark, lake, area):
    write_bronze_file(area, ORDER_LINES_TABLE, "20250101", ["1,1,1,0", "1,2,2,1"])
    write_bronze_file(
        area, ORDER_LINES_TABLE, "20250102", ["2,1,1,1", "2,2,2,", "2,3,3,-1"]
    )
    with override_sql_conf(spark, sources_partitionOverwriteMode="dynamic"):
        for run_id in area.runs(ORDER_LINES_TABLE):
            load_silver(
                lake,
                [ORDER_LINES_TABLE],
                [run_id],
                partition_by={ORDER_LINES_TABLE: "reordered"},
            )
    assert_rows_equal(
        read_silver_order_lines(lake), [(2, 1, 1, 1), (2, 2, 2, None), (2, 3, 3, -1)]
    )
    assert {"reordered=1", "reordered=-1"} < set(
        (lake.silver / ORDER_LINES_TABLE).names()
    )


def test_swapped_columns_fail_only_with_header_validation(lake, area):
    write_bronze_file(
        area,
        ORDER_LINES_TABLE,
        "20250101",
        ["7,1,1,0"],
        header="product_id,order_id,add_to_cart_order,reordered",
    )
    load_silver(lake, [ORDER_LINES_TABLE])
    assert_rows_equal(read_silver_order_lines(lake), [(7, 1, 1, 0)])
    with pytest.raises(ValueError, match="order_differs"):
        load_silver(lake, [ORDER_LINES_TABLE], check_headers=True)
    assert_rows_equal(read_silver_order_lines(lake), [(7, 1, 1, 0)])


def test_strict_load_keeps_valid_records_and_quarantines_malformed_records(lake, area):
    valid_records = ["1,2,3,1", '"+5",005,,', "9223372036854775807,-1,2147483647,0"]
    write_bronze_file(
        area,
        ORDER_LINES_TABLE,
        "20250101",
        [*valid_records, "1,2,3", "1,2,3,1,", "1, 2,3.0,1", "1,2,2147483648,1"],
    )
    row_counts = load_silver_strictly(lake, area.records())
    assert row_counts == {
        **dict.fromkeys(LAKE_TABLES, 0),
        ORDER_LINES_TABLE: 3,
        "quarantine": 4,
    }
    assert_rows_equal(
        read_silver_order_lines(lake),
        [(1, 2, 3, 1), (5, 5, None, None), (2**63 - 1, -1, 2**31 - 1, 0)],
    )
    assert_rows_equal(
        read_quarantine(lake).select("record_number", "reason", "bad_column"),
        [
            (4, "too_few_cells", None),
            (5, "too_many_cells", None),
            (6, "bad_number", "product_id"),
            (7, "bad_number", "add_to_cart_order"),
        ],
    )
