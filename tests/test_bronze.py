"""Tests for restoring archived records to standard CSV part files in the bronze layer."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path

import pytest

from stocktide.plans import sql
from stocktide.sources.archive import restore_bronze
from stocktide.sources.bronze_area import BronzeArea
from stocktide.sources.schemas import DEPARTMENTS
from stocktide.sources.tables import load_table
from tests.support import (
    assert_rows_equal,
    table,
)

RUN = "20250101_080000"
LATER_RUN = "20250102_080000"


def list_run_files(area: BronzeArea, table_name: str, run_id: str = RUN) -> list[Path]:
    return [
        Path(area.run_folder(table_name, run_id).uri) / file_name
        for file_name in area.files(table_name, run_id)
    ]


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file, strict=True))


def test_restored_files_match_archived_records(spark, area, data):
    archived_df = load_table(spark, data.awkward, "bronze_records")
    restore_bronze(archived_df, area, rows_per_file=None)
    assert_rows_equal(
        area.records().drop("landed_at"),
        archived_df.filter("folder != '../notes'").drop("landed_at"),
    )
    assert area.location.names() == [
        "%2E.%2Fnotes",
        "departments",
        "order_products",
        "orders",
        "products",
    ]


def test_restore_splits_large_file_into_parts_with_headers(spark, area):
    records_df = spark.range(11).selectExpr(
        "'departments' AS folder",
        f"'{RUN}' AS run_id",
        "1L AS file_number",
        "id AS record_number",
        "IF(id = 0, 'department_id,department', concat(id, ',any')) AS record_text",
    )
    restore_bronze(records_df, area, rows_per_file=4)
    parts = [read_csv_rows(path) for path in list_run_files(area, "departments")]
    assert [part[0] for part in parts] == [DEPARTMENTS.columns] * 3
    assert [int(row[0]) for part in parts for row in part[1:]] == list(range(1, 11))


@pytest.mark.parametrize(("rows_per_file", "parts"), [(1000, 1), (100, 3)])
def test_restore_splits_by_row_count_with_sparse_record_numbers(
    spark, area, rows_per_file, parts
):
    records = [
        ("departments", "20250101", 1, number * 10**6, None, f"{number},name")
        for number in range(301)
    ]
    restore_bronze(table(spark, "bronze_records", records), area, rows_per_file)
    assert len(area.files("departments", "20250101")) == parts
    assert_rows_equal(
        area.read(DEPARTMENTS).select("department_id"),
        [(str(n),) for n in range(1, 301)],
    )
