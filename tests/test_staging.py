"""Tests that staging loads preserve raw text, reject invalid records, and replace all tables atomically."""

from __future__ import annotations

import pytest

from stocktide.functions.cells import NULL_MARKERS
from stocktide.plans.staging import Export, StagedTable, StagingArea, find_exports
from stocktide.sources.tables import create_small_df
from tests.support import (
    SHOP_ROW_COUNTS,
    assert_rows_equal,
    inject_write_failure,
    expect_injected_failure,
    write_csv,
)


@pytest.fixture
def staging(lake) -> StagingArea:
    return StagingArea(lake.staging)


def create_csv_export(folder, records) -> Export:
    write_csv((folder / "export.csv").uri, records)
    return Export.from_files(folder / "export.csv")


def test_column_names_come_from_header(staging, folder):
    staging.load(
        {"notes": create_csv_export(folder, ['id,"Unit.Price, net",`odd`', "005,5.0"])}
    )
    assert staging.table("notes").dtypes == [
        ("ID", "string"),
        ("UNIT.PRICE, NET", "string"),
        ("`ODD`", "string"),
    ]
    assert_rows_equal(staging.table("notes"), [("005", "5.0", None)])


def test_only_exact_null_markers_become_null(staging, folder):
    near_matches = ["none", " NA", "NA,N/A", "Null"]
    records = [
        ["value"],
        *([text] for text in (*NULL_MARKERS, *near_matches)),
        '"NA"',
        '""',
    ]
    staging.load({"marks": create_csv_export(folder, records)})
    assert_rows_equal(
        staging.table("marks"),
        [(None,)] * (len(NULL_MARKERS) + 2) + [(text,) for text in near_matches],
    )


def test_rejected_records_retain_raw_text_and_reason(staging, folder):
    # The oversized value and the extra field are synthetic test data.
    max_length_name = "\U0001f375" * 500
    oversized_name = "x" * 501
    staged = staging.load(
        {
            "names": create_csv_export(
                folder,
                ["id,name", f"1,{max_length_name}", f"2,{oversized_name}", "3,a,"],
            )
        }
    )
    assert staged == {
        "names": StagedTable(["ID", "NAME"], rows_loaded=1, rows_rejected=2)
    }
    assert_rows_equal(staging.table("names"), [("1", max_length_name)])
    assert_rows_equal(
        staging.rejects("names"),
        [(2, f"2,{oversized_name}", "too_long"), (3, "3,a,", "surplus_cells")],
    )


def test_load_is_idempotent(staging, exports):
    first, second = (staging.load(find_exports(exports)) for _ in range(2))
    assert first == second == staging.contents()
    assert {
        name: df.count() for name, df in staging.tables().items()
    } == SHOP_ROW_COUNTS


def test_failed_load_preserves_existing_tables(spark, staging):
    def create_export(text: str) -> Export:
        return Export(
            ["id"],
            create_small_df(
                spark, [(1, text)], "record_number bigint, record_text string"
            ),
        )

    staging.load({"one": create_export("old"), "other": create_export("old")})
    with expect_injected_failure():
        staging.load(
            {
                "one": create_export("new"),
                "other": Export(
                    ["id"], inject_write_failure(create_export("new").records)
                ),
            }
        )
    for df in staging.tables().values():
        assert_rows_equal(df, [("old",)])


def test_rejects_header_with_duplicate_column_names(staging, folder):
    with pytest.raises(ValueError, match="distinct names"):
        staging.load({"twice": create_csv_export(folder, ["id,ID", "1,2"])})


def test_export_file_name_can_be_overridden(exports):
    (exports / "order_products.csv").move_to(exports / "lines_2025.csv")
    assert "order_products" not in find_exports(exports)
    assert (
        find_exports(exports, {"order_products": "lines_2025.csv"})[
            "order_products"
        ].records.count()
        == 4
    )
