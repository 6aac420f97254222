"""Tests for task ordering, retries and reruns in workflows that span multiple layers."""

from __future__ import annotations
from datetime import date
from stocktide.plans.silver import read_silver
from stocktide.plans.workflows import ingest
from stocktide.tasks import RetryPolicy
from tests.support import (
    SHOP_TABLES,
    assert_rows_equal,
)

RUN_DATE = date(2025, 3, 1)
IMMEDIATE_RETRY = RetryPolicy(times=1, delay_seconds=0)


def test_same_day_rerun_leaves_no_stale_files(spark, lake, area, shop):
    multi_partition_df = spark.range(50, numPartitions=10).selectExpr(
        "id AS department_id", "'old' AS department"
    )
    ingest(lake, {"departments": multi_partition_df}, RUN_DATE, retry=IMMEDIATE_RETRY)
    ingest(
        lake,
        {"departments": shop["departments"].coalesce(1)},
        RUN_DATE,
        retry=IMMEDIATE_RETRY,
    )
    assert len(area.files("departments", "20250301")) == 1
    assert_rows_equal(
        read_silver(lake, ["departments"])["departments"], SHOP_TABLES["departments"]
    )


def test_silver_includes_previous_runs_unless_all_runs_is_false(lake, shop):
    sources = {"departments": shop["departments"]}
    ingest(lake, sources, date(2025, 2, 28), retry=IMMEDIATE_RETRY)
    assert ingest(lake, sources, RUN_DATE, retry=IMMEDIATE_RETRY)["silver"] == {
        "departments": 4
    }
    assert ingest(lake, sources, RUN_DATE, all_runs=False, retry=IMMEDIATE_RETRY)[
        "silver"
    ] == {"departments": 2}
