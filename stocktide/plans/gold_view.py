"""The gold model as a persistent view over silver: it stores no data and reflects each silver load immediately.

A view must be defined in SQL to outlive its session or refresh its file listing on every read. The logic of
``gold.build_reorder_status`` is therefore duplicated here, and a test checks that the two stay in sync.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from stocktide.functions.columns import quote_identifier
from stocktide.functions.status import (
    CRITICAL,
    DEFAULT_THRESHOLDS,
    NORMAL,
    SUFFICIENT,
    RestockThresholds,
)
from stocktide.plans.gold import GOLD_MODEL, build_commented_view_ddl
from stocktide.sources.lake import Lake
from stocktide.sources.schemas import LAKE_TABLES

_DEFINITION_FILE = f"_{GOLD_MODEL}.json"


def define_gold_view(
    lake: Lake, thresholds: RestockThresholds = DEFAULT_THRESHOLDS
) -> None:
    """Save the view's thresholds in the lake for later sessions to use."""
    (lake.gold / _DEFINITION_FILE).write_text(json.dumps(asdict(thresholds)))


def open_gold(lake: Lake) -> DataFrame:
    """Create the temporary view ``gold_reorder_status`` over the lake's silver tables and return its current rows."""
    lake.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {build_commented_view_ddl(GOLD_MODEL, _build_gold_model_sql(lake))}"
    )
    return lake.spark.table(GOLD_MODEL)


def register_views(lake: Lake, schema: str) -> None:
    """Register the silver and gold views in a catalog ``schema`` so other sessions and dashboards can query them."""
    spark = lake.spark
    schema = quote_identifier(schema)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, table in LAKE_TABLES.items():
        query = (
            f"SELECT {', '.join(table.columns)} FROM {_silver_table_ref(lake, name)}"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.stg_{name} AS {query}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {build_commented_view_ddl(f'{schema}.{GOLD_MODEL}', _build_gold_model_sql(lake))}"
    )


def _build_gold_model_sql(lake: Lake) -> str:
    definition_path = lake.gold / _DEFINITION_FILE
    thresholds = (
        RestockThresholds(**json.loads(definition_path.read_text()))
        if definition_path.exists()
        else DEFAULT_THRESHOLDS
    )
    return f"""(
        SELECT product_id, product_name, department,
               coalesce(units, 0) AS total_units_sold, coalesce(reorders, 0) AS total_times_reordered,
               CASE WHEN coalesce(reorders, 0) > {thresholds.critical:d} THEN '{CRITICAL}'
                    WHEN coalesce(reorders, 0) > {thresholds.normal:d} THEN '{NORMAL}'
                    ELSE '{SUFFICIENT}' END AS inventory_status
        FROM {_silver_table_ref(lake, "products")}
        LEFT JOIN {_silver_table_ref(lake, "departments")} USING (department_id)
        LEFT JOIN (
            SELECT product_id, count(order_id) AS units, sum(reordered) AS reorders
            FROM {_silver_table_ref(lake, "order_products")} GROUP BY product_id
        ) USING (product_id))"""


def _silver_table_ref(lake: Lake, table_name: str) -> str:
    return f"parquet.{quote_identifier((lake.silver / table_name).uri)}"
