"""Tables updated incrementally, one batch or bronze run at a time, instead of by a full refresh.

Each table records its applied inputs in the same commit as the data. Loads are therefore idempotent,
and retrying after an interruption resumes from the first unapplied input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.functions.status import DEFAULT_THRESHOLDS, RestockThresholds
from stocktide.operators.joins import join_dimension, deduplicate_by_key
from stocktide.plans.gold import aggregate_product_sales, with_status
from stocktide.plans.silver import get_latest_record_per_key, parse_typed_records
from stocktide.quality.bronze_audit import check_headers, list_run_ids
from stocktide.sources.keyed_table import KeyedTable
from stocktide.sources.lake import Lake, overwrite_partitions, read_table
from stocktide.sources.schemas import ORDER_PRODUCTS, PRODUCTS, LakeTable
from stocktide.sources.scratch import materialize, observe_metrics, scratch_scope


def split_into_monthly_batches(
    order_lines: DataFrame, checkouts: DataFrame
) -> dict[str, DataFrame]:
    """Split historical order lines into monthly batches, oldest first, to backfill ``ProductTotals``.

    A line belongs to the month, YYYY-MM, in which its order's first checkout message arrived. Lines
    without one go in a final 'undated' batch. Each batch reads only its own partition.
    """
    month = F.expr(
        "coalesce(left(CAST(CAST(received_at AS DATE) AS STRING), 7), 'undated') AS delivery"
    )
    joined_df = join_dimension(
        order_lines,
        deduplicate_by_key(checkouts, "order_id", "received_at"),
        "order_id",
        "left",
    )
    batched_df, observation = observe_metrics(
        joined_df.select(*order_lines.columns, month), months=F.collect_set("delivery")
    )
    batched_df = materialize(batched_df, "deliveries", partition_by="delivery")
    return {
        batch_id: batched_df.filter(F.col("delivery") == batch_id).drop("delivery")
        for batch_id in sorted(observation.get["months"])
    }


class ProductTotals:
    """Units, reorders and status per product, updated incrementally from batches of order lines."""

    def __init__(self, lake: Lake, thresholds: RestockThresholds = DEFAULT_THRESHOLDS):
        self.thresholds = thresholds
        self.table = KeyedTable(
            lake.gold / "product_totals",
            "product_id bigint, total_units_sold bigint, total_times_reordered bigint, "
            "inventory_status string, last_delivery string, status_since string",
            key=["product_id"],
        )

    def merge(self, batch_id: str, order_lines: DataFrame) -> bool:
        """Merge a batch, reading only its lines and the stored totals. Return False if it was already applied."""
        if self.table.has_applied(batch_id):
            return False
        batch_totals = aggregate_product_sales(
            order_lines.filter("product_id IS NOT NULL")
        ).alias("added")
        totals = batch_totals.join(
            self.table.read().alias("stored"), "product_id", "left"
        ).selectExpr(
            "product_id",
            "added.total_units_sold + coalesce(stored.total_units_sold, 0) AS total_units_sold",
            "coalesce(added.total_times_reordered, 0) + coalesce(stored.total_times_reordered, 0)"
            " AS total_times_reordered",
            "stored.inventory_status AS stored_status",
            "stored.status_since",
        )
        status_unchanged = F.expr("inventory_status = stored_status")
        changes = with_status(totals, self.thresholds).withColumns(
            {
                "last_delivery": F.lit(batch_id),
                "status_since": F.when(
                    status_unchanged, F.col("status_since")
                ).otherwise(batch_id),
            }
        )
        return self.table.upsert(batch_id, changes)


class IncrementalTable(ABC):
    """Base class for tables that apply a source table's bronze runs in run id order."""

    source: LakeTable
    table: KeyedTable

    def pending(self, run_ids: Iterable[str]) -> list[str]:
        """Return the unapplied ``run_ids`` in order. Raise if one would overwrite a newer run's values."""
        applied_runs = self.table.history.labels()
        pending_runs = sorted(set(run_ids) - set(applied_runs))
        if pending_runs and applied_runs and pending_runs[0] < applied_runs[-1]:
            raise ValueError(
                f"run {pending_runs[0]} is older than run {applied_runs[-1]}, which is applied already"
            )
        return pending_runs

    def catch_up(self, records: DataFrame) -> list[str]:
        """Apply all pending runs in ``records`` and return their ids.

        The runs are parsed in a single pass, then merged and committed one at a time.
        """
        records = records.filter(F.col("folder") == self.source.name)
        pending_runs = self.pending(list_run_ids(records))
        if not pending_runs:
            return []
        with scratch_scope():
            valid_df = self._usable_records(
                records.filter(F.col("run_id").isin(pending_runs))
            )
            for run_id in pending_runs:
                incoming_df = get_latest_record_per_key(
                    valid_df.filter(F.col("run") == f"run_{run_id}"), self.source
                )
                self.table.upsert(run_id, self._changes(run_id, incoming_df))
        return pending_runs

    @abstractmethod
    def _usable_records(self, records: DataFrame) -> DataFrame:
        """Return the typed records to apply, materialized and partitioned by ``run``."""

    @abstractmethod
    def _changes(self, run_id: str, incoming_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a run. ``incoming_df`` holds that run's records, one per key."""


class KeyedOrderLines(IncrementalTable):
    """Silver order lines keyed by order and product, so repeated extractions create no duplicates.

    Files with an unexpected header and records with a null key are quarantined in side tables partitioned by run.
    """

    source = ORDER_PRODUCTS
    _SIDE_TABLES = {
        "skipped_files": "run_id string, file_number bigint, verdict string, data_records bigint",
        "skipped_records": "run_id string, file_number bigint, record_number bigint, record_text string, reason string",
    }

    def __init__(self, lake: Lake):
        self._location = lake.silver / "keyed_order_products"
        self.table = KeyedTable(
            self._location / "lines",
            "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, "
            "first_run_id string, changed_run_id string",
            key=ORDER_PRODUCTS.key,
        )

    def skipped_files(self) -> DataFrame:
        return self._side_table("skipped_files")

    def skipped_records(self) -> DataFrame:
        return self._side_table("skipped_records")

    def _usable_records(self, records: DataFrame) -> DataFrame:
        self._set_aside(
            check_headers(records).filter("verdict NOT IN ('ok', 'case_differs')"),
            "skipped_files",
        )
        reason_sql = """CASE WHEN verdict IS NOT NULL THEN 'unexpected_header'
                         WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key' END"""
        validated_df = (
            join_dimension(
                parse_typed_records(records, self.source),
                self.skipped_files(),
                ["run_id", "file_number"],
                "left",
            )
            .withColumn("reason", F.expr(reason_sql))
            .withColumn("record_text", F.expr("nvl2(reason, record_text, NULL)"))
            .select(
                "file_number",
                "record_number",
                "record_text",
                "reason",
                *self.source.columns,
                "run_id",
            )
        )
        validated_df = materialize(
            _with_run_partition(validated_df), "judged-lines", partition_by="run"
        )
        self._set_aside(validated_df.filter("reason IS NOT NULL"), "skipped_records")
        return validated_df.filter("reason IS NULL")

    def _changes(self, run_id: str, incoming_df: DataFrame) -> DataFrame:
        is_new_or_changed = F.isnull("stored.first_run_id") | ~_values_match(
            ["add_to_cart_order", "reordered"]
        )
        return (
            incoming_df.alias("incoming")
            .join(self.table.read().alias("stored"), self.table.key, "left")
            .filter(is_new_or_changed)
            .select(
                *self.table.key,
                "incoming.add_to_cart_order",
                "incoming.reordered",
                F.coalesce("stored.first_run_id", F.lit(run_id)).alias("first_run_id"),
                F.lit(run_id).alias("changed_run_id"),
            )
        )

    def _set_aside(self, df: DataFrame, table_name: str) -> None:
        """Write ``df`` to a side table, overwriting only its runs' partitions so retries are idempotent."""
        df = _with_run_partition(
            df.to(StructType.fromDDL(self._SIDE_TABLES[table_name]))
        )
        overwrite_partitions(df, self._location / table_name, "run")

    def _side_table(self, table_name: str) -> DataFrame:
        return read_table(
            self._location / table_name,
            StructType.fromDDL(self._SIDE_TABLES[table_name]),
        )


class ProductHistory(IncrementalTable):
    """SCD Type 2 history of each product's name, aisle and department, with validity ranges given by run ids."""

    source = PRODUCTS
    _VALUES = ("product_name", "aisle_id", "department_id")

    def __init__(self, lake: Lake):
        self.table = KeyedTable(
            lake.silver / "product_history",
            "product_id bigint, valid_from_run string, valid_to_run string, is_current boolean, "
            "product_name string, aisle_id bigint, department_id bigint",
            key=["product_id", "valid_from_run"],
        )

    def _usable_records(self, records: DataFrame) -> DataFrame:
        columns = ["file_number", "record_number", *self.source.columns, "run_id"]
        products = parse_typed_records(records, self.source).select(*columns)
        return materialize(
            _with_run_partition(products), "products", partition_by="run"
        )

    def _changes(self, run_id: str, incoming_df: DataFrame) -> DataFrame:
        """Treat the run as a full snapshot: close the versions of changed or deleted products and open new versions."""
        incoming_df = incoming_df.withColumn("valid_from_run", F.lit(run_id)).alias(
            "incoming"
        )
        current_df = self.table.read().filter("is_current").alias("stored")
        has_changed = (
            F.isnull("stored.valid_from_run")
            | F.isnull("incoming.valid_from_run")
            | ~_values_match(self._VALUES)
        )

        def build_version(alias: str, valid_to_run: str | None) -> Column:
            return F.struct(
                f"{alias}.valid_from_run",
                F.lit(valid_to_run).cast("string").alias("valid_to_run"),
                F.lit(valid_to_run is None).alias("is_current"),
                *(f"{alias}.{column}" for column in self._VALUES),
            )

        return (
            incoming_df.join(current_df, "product_id", "full")
            .filter(has_changed)
            .select(
                "product_id",
                F.inline(
                    F.array(
                        build_version("stored", run_id), build_version("incoming", None)
                    )
                ),
            )
            .filter("valid_from_run IS NOT NULL")
        )


def _with_run_partition(df: DataFrame) -> DataFrame:
    """Add the ``run`` partition column. The prefix stops an id being inferred as a number or, if empty, as null."""
    return df.withColumn("run", F.concat(F.lit("run_"), "run_id"))


def _values_match(columns: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(f"incoming.{column} <=> stored.{column}" for column in columns)
    )
