"""Change data capture (CDC) for a source with no change feed, by diffing consecutive full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.plans.silver import get_latest_record_per_key, parse_typed_records
from stocktide.quality.bronze_audit import list_complete_runs
from stocktide.sources.schemas import LakeTable


def diff_consecutive_runs(records: DataFrame, table: LakeTable) -> DataFrame:
    """Return the keys of ``table`` that were inserted, updated or deleted between consecutive complete runs.

    Incomplete runs are skipped because their missing rows would appear as deletes. All runs are compared in
    one pass: a key has at most one row per run, so ``lag`` and ``lead`` give its adjacent versions.
    """
    run_ids = list_complete_runs(records)
    run_id_array = F.array(*map(F.lit, run_ids)).cast("array<string>")
    indexed_df = records.filter(F.col("run_id").isin(run_ids)).withColumn(
        "run", F.array_position(run_id_array, F.col("run_id")).cast("int")
    )
    snapshots = get_latest_record_per_key(
        parse_typed_records(indexed_df, table), table, within=["run"]
    )

    key_window = Window.partitionBy(*table.key).orderBy("run")
    changed_columns = (
        F.when(~F.equal_null(column, F.lag(column).over(key_window)), column)
        for column in table.columns
        if column not in table.key
    )
    diff_df = snapshots.select(
        *table.key,
        "run",
        F.lag("run").over(key_window).alias("seen_before"),
        F.lead("run").over(key_window).alias("seen_next"),
        F.concat_ws(",", *changed_columns).alias("differences"),
    )
    upsert_event_sql = """run,
        CASE WHEN seen_before = run - 1 THEN IF(differences = '', NULL, 'updated') WHEN run > 1 THEN 'inserted' END"""
    delete_event_sql = f"run + 1, IF(run < {len(run_ids)} AND NOT seen_next <=> run + 1, 'deleted', NULL)"
    changes = diff_df.selectExpr(
        *table.key,
        "differences",
        f"stack(2, {upsert_event_sql}, {delete_event_sql}) AS (later_run, change_type)",
    )
    return changes.filter("change_type IS NOT NULL").select(
        F.element_at(run_id_array, F.col("later_run")).alias("run_id"),
        *table.key,
        F.element_at(run_id_array, F.col("later_run") - 1).alias("previous_run_id"),
        "change_type",
        F.expr("IF(change_type = 'updated', differences, NULL) AS changed_columns"),
    )
