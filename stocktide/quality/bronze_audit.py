"""Audits of the bronze area. ``records`` is the ``bronze_records`` table or ``BronzeArea.records()``."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.cells import split_record
from stocktide.operators.joins import clear_output_partitioning, join_dimension
from stocktide.sources.bronze_area import BronzeArea
from stocktide.sources.schemas import LAKE_TABLES, LakeTable
from stocktide.sources.tables import create_small_df, union_by_name

_RUN_KEY = ["folder", "run_id"]
_FILE_KEY = [*_RUN_KEY, "file_number"]


def list_run_ids(records: DataFrame) -> list[str]:
    """Return all run ids in lexicographic order. There is one per extraction, regardless of table size."""
    return sorted(row.run_id for row in records.select("run_id").distinct().collect())


def list_complete_runs(records: DataFrame) -> list[str]:
    """Return the ids of the runs that have a file for each of the four tables, in lexicographic order."""
    folder_counts = (
        records.filter(F.col("folder").isin(*LAKE_TABLES))
        .groupBy("run_id")
        .agg(F.expr("size(collect_set(folder)) AS folders"))
    )
    return list_run_ids(folder_counts.filter(f"folders = {len(LAKE_TABLES)}"))


def build_run_manifest(records: DataFrame) -> DataFrame:
    """Count files and records per folder and run, and report empty, missing or stale files and incomplete runs.

    A missing file is a gap in the file numbers. A file is stale if it landed before the run's first file,
    which happens when a rerun with the same id writes fewer files and overwrites only the lower-numbered ones.
    """
    file_stats = records.groupBy(*_FILE_KEY).agg(
        F.expr("count_if(record_number != 0) AS data_records"),
        F.expr("max(landed_at) AS landed_at"),
    )
    start_times = file_stats.groupBy(*_RUN_KEY).agg(
        F.expr("min_by(landed_at, file_number) AS started_at")
    )
    run_stats = (
        clear_output_partitioning(join_dimension(file_stats, start_times, _RUN_KEY))
        .groupBy(*_RUN_KEY)
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(data_records) AS data_records"),
            F.expr("count_if(data_records = 0) AS empty_files"),
            F.expr(
                "greatest(max(file_number), 0) - count_if(file_number >= 1) AS missing_files"
            ),
            F.expr("count_if(landed_at < started_at) AS stale_files"),
            F.expr("max(landed_at) AS last_landed_at"),
        )
    )
    tables_in_run = F.count_if(F.col("folder").isin(*LAKE_TABLES)).over(
        Window.partitionBy("run_id")
    )
    return run_stats.withColumn("run_complete", tables_in_run == len(LAKE_TABLES))


def audit_runs(bronze: BronzeArea) -> DataFrame:
    """Audit the files in a bronze area using ``build_run_manifest``.

    File numbers and timestamps are unreliable for runs written by parallel tasks. Those runs are reconciled
    against the row counts recorded at extraction instead, and the difference is reported as ``missing_records``.
    """
    recorded_counts = create_small_df(
        bronze.spark,
        [
            (table, run_id, landing.attempt, landing.rows)
            for run_id in bronze.recorded_runs()
            for table, landing in bronze.landings(run_id).items()
        ],
        "folder string, run_id string, attempt int, recorded_rows bigint",
    )
    audit_columns = {
        "missing_files": F.expr("IF(attempt IS NULL, missing_files, NULL)"),
        "stale_files": F.expr("IF(attempt IS NULL, stale_files, NULL)"),
        "run_complete": F.expr("run_complete IS TRUE")
        & ~F.col("run_id").isin(bronze.unfinished_runs()),
        "missing_records": F.expr("recorded_rows - data_records"),
    }
    return (
        build_run_manifest(bronze.records())
        .join(recorded_counts, _RUN_KEY, "full")
        .fillna(0, ["file_count", "data_records", "empty_files"])
        .withColumns(audit_columns)
        .drop("attempt", "recorded_rows")
    )


def check_headers(records: DataFrame) -> DataFrame:
    """Compare each file's header with its table's columns.

    Silver maps cells to columns by position, so a file is ``safe_by_position`` only if its header starts with
    the expected names in order; extra trailing columns are allowed.
    """
    table_records = records.filter(F.col("folder").isin(*LAKE_TABLES))
    file_stats = table_records.groupBy(*_FILE_KEY).agg(
        F.expr("count_if(record_number != 0) AS data_records")
    )
    headers = table_records.filter("record_number = 0").select(
        *_FILE_KEY, split_record("record_text").alias("names")
    )
    expected_headers = F.create_map(
        *chain.from_iterable(
            (F.lit(name), F.lit(",".join(table.columns)))
            for name, table in LAKE_TABLES.items()
        )
    )
    comparison = file_stats.join(headers, _FILE_KEY, "left").select(
        *_FILE_KEY,
        "data_records",
        "names",
        F.expr("transform(coalesce(names, array()), name -> lower(name)) AS lowered"),
        F.split(F.element_at(expected_headers, F.col("folder")), ",").alias("expected"),
    )
    return comparison.selectExpr(
        *_FILE_KEY,
        """CASE WHEN names = expected THEN 'ok'
                WHEN lowered = expected THEN 'case_differs'
                WHEN sort_array(lowered) = sort_array(expected) THEN 'order_differs'
                ELSE 'columns_differ' END AS verdict""",
        "concat_ws(',', array_except(expected, lowered)) AS missing_columns",
        "concat_ws(',', filter(lowered, name -> NOT array_contains(expected, name))) AS extra_columns",
        "slice(lowered, 1, size(expected)) = expected AS safe_by_position",
        "data_records",
    )


def require_safe_headers(records: DataFrame) -> None:
    """Raise ``ValueError`` if any file's cells would be mapped to the wrong columns."""
    unsafe_file = check_headers(records).filter("NOT safe_by_position").first()
    if unsafe_file:
        file_label = f"file {unsafe_file.file_number} of {unsafe_file.folder} in run {unsafe_file.run_id}"
        raise ValueError(
            f"the header of {file_label} doesn't fit the table: {unsafe_file.verdict}"
        )


def summarize_file_sizes(bronze: BronzeArea, table: LakeTable) -> DataFrame:
    """Return one row with the table's ``folder``, ``file_count`` and ``largest_file_rows``."""
    file_count = sum(
        len(bronze.files(table.name, run_id)) for run_id in bronze.runs(table.name)
    )
    file_stats = bronze.read(table).groupBy("file_path").agg(F.expr("count(*) AS rows"))
    return file_stats.selectExpr(
        f"'{table.name}' AS folder",
        f"{file_count}L AS file_count",
        "coalesce(max(rows), 0) AS largest_file_rows",
    )


def profile_run(bronze: BronzeArea, run_id: str) -> DataFrame:
    """Profile one run per table and column: row counts, empty cells, character counts and file sizes."""
    return union_by_name(
        _profile_table(bronze, table, run_id) for table in LAKE_TABLES.values()
    )


def _profile_table(bronze: BronzeArea, table: LakeTable, run_id: str) -> DataFrame:
    agg_exprs = {
        **{f"filled_{column}": f"count({column})" for column in table.columns},
        **{f"chars_{column}": f"sum(length({column}))" for column in table.columns},
        "rows_landed": "count(*)",
    }
    file_stats = (
        bronze.read(table, [run_id])
        .groupBy("file_path")
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()))
    )
    totals = file_stats.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in agg_exprs),
        "coalesce(max(rows_landed), 0) AS largest_file_rows",
    )
    stack_args = ", ".join(
        f"'{column}', rows_landed - filled_{column}, chars_{column}"
        for column in table.columns
    )
    return totals.selectExpr(
        "*",
        f"stack({len(table.columns)}, {stack_args}) AS (column_name, empty_cells, total_chars)",
    ).selectExpr(
        f"'{table.name}' AS folder",
        "column_name",
        "rows_landed",
        "empty_cells",
        "total_chars",
        f"{len(bronze.files(table.name, run_id))}L AS file_count",
        "largest_file_rows",
    )
