"""Convert bronze CSV to silver Parquet with fixed schemas. Neither the lenient nor the strict load shuffles."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stocktide.functions.cells import cast_cell
from stocktide.functions.gaps import parse_gap_number, classify_gap
from stocktide.quality.bronze_audit import require_safe_headers
from stocktide.sources.bronze_area import BronzeArea
from stocktide.sources.csv_files import with_cells, with_types
from stocktide.sources.lake import Lake, read_table, replacing
from stocktide.sources.schemas import LAKE_TABLES, LakeTable, resolve_lake_tables
from stocktide.sources.tables import union_by_name
from stocktide.tasks import run_concurrently

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
_QUARANTINE_SCHEMA = (
    "folder string, run_id string, file_number bigint, record_number bigint, record_text string, "
    "reason string, bad_column string"
)
_SIMPLE_CELL_PATTERNS = {
    "int": "[0-9]{0,9}",
    "bigint": "[0-9]{0,18}",
    "string": '[^,"]*+',
}


def load_silver(
    lake: Lake,
    tables: Iterable[str | LakeTable] = LAKE_TABLES,
    runs: Sequence[str] | None = None,
    partition_by: Mapping[str, str] | None = None,
    check_headers: bool = False,
) -> dict[str, int]:
    """Overwrite silver tables with typed bronze records and return the row count per table.

    The load is lenient: values that fail to cast become null, and nothing is trimmed, filtered or
    deduplicated. Every run is a full snapshot, so without ``runs`` a row appears once per run that contains it.
    ``partition_by`` optionally maps table names to partition columns. With ``check_headers``, the load fails
    if a file's header shows misaligned columns. No table is replaced until all have been written.
    """
    bronze = BronzeArea(lake.bronze)
    table_defs = resolve_lake_tables(tables)
    if check_headers:
        require_safe_headers(
            bronze.records({name: bronze.runs(name, among=runs) for name in table_defs})
        )

    def load_table(name: str) -> int:
        table = table_defs[name]
        typed_df = with_types(bronze.read(table, runs), table.schema).select(
            *table.columns
        )
        row_count = replacement.write(
            typed_df, lake.silver / name, (partition_by or {}).get(name)
        )
        log.info("wrote %d rows to silver %s", row_count, name)
        return row_count

    with replacing() as replacement:
        return run_concurrently(lake.spark, load_table, table_defs)


def replace_silver(lake: Lake, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Overwrite silver tables with already typed DataFrames. Empty strings become null, as in a load from bronze."""
    with replacing() as replacement:
        return run_concurrently(
            lake.spark,
            lambda name: replacement.write(
                tables[name].replace("", None), lake.silver / name
            ),
            tables,
        )


def read_silver(
    lake: Lake, tables: Iterable[str | LakeTable] = LAKE_TABLES
) -> dict[str, DataFrame]:
    return {
        name: read_table(lake.silver / name, table.schema)
        for name, table in resolve_lake_tables(tables).items()
    }


def with_gap_days(orders: DataFrame) -> DataFrame:
    """Add ``gap_days``, the number in ``days_since_prior_order``, and ``gap_state``, why there is none."""
    raw_gap = F.col("days_since_prior_order")
    return orders.withColumns(
        {"gap_days": parse_gap_number(raw_gap), "gap_state": classify_gap(raw_gap)}
    )


def data_records(records: DataFrame, table: LakeTable) -> DataFrame:
    """Parse one table's bronze records into string columns, skipping header rows."""
    return with_cells(
        records.filter(f"folder = '{table.name}' AND record_number != 0"), table.columns
    )


def parse_typed_records(records: DataFrame, table: LakeTable) -> DataFrame:
    """Cast the output of ``data_records`` to the table schema, using the lenient load's rules."""
    return with_types(data_records(records, table), table.schema)


def get_latest_record_per_key(
    records: DataFrame, table: LakeTable, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest typed record per key, by file then record number. Drop records with a null in any key column."""
    value_columns = [column for column in table.columns if column not in table.key]
    latest_record = F.max(
        F.struct("file_number", "record_number", *value_columns)
    ).alias("last")
    return (
        records.dropna(subset=list(table.key))
        .groupBy(*within, *table.key)
        .agg(latest_record)
        .select(*within, *table.key, *(f"last.{column}" for column in value_columns))
    )


def _matches_fast_path(table: LakeTable) -> Column:
    """Match typical records (no quotes, signs or long numbers) with one regex so they can skip per-field validation."""
    pattern = ",".join(
        _SIMPLE_CELL_PATTERNS[field.dataType.simpleString()] for field in table.schema
    )
    return F.col("record_text").rlike(rf"\A{pattern}\z")


def validate_records(records: DataFrame, table: LakeTable) -> DataFrame:
    """Parse and validate records against the schema, adding a failure ``reason`` and the leftmost ``bad_column``."""
    parsed_df = data_records(records, table)
    first_invalid_column = F.coalesce(
        *(
            F.when(
                F.isnotnull(field.name)
                & F.isnull(cast_cell(field.name, field.dataType)),
                field.name,
            )
            for field in table.schema
            if not isinstance(field.dataType, StringType)
        )
    )
    num_columns = len(table.columns)
    reason_sql = f"""CASE WHEN cell_count < {num_columns} THEN 'too_few_cells'
                      WHEN cell_count > {num_columns} THEN 'too_many_cells'
                      WHEN bad_column IS NOT NULL THEN 'bad_number' END"""
    bad_column = F.when(
        (F.col("cell_count") == num_columns) & ~_matches_fast_path(table),
        first_invalid_column,
    )
    return parsed_df.withColumn("bad_column", bad_column).withColumn(
        "reason", F.expr(reason_sql)
    )


def load_silver_strictly(lake: Lake, records: DataFrame) -> dict[str, int]:
    """Overwrite silver with the valid bronze records, and the quarantine table with the invalid ones.

    Return the row count per table. Raise without replacing anything if the total differs from the data records read.
    """
    outputs = {
        name: with_types(
            validate_records(records, table).filter("reason IS NULL"), table.schema
        ).select(*table.columns)
        for name, table in LAKE_TABLES.items()
    }
    quarantine_columns = StructType.fromDDL(_QUARANTINE_SCHEMA).fieldNames()
    outputs[QUARANTINE] = union_by_name(
        validate_records(records.filter(~_matches_fast_path(table)), table).select(
            *quarantine_columns
        )
        for table in LAKE_TABLES.values()
    ).filter("reason IS NOT NULL")
    with replacing() as replacement:
        row_counts = run_concurrently(
            lake.spark,
            lambda name: replacement.write(outputs[name], lake.silver / name),
            outputs,
        )
        expected_count = (
            records.filter(F.col("folder").isin(*LAKE_TABLES))
            .filter("record_number != 0")
            .count()
        )
        if sum(row_counts.values()) != expected_count:
            raise RuntimeError(
                f"read {expected_count} bronze records but wrote {row_counts}"
            )
    log.info("strict silver load wrote %s", row_counts)
    return row_counts


def read_quarantine(lake: Lake) -> DataFrame:
    return read_table(lake.silver / QUARANTINE, StructType.fromDDL(_QUARANTINE_SCHEMA))
