"""Load CSV exports into staging tables with string columns. Type casting is deferred to silver."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stocktide.functions.cells import NULL_MARKERS
from stocktide.functions.columns import named
from stocktide.sources.csv_files import READ_OPTIONS, read_records, with_cells
from stocktide.sources.database import Database
from stocktide.sources.location import Location, as_file_name
from stocktide.sources.schemas import LAKE_TABLES
from stocktide.sources.scratch import observe_metrics
from stocktide.sources.versions import VersionedFolder
from stocktide.tasks import run_concurrently

log = logging.getLogger(__name__)

MAX_CELL_LENGTH = 500

_MANIFEST = "_tables.json"
_METADATA_SCHEMA = (
    "_record_number bigint, _record_text string, _reject_reason string, _outcome string"
)


@dataclass(frozen=True)
class Export:
    """A CSV export: its header names and a DataFrame of ``record_number`` and ``record_text``."""

    header: list[str]
    records: DataFrame

    @classmethod
    def from_files(cls, location: Location) -> Export:
        """Read a single CSV file of any size, or a folder of part files that all start with the same header."""
        # Read the header as a data row, because Spark would rename empty and duplicate column names.
        header = (
            location.spark.read.options(**READ_OPTIONS)
            .csv(location.uri, header=False)
            .first()
        )
        return cls(
            [name or "" for name in header or ()],
            read_records(location.spark, [location.uri]),
        )


@dataclass(frozen=True)
class StagedTable:
    columns: list[str]
    rows_loaded: int
    rows_rejected: int


def find_exports(
    folder: Location, file_names: Mapping[str, str] | None = None
) -> dict[str, Export]:
    """Return the lake table exports present in ``folder``. ``file_names`` overrides the default ``TABLE.csv``."""
    files = {
        table: folder / (file_names or {}).get(table, f"{table}.csv")
        for table in LAKE_TABLES
    }
    available_tables = [table for table, file in files.items() if file.exists()]
    return run_concurrently(
        folder.spark, lambda table: Export.from_files(files[table]), available_tables
    )


def validate_export_records(export: Export) -> DataFrame:
    """Validate each data record, returning its cells under upper-case names, or its raw text and reject reason.

    Values are never truncated or shifted: a record with extra or overlong cells is rejected entirely.
    """
    columns = [name.upper() for name in export.header]
    if not columns or not all(columns) or len(set(columns)) < len(columns):
        raise ValueError(
            f"an export needs a header of distinct names, got {export.header}"
        )
    cells = [f"_cell_{position}" for position in range(len(columns))]
    too_long = " OR ".join(f"length({cell}) > {MAX_CELL_LENGTH}" for cell in cells)
    reason = F.expr(
        f"CASE WHEN cell_count > {len(cells)} THEN 'surplus_cells' WHEN {too_long} THEN 'too_long' END"
    )
    validated = with_cells(
        export.records.filter("record_number != 0"), cells
    ).withColumn("_reject_reason", reason)

    is_valid = F.isnull("_reject_reason")
    return validated.replace(list(NULL_MARKERS), None, subset=cells).select(
        *(
            F.when(is_valid, F.col(cell)).alias(column)
            for cell, column in zip(cells, columns, strict=True)
        ),
        F.expr("record_number AS _record_number"),
        F.expr("IF(_reject_reason IS NULL, NULL, record_text) AS _record_text"),
        "_reject_reason",
        F.expr("IF(_reject_reason IS NULL, 'loaded', 'rejected') AS _outcome"),
    )


class StagingArea:
    """Storage for the staging tables and their rejected records. Each load replaces all of them atomically."""

    def __init__(self, location: Location):
        self._spark = location.spark
        self._loads = VersionedFolder(location)

    def load(self, exports: Mapping[str, Export]) -> dict[str, StagedTable]:
        with self._loads.commit() as version:
            staged_tables = run_concurrently(
                self._spark,
                lambda name: _write(exports[name], _table_folder(version.folder, name)),
                exports,
            )
            manifest = {name: asdict(table) for name, table in staged_tables.items()}
            (version.folder / _MANIFEST).write_text(json.dumps(manifest))
        for name, table in staged_tables.items():
            log.info(
                "staged %s: %d rows loaded, %d rejected",
                name.upper(),
                table.rows_loaded,
                table.rows_rejected,
            )
        return staged_tables

    def contents(self) -> dict[str, StagedTable]:
        manifest = json.loads((self._loads.latest().folder / _MANIFEST).read_text())
        return {name: StagedTable(**table) for name, table in manifest.items()}

    def table(self, name: str) -> DataFrame:
        """Read a staging table, with one string column per export header field, named in upper case."""
        df, columns = self._stored(name)
        return df.filter("_outcome = 'loaded'").select(*map(named, columns))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.contents()}

    def rejects(self, name: str) -> DataFrame:
        """Return the rejected records with their raw text and reject reason."""
        df, _ = self._stored(name)
        return df.filter("_outcome = 'rejected'").selectExpr(
            "_record_number AS record_number",
            "_record_text AS record_text",
            "_reject_reason AS reject_reason",
        )

    def outcomes(self, name: str) -> DataFrame:
        """Return every data record of an export with its record number, staged values and reject reason, if any."""
        df, columns = self._stored(name)
        return df.select(
            F.expr("_record_number AS record_number"),
            *map(named, columns),
            F.expr("_reject_reason AS reject_reason"),
        )

    def copy_to(self, database: Database, table_prefix: str = "") -> None:
        """Seed a database with the staging tables, replacing the existing tables in one commit."""
        tables = {
            f"{table_prefix}{name.upper()}": df for name, df in self.tables().items()
        }
        database.replace_text_tables(self._spark, tables, MAX_CELL_LENGTH)

    def _stored(self, name: str) -> tuple[DataFrame, list[str]]:
        folder = self._loads.latest().folder
        columns = json.loads((folder / _MANIFEST).read_text())[name]["columns"]
        fields = [
            StructField(column, StringType()) for column in columns
        ] + StructType.fromDDL(_METADATA_SCHEMA).fields
        return (
            self._spark.read.schema(StructType(fields)).parquet(
                _table_folder(folder, name).uri
            ),
            columns,
        )


def _table_folder(version_folder: Location, name: str) -> Location:
    return version_folder / as_file_name(name.upper())


def _write(export: Export, folder: Location) -> StagedTable:
    """Write the export partitioned by outcome, counting loaded and rejected records in the same pass."""
    validated, metrics = observe_metrics(
        validate_export_records(export),
        records=F.count(F.lit(1)),
        rejected=F.count("_reject_reason"),
    )
    validated.write.partitionBy("_outcome").parquet(folder.uri)
    record_count = metrics.get["records"]
    rejected_count = metrics.get["rejected"]
    return StagedTable(
        validated.columns[: len(export.header)],
        record_count - rejected_count,
        rejected_count,
    )
