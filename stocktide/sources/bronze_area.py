"""The bronze layer: full CSV snapshots of the source tables, stored under ``TABLE/run_ID``.

``_runs/ID/TABLE`` records the progress of each extraction. A run is hidden from readers until all
of its registered tables have landed. Runs written by other tools have no state files and are
always visible.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from fnmatch import fnmatch
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.sources.csv_files import READ_OPTIONS, read_records
from stocktide.sources.location import Location, as_file_name
from stocktide.sources.schemas import DEPARTMENTS, LAKE_TABLES, SCHEMAS, LakeTable
from stocktide.sources.tables import create_empty_df

# A run ID is the extraction's start time to the second, or the date for the daily workflow.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
DATE_FORMAT = "%Y%m%d"

# Matches both part_0001.csv and Spark's part-00001-....csv.
DATA_FILE_GLOB = "part*.csv"
# Spark includes the same UUID in the name of every file from a single write.
WRITE_ID_PATTERN = r"part-\d+-([0-9a-f-]{36})[^/]*$"

_RUN_PREFIX = "run_"
_FILE_NUMBER_PATTERN = r"\Apart[-_](-?\d+)"


def run_id_for_time(timestamp: datetime | None = None) -> str:
    return (timestamp or datetime.now(UTC)).strftime(TIMESTAMP_FORMAT)


def run_id_for_day(day: date | None = None) -> str:
    return (day or datetime.now(UTC)).strftime(DATE_FORMAT)


def check_run_id(run_id: str) -> None:
    if not re.fullmatch(r"[0-9]{8}(_[0-9]{6})?", run_id or ""):
        raise ValueError(f"a run id is YYYYMMDD or YYYYMMDD_HHMMSS, got {run_id!r}")


def parse_bronze_path(path_column: str) -> dict[str, Column]:
    """Extract ``folder``, ``run_id`` and ``file_number`` from a column of bronze file URIs.

    Spark numbers files by task and then within each task; task 3, file 2 maps to file number 3000002.
    """

    def get_path_segment(position_from_end: int) -> Column:
        return F.substring_index(
            F.substring_index(path_column, "/", -position_from_end), "/", 1
        )

    def decode_segment(segment: Column) -> Column:
        """URL-decode twice: once for the URI encoding and once for ``as_file_name``."""
        return F.url_decode(F.url_decode(segment))

    part_number = F.regexp_extract(
        get_path_segment(1), _FILE_NUMBER_PATTERN, 1
    ).try_cast("bigint")
    task_file_index = F.substring_index(
        F.substring_index(path_column, "-c", -1), ".", 1
    ).try_cast("bigint")
    spark_file_number = F.when(
        get_path_segment(1).contains("-c"), part_number * 1_000_000 + task_file_index
    )
    return {
        "folder": decode_segment(get_path_segment(3)),
        "run_id": decode_segment(
            F.substr(get_path_segment(2), F.lit(len(_RUN_PREFIX) + 1))
        ),
        "file_number": F.coalesce(spark_file_number, part_number),
    }


@dataclass(frozen=True)
class LandingState:
    """The extraction state of one table in one run.

    Once the table has landed completely, ``rows`` is set and ``write_id`` is the UUID shared by its file names.
    """

    attempt: int
    rows: int | None = None
    write_id: str | None = field(default=None, compare=False)

    @property
    def finished(self) -> bool:
        return self.rows is not None


class BronzeArea:
    def __init__(self, location: Location):
        self.location = location
        self.spark = location.spark
        self._progress = location / "_runs"

    def run_folder(self, table: str, run_id: str) -> Location:
        return (
            self.location / as_file_name(table) / f"{_RUN_PREFIX}{as_file_name(run_id)}"
        )

    def files(self, table: str, run_id: str) -> list[str]:
        return [
            name
            for name in self.run_folder(table, run_id).names()
            if fnmatch(name, DATA_FILE_GLOB)
        ]

    def write_id(self, table: str, run_id: str) -> str | None:
        return next(
            (
                match[1]
                for name in self.files(table, run_id)
                if (match := re.search(WRITE_ID_PATTERN, name))
            ),
            None,
        )

    def record_landing(self, table: str, run_id: str, state: LandingState) -> None:
        (self._progress / run_id / as_file_name(table)).write_text(
            json.dumps(asdict(state))
        )

    def landings(self, run_id: str) -> dict[str, LandingState]:
        """Return the recorded state of each table in a run. A state file left empty by a crash counts as unfinished."""
        folder = self._progress / run_id
        json_by_table = {
            unquote(name): (folder / name).read_text() for name in folder.names()
        }
        return {
            table: LandingState(**json.loads(text)) if text else LandingState(1)
            for table, text in json_by_table.items()
        }

    def recorded_runs(self) -> list[str]:
        return self._progress.names()

    def is_finished(self, run_id: str) -> bool:
        return all(state.finished for state in self.landings(run_id).values())

    def unfinished_runs(self) -> list[str]:
        return [
            run_id for run_id in self.recorded_runs() if not self.is_finished(run_id)
        ]

    def runs(self, table: str, among: Sequence[str] | None = None) -> list[str]:
        """Return the table's finished run IDs in lexicographic order, optionally restricted to ``among``."""
        candidate_run_ids = (
            run_id
            for run_id in self._landed_runs(table)
            if among is None or run_id in among
        )
        return [run_id for run_id in candidate_run_ids if self.is_finished(run_id)]

    def is_complete(self, run_id: str) -> bool:
        """Return whether a run is finished and has files for all four tables."""
        return self.is_finished(run_id) and all(
            self.files(table, run_id) for table in LAKE_TABLES
        )

    def complete_runs(self) -> list[str]:
        return list(filter(self.is_complete, self._landed_runs(DEPARTMENTS.name)))

    def latest_complete_run(self) -> str | None:
        return next(
            filter(self.is_complete, reversed(self._landed_runs(DEPARTMENTS.name))),
            None,
        )

    def read(self, table: LakeTable, runs: Sequence[str] | None = None) -> DataFrame:
        """Read a table's finished runs as string columns plus ``file_path``, optionally restricted to ``runs``.

        Fields map to columns by position: extra fields are dropped, and missing or empty fields are null.
        """
        folders = [
            self.run_folder(table.name, run_id).uri
            for run_id in self.runs(table.name, among=runs)
        ]
        if not folders:
            return create_empty_df(self.spark, table.text_schema).withColumn(
                "file_path", F.lit("")
            )
        reader = self.spark.read.options(**READ_OPTIONS, pathGlobFilter=DATA_FILE_GLOB)
        return (
            reader.schema(table.text_schema)
            .csv(folders)
            .select("*", "_metadata.file_path")
        )

    def read_stream(
        self, table: LakeTable, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a table with the same schema as ``read``. Files are picked up on arrival, even in unfinished runs."""
        reader = self.spark.readStream.options(**READ_OPTIONS).schema(table.text_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        runs_glob = self.location / table.name / f"{_RUN_PREFIX}*"
        return reader.csv(runs_glob.uri, pathGlobFilter=DATA_FILE_GLOB).select(
            "*", "_metadata.file_path"
        )

    def records(self, runs: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
        """Read the raw records of each table's given ``runs``, using the ``bronze_records`` schema.

        Defaults to all runs, including unfinished ones, because audits need them.
        """
        if runs is None:
            runs = {table: self._landed_runs(table) for table in LAKE_TABLES}
        folders = [
            self.run_folder(table, run_id).uri
            for table, run_ids in runs.items()
            for run_id in run_ids
        ]
        schema = SCHEMAS["bronze_records"]
        if not folders:
            return create_empty_df(self.spark, schema)
        records = read_records(self.spark, folders, DATA_FILE_GLOB).withColumns(
            parse_bronze_path("file_path")
        )
        landed_at = F.col("modified_at").cast("timestamp_ntz")
        return records.withColumn("landed_at", landed_at).select(*schema.fieldNames())

    def inventory(self) -> DataFrame:
        """Return ``files`` and ``bytes`` per ``folder`` and ``run_id`` from a file listing, without opening files."""
        if not self.location.exists():
            return create_empty_df(
                self.spark, "folder string, run_id string, files bigint, bytes bigint"
            )
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=DATA_FILE_GLOB
        )
        files = reader.load(self.location.uri).select("length", "_metadata.file_path")
        return (
            files.withColumns(parse_bronze_path("file_path"))
            .groupBy("folder", "run_id")
            .agg(F.expr("count(*) AS files"), F.expr("sum(length) AS bytes"))
        )

    def _landed_runs(self, table: str) -> list[str]:
        names = (self.location / as_file_name(table)).names()
        return sorted(
            unquote(name.removeprefix(_RUN_PREFIX))
            for name in names
            if name.startswith(_RUN_PREFIX)
        )
