"""Exactly-once streaming ingestion of bronze files into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stocktide.operators.profile import count_null_cells
from stocktide.sources.bronze_area import (
    WRITE_ID_PATTERN,
    BronzeArea,
    parse_bronze_path,
)
from stocktide.sources.csv_files import with_types
from stocktide.sources.lake import Lake, read_table
from stocktide.sources.schemas import LAKE_TABLES, LakeTable
from stocktide.sources.tables import union_by_name
from stocktide.tasks import run_concurrently

FILES_PER_BATCH = 10_000


class StreamedSilver:
    """Append-only silver tables with ``run_id`` and ``file_number`` lineage columns.

    Spark's file sink logs the files of each committed batch, and readers see only those. The tables
    are stored separately from the batch silver tables, which are overwritten.

    Rows also carry the write id of their source file. If a run was extracted more than once, ``read``
    returns only the last completed attempt, and no rows for a table that is still being extracted.
    """

    def __init__(self, lake: Lake, files_per_batch: int = FILES_PER_BATCH):
        self._area = BronzeArea(lake.bronze)
        self._location = lake.silver / "streamed"
        self._files_per_batch = files_per_batch

    def start(self, table: LakeTable, until_caught_up: bool = False) -> StreamingQuery:
        raw_stream = self._area.read_stream(table, self._files_per_batch).withColumns(
            parse_bronze_path("file_path")
        )
        write_id = F.regexp_extract(
            F.substring_index("file_path", "/", -1), WRITE_ID_PATTERN, 1
        ).alias("write_id")
        writer = (
            with_types(raw_stream, table.schema)
            .select(*table.columns, "run_id", "file_number", write_id)
            .writeStream
        )
        if until_caught_up:
            writer = writer.trigger(availableNow=True)
        checkpoint = self._location / "_progress" / table.name
        return writer.start(
            (self._location / table.name).uri,
            format="parquet",
            checkpointLocation=checkpoint.uri,
        )

    def catch_up(self) -> None:
        """Load all unprocessed files for the four tables, then stop."""
        run_concurrently(
            self._area.spark,
            lambda table: self.start(table, until_caught_up=True).awaitTermination(),
            LAKE_TABLES.values(),
        )

    def read(self, table: LakeTable) -> DataFrame:
        lineage_schema = StructType.fromDDL(
            "run_id string, file_number bigint, write_id string"
        )
        df = read_table(
            self._location / table.name,
            StructType(table.schema.fields + lineage_schema.fields),
        )
        landings = {
            run_id: self._area.landings(run_id).get(table.name)
            for run_id in self._area.recorded_runs()
        }
        latest_write_ids = {
            run_id: landing.write_id for run_id, landing in landings.items() if landing
        }
        return df.filter(
            ~F.col("run_id").isin(*latest_write_ids)
            | F.col("write_id").isin(*latest_write_ids.values())
        ).drop("write_id")

    def loaded_files(self) -> DataFrame:
        """Return the silver row count, null cell count and checksum (sum of the first column) for each bronze file."""
        return union_by_name(
            self.read(table)
            .groupBy(F.lit(name).alias("folder"), "run_id", "file_number")
            .agg(
                F.expr("count(*) AS row_count"),
                F.sum(count_null_cells(table.columns)).alias("null_cells"),
                F.expr(
                    f"coalesce(sum(CAST({table.columns[0]} AS DECIMAL(38, 0))), 0) AS first_column_total"
                ),
            )
            for name, table in LAKE_TABLES.items()
        )
