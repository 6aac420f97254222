"""Restoring CSV files from an archive table that holds one row per record."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.operators.running import aggregate_preceding_rows, total
from stocktide.sources.bronze_area import BronzeArea
from stocktide.sources.csv_files import ROWS_PER_FILE
from stocktide.sources.location import Location, as_file_name
from stocktide.sources.scratch import ScratchFolder
from stocktide.tasks import run_concurrently


def restore_exports(
    records: DataFrame, folder: Location, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``export_records`` out. Each export becomes a folder of its name, with numbered parts."""

    def place(file_name: str, part: str) -> Location:
        return folder / as_file_name(file_name) / f"part_{int(part):04d}.csv"

    _restore(records, ["file_name"], place, rows_per_file)


def restore_bronze(
    records: DataFrame, area: BronzeArea, rows_per_file: int | None = ROWS_PER_FILE
) -> None:
    """Write ``bronze_records`` out as ``FOLDER/run_ID/part_NNNN.csv``.

    A longer file than ``rows_per_file`` continues in ``part_NNNN_1.csv`` and so on, so that no single
    task has to write or parse it. With ``None``, every file is restored byte for byte.
    """

    def place(table: str, run_id: str, file_number: str, part: str) -> Location:
        continuation = "" if part == "0" else f"_{part}"
        return (
            area.run_folder(table, run_id)
            / f"part_{int(file_number):04d}{continuation}.csv"
        )

    _restore(records, ["folder", "run_id", "file_number"], place, rows_per_file)


def _restore(
    records: DataFrame,
    file_key: Sequence[str],
    place: Callable[..., Location],
    rows_per_file: int | None,
) -> None:
    """Executors write the parts in one job; then, as in any output commit, each is renamed into place.

    The target has to be on the file system of the shared working folder.
    """
    if rows_per_file is None:
        parts = records.withColumn("part", F.lit(0))
    else:
        parts = _split_into_parts(records, file_key, rows_per_file)
    part_key = [*file_key, "part"]
    label = F.concat_ws(
        ",", *(F.expr(f"url_encode(CAST({column} AS STRING))") for column in part_key)
    )

    scratch = ScratchFolder(records.sparkSession, "restore")
    (
        parts.repartition(*part_key)
        .withColumn("label", label)
        .sortWithinPartitions("label", "record_number")
        .select("label", "record_text")
        .write.partitionBy("label")
        .text(scratch.folder.uri, compression="none", lineSep="\n")
    )

    def put_in_place(labelled: str) -> None:
        target = place(
            *map(unquote_plus, unquote(labelled.removeprefix("label=")).split(","))
        )
        written = scratch.folder / labelled
        (file_name,) = (name for name in written.names() if name.startswith("part-"))
        (written / file_name).move_to(target)

    labels = [name for name in scratch.folder.names() if name.startswith("label=")]
    run_concurrently(records.sparkSession, put_in_place, labels)
    scratch.discard()


def _split_into_parts(
    records: DataFrame, file_key: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Number the parts of each file, and start every part with the file's header.

    Record numbers may have gaps, so the records in each stretch of numbers are counted, and neighbouring
    stretches share a part until it is full. A part thus has fewer than twice ``rows_per_file`` records.
    """
    records = records.select(*file_key, "record_number", "record_text")
    files = records.groupBy(*file_key).agg(
        F.expr("count(*) AS rows"), F.expr("bool_or(record_number = 0) AS headed")
    )
    if not files.filter(f"rows > {rows_per_file + 1} OR NOT headed").count():
        return records.withColumn("part", F.lit(0))

    stretch = F.expr(f"greatest(record_number - 1, 0) DIV {rows_per_file}")
    data = records.filter("record_number != 0").withColumn("stretch", stretch)
    counted = data.groupBy(*file_key, "stretch").agg(F.expr("count(*) AS rows"))
    stretches = aggregate_preceding_rows(
        counted, file_key, ["stretch"], {"before": total("rows")}
    )
    stretches = stretches.selectExpr(
        *file_key, "stretch", f"before DIV {rows_per_file} AS part"
    )
    # A file that lost its header gets a nameless one, or readers would skip its first record instead.
    part_headers = (
        stretches.select(*file_key, "part")
        .distinct()
        .join(records.filter("record_number = 0"), list(file_key), "full")
        .fillna({"part": 0, "record_number": 0, "record_text": '""'})
    )
    return (
        join_dimension(data, stretches, [*file_key, "stretch"])
        .drop("stretch")
        .unionByName(part_headers)
    )
