"""Read the CSV dialect used by the exports and the bronze layer, as parsed cells or raw records.

Files are UTF-8 with a header. A cell that contains a comma, quote or line break is quoted, with its
quotes doubled. A quote starts a quoted cell only as its first character; elsewhere, as in 5" Pie, it is literal.
Backslashes are also literal, and whitespace is never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.functions.cells import get_cell, split_record, cast_cell
from stocktide.functions.columns import evaluate_once
from stocktide.operators.joins import join_dimension
from stocktide.session import clone_session
from stocktide.sources.scratch import materialize_with_metrics
from stocktide.sources.tables import union_by_name

ROWS_PER_FILE = 250_000
SPLIT_ABOVE_BYTES = 16 * 2**20

# By default, Spark escapes with a backslash and NUL, ends a record at any line break and trims whitespace on write.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'
# Matches one record, skipping the file's optional byte order mark and any preceding empty lines.
_RECORD = rf'\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\r?\z)([^"\n]*+|{_CELL}(?:,{_CELL})*+)(?:\n|\z)'
_ENDS_INSIDE_CELL = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_UNCLOSED_QUOTE_ERROR = "raise_error(file_path || ' has a quote that is never closed')"
_FILE_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_modification_time AS modified_at",
)
_RANGE_KEY = ("file_path", "range_start")


def get_write_options(column_count: int) -> dict[str, str]:
    """Return CSV write options, quoting empty cells in single-column files so they aren't skipped as empty lines."""
    return (
        WRITE_OPTIONS
        if column_count > 1
        else {**WRITE_OPTIONS, "nullValue": '""', "emptyValue": '""'}
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    file_pattern: str = "*",
    split_above_bytes: int = SPLIT_ABOVE_BYTES,
) -> DataFrame:
    """Read raw records from CSV files, for loads and audits that need the original text.

    Returns ``file_path``, ``modified_at``, ``record_text`` and ``record_number``, which numbers each file's records
    starting at 0 for the header. Empty lines are skipped. A file that ends inside a quoted cell fails the read.

    In multiline mode, Spark's CSV reader assigns each file to a single task regardless of size. This function
    does so only up to ``split_above_bytes``, which covers typical part files without a shuffle.
    Larger files are read in byte ranges of that size. Both paths produce the same rows, record numbers and errors.
    """

    def scan_input_files(session: SparkSession, **options) -> DataFrame:
        return session.read.text(list(paths), pathGlobFilter=file_pattern, **options)

    is_large_file = F.col("_metadata.file_size") > split_above_bytes
    records_df = _split_into_records(
        scan_input_files(spark, wholetext=True).filter(~is_large_file)
    )
    if not scan_input_files(spark).filter(is_large_file).isEmpty():
        lines_df = scan_input_files(
            _clone_session_for_fixed_ranges(spark, split_above_bytes), lineSep="\n"
        ).filter(is_large_file)
        records_df = records_df.unionByName(_join_into_records(lines_df))
    return records_df.selectExpr(
        "file_path",
        "modified_at",
        "CAST(number AS BIGINT) AS record_number",
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS record_text",
    )


def _clone_session_for_fixed_ranges(
    spark: SparkSession, range_bytes: int
) -> SparkSession:
    """Clone the session so that every read splits files at the same offsets, with one task per byte range."""
    partition_conf = {
        "maxPartitionBytes": range_bytes,
        "openCostInBytes": range_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    return clone_session(
        spark,
        {
            f"spark.sql.files.{name}": str(value)
            for name, value in partition_conf.items()
        },
    )


def _split_into_records(files_df: DataFrame) -> DataFrame:
    records = evaluate_once(F.regexp_extract_all("value", F.lit(_RECORD))).alias(
        "records"
    )
    has_unclosed_quote = F.try_element_at("records", F.lit(-1)).rlike(_ENDS_INSIDE_CELL)
    validated_records = F.when(
        has_unclosed_quote, F.expr(_UNCLOSED_QUOTE_ERROR)
    ).otherwise(F.col("records"))
    split_df = files_df.select(*map(F.expr, _FILE_COLUMNS), records)
    return split_df.select(
        "file_path",
        "modified_at",
        F.posexplode(validated_records).alias("number", "text"),
    )


def _join_into_records(lines_df: DataFrame) -> DataFrame:
    """Combine lines into numbered records.

    A first pass flags ranges as ``tangled`` when lines and records don't map one-to-one.
    Only the lines in those ranges are shuffled.
    """
    lines_df = _with_quote_transitions(lines_df)
    ranges_df, metrics = materialize_with_metrics(
        _summarise_ranges(lines_df), "csv-ranges", tangled=F.count_if("tangled")
    )
    lines_df = join_dimension(lines_df, ranges_df, _RANGE_KEY)
    record_dfs = [
        lines_df.filter("NOT tangled").withColumn(
            "number", F.expr("records_before + line")
        )
    ]
    if metrics["tangled"]:
        record_dfs += _reassemble_records(lines_df.filter("tangled"))
    return union_by_name(
        df.select("file_path", "modified_at", "number", "text") for df in record_dfs
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ends inside a quoted cell, for both start states: ``from_outside`` and ``from_inside``."""
    has_quotes = F.contains("value", F.lit('"'))
    return lines_df.select(
        *map(F.expr, _FILE_COLUMNS),
        F.expr("_metadata.file_block_start AS range_start"),
        F.expr(f"monotonically_increasing_id() % {2**33} AS line"),
        F.expr("value AS text"),
        F.expr(r"value IN ('', '\r') AS empty"),
        (has_quotes & F.col("value").rlike(_ENDS_INSIDE_CELL)).alias("from_outside"),
        (~has_quotes | F.concat(F.lit('"'), "value").rlike(_ENDS_INSIDE_CELL)).alias(
            "from_inside"
        ),
    )


def _with_quote_states(
    df: DataFrame, running_window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the ``begins_inside`` and ``ends_inside`` quote states.

    A row whose end state is independent of its start state resets the running state; later rows may toggle it.
    """
    is_flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(running_window) % 2
        == 1
    )
    last_reset_state = F.last(
        F.expr("IF(from_outside = from_inside, from_outside != flipped, NULL)"),
        ignorenulls=True,
    )
    return (
        df.withColumn("flipped", is_flipped)
        .withColumn(
            "ends_inside",
            F.coalesce(last_reset_state.over(running_window), initial_state)
            != F.col("flipped"),
        )
        .withColumn(
            "begins_inside",
            F.coalesce(F.lag("ends_inside").over(running_window), initial_state),
        )
    )


def _summarise_ranges(lines_df: DataFrame) -> DataFrame:
    """Compute each range's record offset (``records_before``) and its ``begins_inside`` and ``tangled`` flags.

    Each range is folded twice, once starting outside a quoted cell and once inside. The fold visits only
    the few lines that are empty or can change the quote state.
    """

    def fold_transitions(begins_inside: bool) -> Column:
        return F.expr(
            f"""aggregate(
            turns, named_struct('inside', {begins_inside}, 'line', -1L, 'records', 0L),
            (at, turn) -> named_struct(
                'inside', IF(at.inside, turn.from_inside, turn.from_outside), 'line', turn.line,
                'records', at.records + IF(at.inside, 0, turn.line - at.line - INT(turn.empty))),
            at -> named_struct('inside', at.inside, 'records', at.records + IF(at.inside, 0, lines - 1 - at.line)))"""
        )

    transitions_sql = "collect_list(struct(line, from_outside, from_inside, empty))"
    ranges_df = (
        lines_df.groupBy(*_RANGE_KEY)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(
                f"sort_array({transitions_sql} FILTER (WHERE from_outside OR NOT from_inside OR empty)) AS turns"
            ),
        )
        .select(
            *_RANGE_KEY,
            "lines",
            fold_transitions(False).alias("outside"),
            fold_transitions(True).alias("inside"),
        )
        .selectExpr(
            "*", "outside.inside AS from_outside", "inside.inside AS from_inside"
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("range_start")
    record_count = F.expr("IF(begins_inside, inside.records, outside.records)")
    has_unclosed_quote = (
        F.col("ends_inside") & F.lead("lines").over(file_window).isNull()
    )
    needs_reassembly = F.when(
        has_unclosed_quote, F.expr(_UNCLOSED_QUOTE_ERROR)
    ).otherwise(F.col("ends_inside") | (record_count != F.col("lines")))
    records_before = F.sum(record_count).over(file_window) - record_count
    return _with_quote_states(ranges_df, file_window, F.lit(False)).select(
        *_RANGE_KEY,
        "begins_inside",
        records_before.alias("records_before"),
        needs_reassembly.alias("tangled"),
    )


def _reassemble_records(lines_df: DataFrame) -> list[DataFrame]:
    """Return the single-line and multiline records. All lines of a record share its number, even across ranges."""
    range_window = Window.partitionBy(*_RANGE_KEY).orderBy("line")
    lines_df = _with_quote_states(
        lines_df, range_window, F.col("begins_inside")
    ).filter("begins_inside OR NOT empty")
    lines_df = lines_df.withColumn(
        "number",
        F.col("records_before")
        + F.count_if(~F.col("begins_inside")).over(range_window)
        - 1,
    )
    is_multiline = F.expr("begins_inside OR ends_inside")
    joined_text = F.expr(
        r"array_join(sort_array(collect_list(struct(range_start, line, text))).text, '\n') AS text"
    )
    multiline_df = (
        lines_df.filter(is_multiline)
        .groupBy("file_path", "modified_at", "number")
        .agg(joined_text)
    )
    return [lines_df.filter(~is_multiline), multiline_df]


def with_cells(records_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split ``record_text`` into string columns, mapped to ``column_names`` by position, and add ``cell_count``."""
    split_df = records_df.select(
        "*", evaluate_once(split_record("record_text")).alias("_cells")
    )
    cell_columns = {
        name: get_cell("_cells", position) for position, name in enumerate(column_names)
    }
    return split_df.withColumns({"cell_count": F.size("_cells"), **cell_columns}).drop(
        "_cells"
    )


def with_types(cells_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in ``schema``. An invalid cell becomes null; the rest of the row is kept."""
    return cells_df.withColumns(
        {field.name: cast_cell(field.name, field.dataType) for field in schema}
    )
