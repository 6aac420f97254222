"""Helpers for building small test tables and comparing Spark results with expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stocktide.session import build_session, changed_settings
from stocktide.sources.bronze_area import BronzeArea
from stocktide.sources.schemas import LAKE_TABLES, SCHEMAS
from stocktide.sources.scratch import scratch_scope
from stocktide.sources.tables import create_small_df
from stocktide.tasks import run_concurrently
from tests.awkward import generate_edge_case_tables, csv_record

# A minimal shop dataset that passes the data tests, and its expected gold model.
SHOP_TABLES = {
    "departments": [(1, "dairy"), (2, "tea, loose")],
    "products": [(1, "Oat Milk", 1, 1), (2, '5" Pie\nHot ', 2, 2), (3, "Unsold", 2, 9)],
    "orders": [
        (5_000_000_001, 1, "prior", 1, 0, 8, None),
        (5_000_000_002, 1, "prior", 2, 3, 9, "3.0"),
    ],
    "order_products": [
        (5_000_000_001, 1, 1, 0),
        (5_000_000_002, 1, 1, 1),
        (5_000_000_002, 2, 2, 0),
    ],
}
SHOP_GOLD = [
    (1, "Oat Milk", "dairy", 2, 1, "Stock Sufficient"),
    (2, '5" Pie\nHot ', "tea, loose", 1, 0, "Stock Sufficient"),
    (3, "Unsold", None, 0, 0, "Stock Sufficient"),
]
SHOP_ROW_COUNTS = {name: len(rows) for name, rows in SHOP_TABLES.items()}


@contextmanager
def local_spark(base_dir: Path) -> Iterator[SparkSession]:
    """Yield a local Spark session and clean up scratch tables on exit.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    with scratch_scope():
        yield spark


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def write_csv(path: Path | str, records: Iterable[Sequence | str]) -> None:
    """Write a CSV file. Each record is either a sequence of fields or a string to write verbatim."""
    record_texts = (
        record if isinstance(record, str) else csv_record(record) for record in records
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(f"{text}\n" for text in record_texts).encode())


def write_bronze_file(
    area: BronzeArea,
    table_name: str,
    run_id: str,
    records: Iterable[str],
    number: int = 1,
    header: str | None = None,
) -> None:
    """Write a bronze CSV part file, simulating an external tool."""
    part_file = area.run_folder(table_name, run_id) / f"part_{number:04d}.csv"
    write_csv(part_file.uri, [header or LAKE_TABLES[table_name].columns, *records])


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file with the schema of the given input table."""
    records = [
        dict(zip(SCHEMAS[table_name].fieldNames(), row, strict=True)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_parquet(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


@dataclass(frozen=True)
class DataFolders:
    """Directories of the sample, edge-case and empty datasets that every query is tested against."""

    spark: SparkSession
    sample: str
    awkward: str
    empty: str

    @classmethod
    def build(cls, spark: SparkSession, base_dir: Path) -> DataFolders:
        edge_case_dir = write_tables(base_dir / "awkward", generate_edge_case_tables())
        return cls(
            spark,
            get_sample_dir("sf0.01"),
            edge_case_dir,
            write_tables(base_dir / "empty", {}),
        )

    def check_each(self, check: Callable[[SparkSession, str], None]) -> None:
        """Run ``check`` on all three datasets concurrently, each in a session with isolated views and config."""

        def check_dataset(data_dir: str) -> None:
            try:
                check(self.spark.newSession(), data_dir)
            except Exception as error:
                error.add_note(f"on the tables in {data_dir}")
                raise

        run_concurrently(
            self.spark, check_dataset, (self.sample, self.awkward, self.empty)
        )

    def assert_matches(
        self, query: Callable[[SparkSession, str], DataFrame], reference_sql: str
    ) -> None:
        self.check_each(
            lambda spark, data_dir: assert_matches_sql(
                query(spark, data_dir), data_dir, reference_sql
            )
        )


def override_sql_conf(
    spark: SparkSession, **overrides: str
) -> AbstractContextManager[None]:
    """Temporarily override ``spark.sql`` settings. Keys omit that prefix and use underscores for dots."""
    return changed_settings(
        spark,
        {
            f"spark.sql.{key.replace('_', '.')}": value
            for key, value in overrides.items()
        },
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def expect_injected_failure():
    """Return a context manager that expects the error from ``inject_write_failure``."""
    return pytest.raises(Exception, match="made to fail by the test")


def inject_write_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises at execution time, so that writing it fails."""
    return df.repartition(1).where(
        "assert_true(rand() > 1, 'made to fail by the test') IS NULL"
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, so that results can be compared as multisets."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or _rows_approx_equal(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, reference_sql: str
) -> None:
    """Assert that column names, types and rows match the output of ``reference_sql`` in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, reference_sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in arrow_table.schema]


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _rows_approx_equal(actual_row: tuple, expected_row: tuple) -> bool:
    def is_close(actual, expected) -> bool:
        if isinstance(actual, float) and expected is not None:
            return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
        return actual == expected

    return len(actual_row) == len(expected_row) and all(
        map(is_close, actual_row, expected_row)
    )
