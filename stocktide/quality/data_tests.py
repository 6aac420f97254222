"""Data tests, declared per table and column. A test is a function that returns the failing rows."""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.sources.tables import create_small_df
from stocktide.tasks import run_concurrently

log = logging.getLogger(__name__)

SHOP_TESTS = Path(__file__).with_name("shop_tests.toml")


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.filter(F.isnull(column))


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of ``column``, with their ``occurrences``."""
    value_counts = (
        rows.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.expr("count(*) AS occurrences"))
    )
    return value_counts.filter("occurrences > 1")


def accepted_values(rows: DataFrame, column: str, *allowed: object) -> DataFrame:
    """Return the non-null values of ``column`` that are not in ``allowed``, with their ``occurrences``."""
    invalid_rows = rows.filter(F.isnotnull(column) & ~F.col(column).isin(*allowed))
    return invalid_rows.groupBy(column).agg(F.expr("count(*) AS occurrences"))


def relationships(
    rows: DataFrame, column: str, parent: str, parent_column: str
) -> DataFrame:
    """Return the orphan rows, whose non-null ``column`` has no match in ``parent_column`` of the ``parent`` model."""
    parent_keys = (
        rows.sparkSession.table(parent)
        .select(F.col(parent_column).alias(column))
        .distinct()
    )
    return join_dimension(
        rows.filter(F.isnotnull(column)), parent_keys, column, "left_anti"
    ).select(*rows.columns)


TEST_TYPES = {
    test_fn.__name__: test_fn
    for test_fn in (not_null, unique, accepted_values, relationships)
}
_VALUE_LEVEL_TESTS = (unique, accepted_values)


@dataclass(frozen=True)
class DataTest:
    """A test on one column of the table or view registered in the session as ``model``."""

    model: str
    column: str
    find_failures: Callable[..., DataFrame]
    arguments: tuple = ()

    @property
    def name(self) -> str:
        return self.find_failures.__name__


def read_declared_tests(path: Path | str) -> list[DataTest]:
    """The tests in a TOML file with one section per model. ``shop_tests.toml`` shows the form."""
    tests = []
    for model, columns in tomllib.loads(Path(path).read_text("utf-8")).items():
        for column, test_specs in columns.items():
            for spec in test_specs:
                [(name, arguments)] = (
                    [(spec, ())] if isinstance(spec, str) else spec.items()
                )
                if name not in TEST_TYPES:
                    raise ValueError(
                        f"{model}.{column} has the unknown test {name!r}; there are {', '.join(TEST_TYPES)}"
                    )
                tests.append(
                    DataTest(model, column, TEST_TYPES[name], tuple(arguments))
                )
    return tests


@dataclass(frozen=True)
class DataTestReport:
    """Test results. ``failures`` counts the rows or values in ``failing_rows``; ``rows_failed`` always counts rows."""

    spark: SparkSession
    rows_tested: dict[str, int]
    failures: dict[DataTest, int]
    rows_failed: dict[DataTest, int]
    failing_rows: dict[DataTest, DataFrame]

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())

    def summary(self) -> DataFrame:
        """Return one summary row per test."""
        return create_small_df(
            self.spark,
            [
                (
                    test.model,
                    test.column,
                    test.name,
                    self.rows_tested[test.model],
                    self.rows_failed[test],
                    n,
                    n == 0,
                )
                for test, n in self.failures.items()
            ],
            "model_name string, column_name string, test_name string, "
            "rows_tested bigint, failing_rows bigint, failures bigint, passed boolean",
        )


def run_data_tests(spark: SparkSession, tests: Sequence[DataTest]) -> DataTestReport:
    """Run all tests, even if some of them fail."""
    models = {test.model: spark.table(test.model) for test in tests}
    failing_rows = {
        test: test.find_failures(models[test.model], test.column, *test.arguments)
        for test in tests
    }
    dataframes = {**models, **failing_rows}

    def count_rows(key: str | DataTest) -> Row:
        if isinstance(key, DataTest) and key.find_failures in _VALUE_LEVEL_TESTS:
            return (
                dataframes[key]
                .selectExpr(
                    "count(*) AS found", "coalesce(sum(occurrences), 0) AS rows"
                )
                .first()
            )
        row_count = dataframes[key].count()
        return Row(found=row_count, rows=row_count)

    counts = run_concurrently(spark, count_rows, dataframes)
    for test in tests:
        level = logging.WARNING if counts[test].found else logging.INFO
        log.log(
            level,
            "test %s on %s.%s: %d failures",
            test.name,
            test.model,
            test.column,
            counts[test].found,
        )
    return DataTestReport(
        spark,
        rows_tested={model: counts[model].rows for model in models},
        failures={test: counts[test].found for test in tests},
        rows_failed={test: counts[test].rows for test in tests},
        failing_rows=failing_rows,
    )
