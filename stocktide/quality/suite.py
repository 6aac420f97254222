"""Run a user-defined data test suite on a directory of source tables and on the gold model built from them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from stocktide.plans.gold import GOLD_INPUTS, GOLD_MODEL, build_and_test
from stocktide.quality.data_tests import (
    DataTestReport,
    read_declared_tests,
    relationships,
)
from stocktide.sources.tables import load_sources


def run_suite(
    spark: SparkSession, data_dir: str, suite_path: Path | str
) -> DataTestReport:
    """Publish gold, then run the tests in ``suite_path``. Other models are read from ``<data_dir>/<name>.parquet``."""
    tests = read_declared_tests(suite_path)
    parent_models = {
        test.arguments[0] for test in tests if test.find_failures is relationships
    }
    for name in ({test.model for test in tests} | parent_models) - {GOLD_MODEL}:
        spark.read.parquet(f"{data_dir}/{name}.parquet").createOrReplaceTempView(name)
    return build_and_test(load_sources(spark, data_dir, GOLD_INPUTS), tests=tests).tests
