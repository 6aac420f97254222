"""Write-audit-publish: expose only gold rows with a unique, non-null product id to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import clear_output_partitioning, join_dimension
from stocktide.quality.data_tests import not_null, unique
from stocktide.sources.lake import Lake, read_table
from stocktide.sources.scratch import materialize
from stocktide.sources.versions import VersionedFolder
from stocktide.tasks import run_concurrently

PUBLISHED = "published"
QUARANTINE = "quarantine"


def sort_out(gold: DataFrame) -> DataFrame:
    """Deduplicate and classify gold rows, adding a ``copies`` count and an ``outcome``.

    Exact duplicates are harmless and collapse into one 'published' row. Different rows sharing a product id are
    all marked 'conflict', since there is no way to tell which is correct. Rows with a null id are marked 'null_key'.
    """
    distinct_df = (
        clear_output_partitioning(gold)
        .groupBy(*gold.columns)
        .agg(F.expr("count(*) AS copies"))
    )
    distinct_df = materialize(distinct_df, "gold-candidate")
    outcome_sql = f"""CASE WHEN product_id IS NULL THEN 'null_key'
                       WHEN occurrences IS NOT NULL THEN 'conflict'
                       ELSE '{PUBLISHED}' END AS outcome"""
    return join_dimension(
        distinct_df, unique(distinct_df, "product_id"), "product_id", "left"
    ).selectExpr(*distinct_df.columns, outcome_sql)


class GatedTable:
    """The published gold table and its quarantined rows, both updated in a single commit."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._releases = VersionedFolder(lake.gold / "published_reorder_status")

    def publish(self, gold: DataFrame) -> None:
        """Stage a release, run the key tests on the written data, and commit only if they pass."""
        classified_df = sort_out(gold)
        is_publishable = F.col("outcome") == PUBLISHED
        tables = {
            PUBLISHED: classified_df.filter(is_publishable),
            QUARANTINE: classified_df.filter(~is_publishable),
        }
        with self._releases.commit() as release:
            run_concurrently(
                self._spark,
                lambda name: tables[name].write.parquet((release.folder / name).uri),
                tables,
            )
            staged_df = read_table(release.folder / PUBLISHED, classified_df.schema)
            test_results = run_concurrently(
                self._spark,
                lambda test: test(staged_df, "product_id").isEmpty(),
                (unique, not_null),
            )
            if not all(test_results.values()):
                raise RuntimeError(
                    "the candidate table fails its key tests; the earlier release stays published"
                )

    def published(self) -> DataFrame:
        return self._spark.read.parquet(
            (self._releases.latest().folder / PUBLISHED).uri
        )

    def held_back(self) -> DataFrame:
        return self._spark.read.parquet(
            (self._releases.latest().folder / QUARANTINE).uri
        )
