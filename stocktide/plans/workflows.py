"""Workflows that span several layers. Each is a single call that any scheduler can trigger."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from stocktide.functions.columns import cast_to_string
from stocktide.functions.status import DEFAULT_THRESHOLDS, RestockThresholds
from stocktide.plans.bronze import IfExists, extract
from stocktide.plans.gold import GOLD_MODEL, GoldBuild, build_and_test
from stocktide.plans.gold_view import define_gold_view
from stocktide.plans.silver import load_silver, read_silver
from stocktide.plans.staging import Export, StagingArea
from stocktide.sources.bronze_area import BronzeArea, run_id_for_day, run_id_for_time
from stocktide.sources.lake import Lake
from stocktide.sources.schemas import LakeTable
from stocktide.tasks import RetryPolicy

log = logging.getLogger(__name__)

# Order lines are narrow, so the daily workflow writes twice the default number of rows per file.
INGEST_ROWS_PER_FILE = {"order_products": 500_000}
RETRY_ONCE = RetryPolicy(times=1, delay_seconds=300)

RowCounts = dict[str, dict[str, int]]


def ingest(
    lake: Lake,
    sources: Mapping[str, DataFrame],
    run_date: date | None = None,
    all_runs: bool = True,
    retry: RetryPolicy = RETRY_ONCE,
    parallelism: int = 4,
) -> RowCounts:
    """Extract the sources into the daily bronze run, then rebuild silver. Return row counts per layer and table.

    The silver load starts only after every extraction has succeeded. A rerun for the same date replaces that
    run entirely. Silver is built from every bronze run, or only from this one if ``all_runs`` is false.
    """
    run_id = run_id_for_day(run_date)
    bronze = BronzeArea(lake.bronze)
    landings = extract(
        bronze,
        sources,
        run_id,
        INGEST_ROWS_PER_FILE,
        IfExists.REPLACE,
        retry,
        parallelism,
    )
    silver_counts = retry.run(
        "loading silver",
        lambda: load_silver(lake, sources, None if all_runs else [run_id]),
    )
    return {
        "bronze": {table: landing.rows for table, landing in landings.items()},
        "silver": silver_counts,
    }


def ingest_declared(
    lake: Lake,
    tables: Sequence[LakeTable],
    sources: Mapping[str, DataFrame],
    run_id: str | None = None,
    parallelism: int = 4,
) -> RowCounts:
    """Ingest the declared ``tables`` through one bronze run into silver, which then matches ``sources`` row for row.

    The only change is that empty strings become null. Return row counts per layer and table.
    """
    run_id = run_id or run_id_for_time()
    string_sources = {
        table.name: sources[table.name].select(
            *(
                cast_to_string(field, keep_nan=True).alias(field.name)
                for field in table.schema
            )
        )
        for table in tables
    }
    rows_per_file = {
        table.name: table.rows_per_file
        for table in tables
        if table.rows_per_file is not None
    }
    landings = extract(
        BronzeArea(lake.bronze),
        string_sources,
        run_id,
        rows_per_file,
        tables_at_once=parallelism,
    )
    silver_counts = load_silver(lake, tables, [run_id])
    return {
        "bronze": {table: landing.rows for table, landing in landings.items()},
        "silver": silver_counts,
    }


@dataclass(frozen=True)
class RefreshResult:
    run_id: str
    gold: GoldBuild
    row_counts: RowCounts


def refresh_all_layers(
    lake: Lake,
    exports: Mapping[str, Export],
    run_id: str | None = None,
    thresholds: RestockThresholds = DEFAULT_THRESHOLDS,
    store_gold: bool = False,
) -> RefreshResult:
    """Rebuild staging, a bronze run, silver and the tested gold model from CSV exports.

    Silver is built from the new run only, so existing bronze runs don't introduce duplicates.
    Gold is a view in this session; with ``store_gold`` it is also written to the lake.
    """
    run_id = run_id or run_id_for_time()
    staging = StagingArea(lake.staging)
    staged_tables = staging.load(exports)
    landings = extract(BronzeArea(lake.bronze), staging.tables(), run_id)
    silver_counts = load_silver(lake, runs=[run_id])
    define_gold_view(lake, thresholds)
    gold_build = build_and_test(
        read_silver(lake), thresholds, store_in=lake if store_gold else None
    )

    row_counts = {
        "staging": {
            table: result.rows_loaded for table, result in staged_tables.items()
        },
        "bronze": {table: landing.rows for table, landing in landings.items()},
        "silver": silver_counts,
        "gold": {GOLD_MODEL: gold_build.tests.rows_tested[GOLD_MODEL]},
    }
    log.info("refresh %s finished with row counts %s", run_id, row_counts)
    return RefreshResult(run_id, gold_build, row_counts)
