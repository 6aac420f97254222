from __future__ import annotations

import random
from itertools import groupby

import pytest

import corpus_pipeline
from stocktide.llm.tables import CORPUS_SCHEMAS
from stocktide.sources.tables import create_small_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

BENCHMARK_QUESTION = "which of these twelve words is the one that the benchmark asks"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a corpus with 60 documents from a large source and 10 from a small one, and return its directory.

    Four extra rows should be dropped: an exact duplicate, a near-duplicate, a benchmark leak and a text with no letters.
    """
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(17)
    rows = [
        (doc_id, generate_text(rng, 400), "xx", "large" if doc_id < 60 else "small")
        for doc_id in range(70)
    ]
    texts_to_drop = [
        rows[60][1],
        f"{rows[61][1]} w1",
        f"{generate_text(rng, 400)} {BENCHMARK_QUESTION}",
        "1234 5678",
    ]
    rows += [(100 + i, text, "xx", "small") for i, text in enumerate(texts_to_drop)]
    create_documents_df(spark, rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_small_df(
        spark, [(1, BENCHMARK_QUESTION)], CORPUS_SCHEMAS["benchmark"]
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_cleans_up_intermediate_tables(
    spark, data_dir, working_folder, tmp_path
):
    corpus_pipeline.main([data_dir, str(tmp_path / "shards")])
    output_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.doc_id for row in output_rows if row.source == "small") == list(
        range(60, 70)
    )
    assert 40 <= sum(row.source == "large" for row in output_rows) <= 52
    assert len({(row.shard, row.slot) for row in output_rows}) == len(output_rows)
    assert {row.shard for row in output_rows} == set(range(24))
    ordered_sources = [
        row.source for row in sorted(output_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert [
        len(list(run)) for source, run in groupby(ordered_sources) if source == "small"
    ] == [5, 4, 1]
    assert working_folder.names() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [
        (*row, "xx" if i % 2 else None) for i, row in enumerate(make_edge_case_rows())
    ]
    expected_by_stage = {
        "language_id": [row for row in make_edge_case_rows() if (row[1] or "").strip()],
        "near_duplicates": set(make_edge_case_rows()),
    }
    result_df = stage(
        spark, with_conflicting_columns(create_documents_df(spark, rows)), data_dir
    )
    assert result_df.columns == [
        *corpus_pipeline.COLUMNS,
        *(["size", "shard", "slot"] if name == "sharding" else []),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        expected_by_stage.get(name, make_edge_case_rows()),
    )
    assert stage(spark, create_documents_df(spark, []), data_dir).collect() == []
