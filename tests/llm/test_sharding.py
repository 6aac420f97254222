from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stocktide.llm.sharding import shard_documents, write_shards
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, override_sql_conf


def generate_corpus(n_docs: int) -> list[tuple]:
    rng = random.Random(2)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 20))) for doc_id in range(n_docs)
    ]


def get_validated_shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, after asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shard_sizes_stay_within_tolerance_with_heavily_duplicated_text(spark):
    rows = generate_corpus(8000) + [
        (doc_id, "the same text over and over again " * 2)
        for doc_id in range(8000, 12_000)
    ]
    with override_sql_conf(spark, shuffle_partitions="20"):
        sharded_rows = shard_documents(
            create_documents_df(spark, rows), 7, tolerance=0.001
        ).collect()
    sizes = get_validated_shard_sizes(sharded_rows)
    assert sorted(row.doc_id for row in sharded_rows) == list(range(12_000))
    assert sorted(sizes) == list(range(7))
    assert all(
        size == pytest.approx(sizes.total() / 7, rel=0.002) for size in sizes.values()
    )


def test_preserves_custom_order_with_skewed_sort_keys(spark):
    sharded_rows = shard_documents(
        create_documents_df(spark, generate_corpus(3000)),
        5,
        order=F.expr("doc_id * doc_id * doc_id"),
    ).collect()
    sizes = get_validated_shard_sizes(sharded_rows)
    assert [
        row.doc_id
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ] == list(range(3000))
    assert all(
        size == pytest.approx(sizes.total() / 5, rel=0.01) for size in sizes.values()
    )


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = (
        generate_corpus(4000) + [(None, "the same row over and over again " * 2)] * 2000
    )
    sharded_rows = shard_documents(create_documents_df(spark, rows), 7).collect()
    sizes = get_validated_shard_sizes(sharded_rows)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(
        sizes[shard] == pytest.approx(sizes.total() / 7, rel=0.01) for shard in range(7)
    )


def test_tied_sort_keys_produce_balanced_ordered_shards(spark):
    grade = F.expr(
        "CASE WHEN doc_id < 1000 THEN NULL WHEN doc_id < 2000 THEN 1 ELSE least(doc_id, 2500) END"
    )
    sharded_rows = shard_documents(
        create_documents_df(spark, generate_corpus(4000)).withColumn("grade", grade),
        9,
        F.col("grade"),
    ).collect()
    sizes = get_validated_shard_sizes(sharded_rows)
    grades = [
        row.grade or 0
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert len(grades) == 4000 and grades == sorted(grades)
    assert all(
        sizes[shard] == pytest.approx(sizes.total() / 9, rel=0.01) for shard in range(9)
    )


def test_small_duplicate_groups_stay_in_one_shard(spark):
    rows = [
        (doc_id * 2 + copy_index, text)
        for doc_id, text in generate_corpus(2000)
        for copy_index in range(2)
    ]
    shards_by_text = defaultdict(set)
    for row in shard_documents(create_documents_df(spark, rows), 6).collect():
        shards_by_text[row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_result_is_independent_of_input_partitioning(spark):
    docs_df = create_documents_df(spark, generate_corpus(300))
    assert_rows_equal(
        shard_documents(docs_df.repartition(5), 3), shard_documents(docs_df, 3)
    )


def test_edge_case_rows_are_assigned_slots_and_keep_their_columns(spark):
    sharded_rows = shard_documents(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())), 24
    ).collect()
    get_validated_shard_sizes(sharded_rows)
    expected = [
        (doc_id, len((text or "").encode()) + 8, "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        [(row.doc_id, row.size, row.sort_key) for row in sharded_rows], expected
    )
    assert all(0 <= row.shard < 24 for row in sharded_rows)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(create_documents_df(spark, []), 4).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_final_plan(
        shard_documents(create_documents_df(spark, generate_corpus(100)), 4)
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(
        shard_documents(create_documents_df(spark, generate_corpus(200)), 2),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))
