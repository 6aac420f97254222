from __future__ import annotations

import random
from collections import Counter
from itertools import islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.llm.mixing import (
    build_balanced_mix,
    compute_balanced_quotas,
    mix_sources,
    quantize_weights,
)
from stocktide.llm.pfair import (
    find_backlog_minima,
    earliest_deadline_first,
    build_schedule,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

SOURCE_WEIGHTS = {"web": 0.55, "books": 0.3, "code": 0.1, None: 0.05}


def generate_corpus() -> list[tuple]:
    rng = random.Random(4)
    sources = rng.choices([*SOURCE_WEIGHTS, "unwanted"], [8, 2, 2, 1, 1], k=600)
    return [
        (doc_id, "x" * rng.randint(0, 150), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_every_source_stays_within_one_block_of_its_share(shares):
    block_counts = Counter()
    for n_slots, (source, block) in enumerate(earliest_deadline_first(shares), 1):
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[i] * sum(shares) - share * n_slots) < sum(shares)
            for i, share in enumerate(shares)
        )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 90), min_size=1, max_size=12),
    st.integers(1, 40),
)
def test_chunked_schedule_matches_full_schedule(shares, chunk_size):
    backlog_minima, schedule = [], []
    for start in range(0, sum(shares), chunk_size):
        schedule += islice(
            earliest_deadline_first(shares, start, backlog_minima), chunk_size
        )
        backlog_minima += find_backlog_minima(
            shares, start, min(start + chunk_size, sum(shares))
        )
    assert schedule == list(earliest_deadline_first(shares))


def test_distributed_schedule_matches_sequential_schedule(spark):
    shares = [1, 701, 2, 97, 97, 3, 350, 1, 41, 13, 5]
    schedule = build_schedule(spark, shares, stretch=7).orderBy("turn_slot").collect()
    assert schedule == [
        (*assignment, slot)
        for slot, assignment in enumerate(earliest_deadline_first(shares))
    ]


def test_large_mix_fully_includes_small_sources_and_fills_every_slot(spark):
    block_counts = {
        "hot": 30_000,
        "books": 9_001,
        "code": 9_002,
        "news": 9_003,
        "tiny": 6,
        None: 7,
    }
    doc_sizes = [
        (source, min(n - offset, 500))
        for source, n in block_counts.items()
        for offset in range(0, n, 500)
    ]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, "x" * (2 * n - 1), "en", source)
            for doc_id, (source, n) in enumerate(doc_sizes)
        ],
    )
    quotas = compute_balanced_quotas(
        {source: 2 * n for source, n in block_counts.items()}, 0.8, 2
    )
    n_slots = sum(quotas.values())
    assert quotas == block_counts | {"hot": 18_597}

    selected_segments = (
        build_balanced_mix(docs_df, block_chars=2).filter("selected").collect()
    )
    assert Counter(segment.source for segment in selected_segments) == quotas
    assert sorted(segment.slot for segment in selected_segments) == list(range(n_slots))
    for segment in selected_segments:
        quota = quotas[segment.source]
        assert segment.block < quota and segment.weight == quota / n_slots
        assert segment.block * n_slots // quota == segment.release <= segment.slot
        assert (
            segment.slot
            < segment.deadline
            == -(-(segment.block + 1) * n_slots // quota)
        )


@pytest.mark.parametrize("epochs", [1, 3])
def test_every_prefix_of_mix_matches_target_weights(spark, epochs):
    segments = mix_sources(
        create_documents_df(spark, generate_corpus()),
        SOURCE_WEIGHTS,
        block_chars=64,
        epochs=epochs,
    ).collect()
    selected_segments = [segment for segment in segments if segment.selected]
    assignments = sorted(
        {(segment.slot, segment.source) for segment in selected_segments},
        key=lambda assignment: assignment[0],
    )
    assert [slot for slot, _ in assignments] == list(range(len(assignments)))
    assert all(
        segment.release <= segment.slot < segment.deadline
        for segment in selected_segments
    )

    block_counts = Counter()
    for slot, source in assignments:
        block_counts[source] += 1
        assert all(
            abs(block_counts[source_name] - weight * (slot + 1)) < 1
            for source_name, weight in SOURCE_WEIGHTS.items()
        )

    chars_by_slot = Counter()
    for segment in sorted(
        selected_segments, key=lambda segment: (segment.slot, segment.block_offset)
    ):
        assert segment.block_offset == chars_by_slot[segment.slot]
        chars_by_slot[segment.slot] += segment.end - segment.start
    assert sum(length != 64 for length in chars_by_slot.values()) <= 1
    assert all(segment.selected for segment in segments if segment.source == "books")
    assert not any(
        segment.selected for segment in segments if segment.source == "unwanted"
    )

    chars_by_doc = Counter()
    for segment in segments:
        chars_by_doc[segment.doc_id] += segment.end - segment.start
    assert chars_by_doc == {
        row[0]: (len(row[1]) + 1) * (epochs if row[3] in SOURCE_WEIGHTS else 1)
        for row in generate_corpus()
    }


def test_quotas_downsample_only_large_sources():
    assert compute_balanced_quotas({"a": 10, "b": 20, "c": 300, "d": 670}, 0.5, 10) == {
        "a": 1,
        "b": 2,
        "c": 23,
        "d": 24,
    }
    assert compute_balanced_quotas({"a": 300, "b": 300}, 0.5, 10) == {"a": 30, "b": 30}


def test_weights_are_quantized_to_integer_shares():
    assert quantize_weights({"a": 0.5, "b": 0.25, "c": 0}) == {"a": 2, "b": 1}
    assert quantize_weights({"a": 2 / 3, "b": 1 / 3, "c": 1e-9}) == {
        "a": 6667,
        "b": 3333,
        "c": 1,
    }
    with pytest.raises(ValueError, match="not negative"):
        quantize_weights({"a": -1})


def test_mix_includes_all_edge_case_rows(spark):
    segments = build_balanced_mix(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        keep=1,
    ).collect()
    assert all(segment.selected for segment in segments)
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row[0] for row in make_edge_case_rows())
    assert sum(segment.end - segment.start for segment in segments) == sum(
        len(text or "") + 1 for _, text in make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert build_balanced_mix(create_documents_df(spark, [])).collect() == []
