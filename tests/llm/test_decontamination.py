from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.llm.decontamination import (
    remove_benchmark_passages,
    find_benchmark_passages,
)
from stocktide.llm.fm_index import FmIndex, build_suffix_array
from stocktide.llm.tables import CORPUS_SCHEMAS
from stocktide.sources.tables import create_small_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan


def create_benchmark_df(spark, items: list[tuple]):
    return create_small_df(spark, items, CORPUS_SCHEMAS["benchmark"])


def summary(matches_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_hit, ",".join(row["items"]))
        for row in matches_df.collect()
    ]


def compute_expected_overlap(
    rows: list[tuple], items: list[tuple], window_words: int
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(item_text))
            for item_id, item_text in items
            if tokenize(item_text)
        ):
            length = min(window_words, len(item_words))
            windows = {
                tuple(item_words[start : start + length])
                for start in range(len(item_words) - length + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + length]) in windows:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                ",".join(sorted(map(str, matched_item_ids - {None}))),
            )
        )
    return expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=3, max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_every_occurrence(symbols, phrase):
    text = [*symbols, 3, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FmIndex(np.array(text))
    [first], [count] = index.search(
        np.array(phrase), np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "benchmark_bytes", [10**6, 200], ids=["one part", "several parts"]
)
def test_overlap_across_shards_matches_brute_force(spark, benchmark_bytes):
    rng = random.Random(11)
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 60), vocabulary=6))
        for doc_id in range(150)
    ]
    items = [
        (item_id, generate_text(rng, rng.randint(2, 12), vocabulary=7).upper())
        for item_id in range(25)
    ]
    matches_df = find_benchmark_passages(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        4,
        700,
        benchmark_bytes,
    )
    assert_rows_equal(summary(matches_df), compute_expected_overlap(rows, items, 4))


def test_overlapping_windows_are_removed_as_one_span(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "Über 😀: One, two; THREE four. Kept é two three four"),
            (2, "clean"),
            (3, None),
        ],
    )
    matches_df = find_benchmark_passages(
        docs_df, create_benchmark_df(spark, [(7, "one two three four")]), window_words=3
    )
    assert [tuple(span) for span in matches_df.filter("doc_id = 1").first().spans] == [
        (2, 6, 8, 28),
        (8, 11, 37, 51),
    ]
    assert_rows_equal(
        remove_benchmark_passages(matches_df).select("doc_id", "text"),
        [(1, "Über 😀: . Kept é "), (2, "clean"), (3, None)],
    )
    assert "Exchange" not in get_final_plan(matches_df)


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = create_documents_df(spark, [(1, "one two"), (2, "three four")]).coalesce(
        1
    )
    assert (
        find_benchmark_passages(docs_df, create_benchmark_df(spark, [(7, "two three")]))
        .filter("n_hit > 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "items",
    [
        [],
        [
            (1, None),
            (2, "?!"),
            (None, "one id"),
            (10, "same row"),
            (10, "same row"),
            (9, "the same"),
            (3, "w1 w2"),
        ],
    ],
)
def test_handles_edge_case_rows(spark, items):
    matches_df = find_benchmark_passages(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        create_benchmark_df(spark, items),
        10,
        20,
    )
    assert_rows_equal(
        summary(matches_df), compute_expected_overlap(make_edge_case_rows(), items, 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_benchmark_passages(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "any")])
        ).collect()
        == []
    )
