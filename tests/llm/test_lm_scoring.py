from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from stocktide.llm import count_tables
from stocktide.llm.lm_scoring import compute_stupid_backoff_scores
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan


def tokenize_with_padding(text: str | None, order: int) -> list:
    return [None] * order + re.findall(
        rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()
    )


def count_ngrams(text: str | None, order: int) -> Counter:
    words = tokenize_with_padding(text, order)
    ends = range(order, len(words) + 1)
    counts = Counter(
        tuple(words[end - length : end])
        for end in ends
        for length in range(1, order + 1)
    )
    return counts + Counter({(): len(words) - order})


def compute_expected_scores(
    rows: list[tuple], reference_rows: list[tuple] | None, order: int
) -> list[tuple]:
    total_counts = Counter()
    for _, text in reference_rows or rows:
        total_counts.update(count_ngrams(text, order))

    def score_ngram(ngram: tuple, excluded_counts: Counter) -> float:
        count = total_counts[ngram] - excluded_counts[ngram]
        context_count = total_counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
        if len(ngram) == 1:
            return max(count, 1) / max(context_count, 1)
        return (
            count / context_count
            if count
            else 0.4 * score_ngram(ngram[1:], excluded_counts)
        )

    expected = []
    for doc_id, text in rows:
        words, excluded_counts = tokenize_with_padding(text, order), (
            Counter() if reference_rows else count_ngrams(text, order)
        )
        ngrams = [
            tuple(words[end - order : end]) for end in range(order + 1, len(words) + 1)
        ]
        expected.append(
            (
                doc_id,
                len(ngrams),
                math.fsum(
                    math.log10(score_ngram(ngram, excluded_counts)) for ngram in ngrams
                ),
            )
        )
    return expected


def generate_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(0, 40), rng.choice([6, 300])))
        for doc_id in range(80)
    ]


def test_scores_match_hand_computed_example(spark):
    reference_df = create_documents_df(spark, [(1, "a b c"), (2, "A b, d")])
    [row] = compute_stupid_backoff_scores(
        create_documents_df(spark, [(3, "a b c b d x")]), reference_df
    ).collect()
    word_scores = [1, 1, 1 / 2, 0.16 * 2 / 6, 0.4 * 1 / 2, 0.16 / 6]
    assert (row.n_words, row.n_backed_off, row.n_unknown) == (6, 3, 1)
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert row.perplexity == pytest.approx(math.prod(word_scores) ** (-1 / 6))


@pytest.mark.parametrize(
    ("order", "other"), [(1, None), (3, None), (4, generate_corpus(6))]
)
def test_scores_across_blocks_match_brute_force(spark, order, other):
    reference_df = other and create_documents_df(spark, other)
    scores_df = compute_stupid_backoff_scores(
        create_documents_df(spark, generate_corpus(5)),
        reference_df,
        order,
        block_bytes=900,
    )
    assert_rows_equal(
        scores_df.select("doc_id", "n_words", "log10_score"),
        compute_expected_scores(generate_corpus(5), other, order),
    )


def test_three_stage_count_fan_out_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(count_tables, "MAX_FAN_OUT", 3)
    scores_df = compute_stupid_backoff_scores(
        create_documents_df(spark, generate_corpus(5)), block_bytes=400
    )
    assert_rows_equal(
        scores_df.select("doc_id", "n_words", "log10_score"),
        compute_expected_scores(generate_corpus(5), None, 3),
    )
    assert get_final_plan(scores_df).count("FlatMapCoGroupsInArrow") == 3


@pytest.mark.parametrize(
    "other", [None, generate_corpus(5)[:9] * 3 + generate_corpus(6)]
)
def test_counts_every_duplicate_in_skewed_input(spark, other):
    rows = (
        generate_corpus(5)
        + [(None, "w1 w2 w3 w1 w2")] * 40
        + [(900, generate_corpus(5)[0][1])]
    )
    scores_df = compute_stupid_backoff_scores(
        create_documents_df(spark, rows),
        other and create_documents_df(spark, other),
        block_bytes=900,
    )
    assert_rows_equal(
        scores_df.select("doc_id", "n_words", "log10_score"),
        compute_expected_scores(rows, other, 3),
    )


def test_partitioning_aggregates_duplicate_texts_into_one_row(spark):
    docs_df = create_documents_df(
        spark, [(1, "alone"), *[(None, "again")] * 50]
    ).selectExpr("text", "1 AS copies")
    blocks_df, _ = count_tables.partition_distinct_texts(docs_df, 100, copies="sum")
    assert_rows_equal(blocks_df.select("text", "copies"), [("alone", 1), ("again", 50)])


def test_handles_edge_case_rows(spark):
    scored_rows = compute_stupid_backoff_scores(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        block_bytes=20_000,
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.n_words, row.log10_score) for row in scored_rows],
        compute_expected_scores(make_edge_case_rows(), None, 3),
    )
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scored_rows)


def test_empty_input_returns_no_rows(spark):
    assert compute_stupid_backoff_scores(create_documents_df(spark, [])).collect() == []


def test_text_shuffle_is_reused(spark):
    assert "ReusedExchange" in get_final_plan(
        compute_stupid_backoff_scores(
            create_documents_df(spark, generate_corpus(5)), block_bytes=900
        )
    )
