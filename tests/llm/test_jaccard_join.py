from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.jaccard_join import JaccardJoin
from stocktide.llm.sparse_product import overlap_counts
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SMALL_BLOCK_OPTIONS = {"counting_bytes": 8000, "block_rows": 6}


def compute_expected_clusters(
    rows: list[tuple], shingle_size: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_percent * len(shingle_sets[i] | shingle_sets[j]):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            for index in (merged := clusters[i] | clusters[j]):
                clusters[index] = merged
    min_doc_ids = [
        min({rows[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingles), *cluster_fields)
        for row, shingles, *cluster_fields in zip(
            rows, shingle_sets, min_doc_ids, link_counts, strict=True
        )
    ]


def generate_corpus() -> list[tuple]:
    """Generate near-duplicates (a large cluster and a long chain), exact duplicates and texts sharing only boilerplate."""
    rng = random.Random(9)

    def mutate(text: str) -> str:
        words = text.split()
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        return " ".join(words[rng.randrange(3) :])

    original = generate_text(rng, 110)
    footer = generate_text(rng, 20)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate(chain[-1]))
    texts_with_footer = [
        f"{generate_text(rng, rng.randint(0, 50))} {footer}" for _ in range(40)
    ]
    variants = [
        *(mutate(original) for _ in range(40)),
        *(mutate(mutate(mutate(original))) for _ in range(25)),
    ]
    texts = [
        original,
        *variants,
        *chain,
        *texts_with_footer,
        *map(mutate, texts_with_footer),
        *[texts_with_footer[0].upper()] * 30,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_clusters_and_link_counts_match_brute_force(spark, width, percent):
    clusters_df = JaccardJoin(width, percent, **SMALL_BLOCK_OPTIONS).classes(
        create_documents_df(spark, generate_corpus())
    )
    assert_rows_equal(
        clusters_df, compute_expected_clusters(generate_corpus(), width, percent)
    )


def test_deduplicate_keeps_one_document_per_cluster_when_skipping_connected_blocks(
    spark,
):
    deduplicated_df = JaccardJoin(**SMALL_BLOCK_OPTIONS).deduplicate(
        create_documents_df(spark, generate_corpus())
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(row[2],) for row in compute_expected_clusters(generate_corpus())},
    )


def test_templated_texts_below_threshold_are_pruned_before_matrix_multiplication(spark):
    class AssertNoCandidatesJoin(JaccardJoin):
        def _multiply(self, rows_df, families_df, candidates_df):
            assert candidates_df.isEmpty()
            return super()._multiply(rows_df, families_df, candidates_df)

    template = generate_text(random.Random(1), 89)
    rows = [
        (doc_id, template + "".join(f" own{doc_id}x{i}" for i in range(15)))
        for doc_id in range(300)
    ]
    assert (
        AssertNoCandidatesJoin()
        .classes(create_documents_df(spark, rows))
        .filter("n_links > 0")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c d e f g h"),
        (2, "A b c\td e f g h i"),
        (3, "a b c d e f g"),
        (4, "NO id  at all"),
    ]
    rows.append((5, f"{make_edge_case_rows()[3][1]} and a little more"))
    assert (2, 5, 1, 1) in compute_expected_clusters(rows)
    assert_rows_equal(
        JaccardJoin().classes(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        compute_expected_clusters(rows),
    )


def test_deduplicate_removes_duplicate_rows_and_keeps_blank_documents(spark):
    deduplicated_df = JaccardJoin().deduplicate(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "node"),
        {(*row, "extra") for row in make_edge_case_rows()},
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(create_documents_df(spark, [])).collect() == []


def test_overlap_counts_sum_sparse_and_dense_columns():
    rng = random.Random(10)
    shingle_sets = [
        {*rng.sample(range(8), 4), *rng.sample(range(-3000, 0), 30)} for _ in range(200)
    ]
    left_mask = np.arange(len(shingle_sets)) % 3 == 0
    expected = [
        [len(shingle_sets[i] & shingle_sets[j]) for j in np.flatnonzero(~left_mask)]
        for i in np.flatnonzero(left_mask)
    ]
    assert (
        overlap_counts(
            pa.array(map(list, shingle_sets)), left_mask, ~left_mask
        ).tolist()
        == expected
    )
