from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from stocktide.llm import queries, sql
from stocktide.llm.tables import load_corpus_table
from tests.llm.support import assert_matches_corpus_sql, find_reference_pii_spans
from tests.support import get_sample_dir

REFERENCE_SQL_BY_QUERY = {
    queries.backoff_scores: sql.BACKOFF_SCORES,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.similarity_classes: sql.SIMILARITY_CLASSES,
    queries.exact_copies: sql.EXACT_DUPLICATES,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_corpus_sql(
        query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query]
    )


def test_identifies_languages_of_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        load_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions_df.collect() if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_detects_held_out_toxic_documents(spark):
    # The smaller samples have too few held-out toxic documents to measure an error rate.
    data_dir = get_sample_dir("sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        load_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in predictions_df.collect() if row.held_out
    )
    assert confusion_matrix[1, 1] >= 9 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_known_format_pii_spans_match_brute_force(spark):
    data_dir = get_sample_dir("sf0.01")
    spans_df = queries.personal_data_spans(spark, data_dir).join(
        load_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    for row in spans_df.collect():
        expected_spans = find_reference_pii_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        )
