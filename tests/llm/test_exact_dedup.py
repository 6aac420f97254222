from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from stocktide.llm import exact_dedup
from stocktide.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def compute_expected_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


def test_distinguishes_texts_that_share_most_blocks(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("aAbÉé", k=rng.randint(0, 7))))
        for doc_id in range(900)
    ]
    rows += [(doc_id, "abababab") for doc_id in range(900, 1400)]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, rows), block_bytes=2).drop(
            "identity"
        ),
        compute_expected_duplicates(rows),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_RUN_BITS", 1)
    rows = list(enumerate(["abcd", "cdab", "ab", "abab", "ABCD", "abc", "abcdab"]))
    result_df = find_exact_duplicates(create_documents_df(spark, rows), block_bytes=2)
    assert_rows_equal(result_df.drop("identity"), compute_expected_duplicates(rows))
    assert result_df.select("identity").distinct().count() == 6


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, make_edge_case_rows()[3][1].upper()),
        (9, make_edge_case_rows()[3][1] + "."),
        (1, "No id at all"),
    ]
    result_df = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)), block_bytes=32_768
    )
    assert_rows_equal(result_df.drop("identity"), compute_expected_duplicates(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
