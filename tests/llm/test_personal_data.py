"""Tests for PII detection and redaction. All addresses, numbers and codes are synthetic."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocktide.llm.identifiers import find_mentions
from stocktide.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_spans,
)
from stocktide.sources.tables import create_small_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    find_reference_pii_spans,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    "a",
    "é",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "256",
    "0255",
    "1.2.3",
    "5550100",
    "4111 1111 11111111",
]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_mentions_match_reference_patterns(text):
    assert [
        mention[:3] for mention in find_mentions(text) if mention.kind
    ] == find_reference_pii_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "7.", "a.", "+1 ", "a@", "a-"):
        find_mentions(fragment * 100_000 + "@")
    assert time.process_time() - start_time < 30


def test_bootstrap_discovers_identifiers_two_hops_from_seeds(spark):
    local_numbers = [f"555-01{i:02d}" for i in range(8)]
    texts = [f"Please ring me on +1 202 555 02{i:02d}" for i in range(60)]
    texts += [f"So ring me on {number}" for number in local_numbers] + [
        f"Fax: {number}" for number in local_numbers
    ]
    texts += [f"Fax: +1 202 555 03{i:02d}" for i in range(6)]
    texts += [
        "Fax: 555-0999",
        "Invoice 555-0888 is due on 2025-01-06",
        "version 10.2.1",
    ]
    texts += [
        f"It was sold on 2024-02-{day:02d}\nand on 2024-03-{day:02d}"
        for day in range(1, 29)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    result_rows = find_personal_data(docs_df).join(docs_df, "doc_id").collect()
    discovered = {
        (span.kind, row.text[span.start : span.end])
        for row in result_rows
        for span in row.spans
        if span.discovered
    }
    assert discovered == {("phone", number) for number in [*local_numbers, "555-0999"]}


def get_bootstrap_confidences(
    spark, values_by_pattern: dict[str, list[str]], seeds: list[str]
) -> dict[str, float]:
    rows = [
        (value, [pattern])
        for pattern, values in values_by_pattern.items()
        for value in values
    ]
    mentions_df = create_small_df(spark, rows, "value string, patterns array<string>")
    seeds_df = create_small_df(
        spark, [(seed, "phone") for seed in seeds], "value string, kind string"
    )
    return {
        row.value: row.confidence
        for row in BootstrapConfig().discover(mentions_df, seeds_df).collect()
    }


def test_bootstrap_propagates_through_chain_of_six_patterns(spark):
    # With five seeds, each pattern stays just below the reliability threshold until the preceding link is discovered.
    seeds = [f"seed-{i}" for i in range(5)]
    links = [f"link-{i}" for i in range(7)]
    values_by_pattern = {
        f"step {step}": [*seeds, *links[step : step + 2]] for step in range(6)
    }
    assert get_bootstrap_confidences(
        spark, values_by_pattern, [*seeds, links[0]]
    ).keys() == {*seeds, *links}


def test_confidence_updates_alone_can_make_a_pattern_reliable(spark):
    seeds = [f"seed-{i}" for i in range(60)]
    one_hop_values = [f"near-{i}" for i in range(8)]
    confidences = get_bootstrap_confidences(
        spark, {"ring": seeds + one_hop_values, "fax": [*one_hop_values, "far"]}, seeds
    )
    fixed_point = 0.95 * 60 / (70 - 0.95 * 8)
    assert confidences.keys() == {*seeds, *one_hop_values, "far"}
    assert confidences["near-0"] == pytest.approx(fixed_point, abs=1e-8)
    assert confidences["far"] == pytest.approx(
        0.95 * 8 * fixed_point / (11 - 0.95), abs=1e-8
    )


def test_rejects_bootstrap_config_that_could_diverge():
    with pytest.raises(ValueError, match="damping"):
        BootstrapConfig(damping=1.5)


def test_custom_seeds_add_new_pii_kind_and_spans_are_redacted(spark):
    rows = [
        (
            doc_id,
            f"Für customer no: C-{doc_id:05d}, a@example.com or 10.0.0.1@example.com",
        )
        for doc_id in range(12)
    ]
    seeds_df = create_small_df(
        spark,
        [(f"C-{i:05d}", "customer") for i in range(10)],
        "value string, kind string",
    )
    spans_df = find_personal_data(create_documents_df(spark, rows), seeds_df).join(
        create_documents_df(spark, rows), "doc_id"
    )
    assert [span.kind for span in spans_df.filter("doc_id = 11").first().spans] == [
        "email",
        "email",
        "ip",
        "customer",
    ]
    redacted_df = spans_df.select(
        redact_spans(F.col("text"), F.col("spans"))
    ).distinct()
    assert_rows_equal(
        redacted_df, [("Für customer no: <customer>, <email> or <email>",)]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *[(None, f"{make_edge_case_rows()[3][1]} a@example.com")] * 2,
    ]
    spans_df = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(
        spans_df.select("doc_id", F.size("spans")),
        [(doc_id, (text or "").count("@")) for doc_id, text in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
