"""Tests for toxicity scoring. All insults and their obfuscated spellings are synthetic."""

from __future__ import annotations

import random

import pytest

from stocktide.llm.folding import normalize_text
from stocktide.llm.toxicity import (
    DEFAULT_LEXICON,
    TOXIC_SCORE_THRESHOLD,
    Lexicon,
    fit_lexicon,
    score_toxicity,
)
from stocktide.sources.tables import create_small_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("You 1D10T!!", "you idiot"),
        ("іdіοt", "idiot"),
        ("ｉｄ​ｉｏｔ—𝐫𝐞𝐚𝐥𝐥𝐲", "idiot really"),
        ("$tup!d l0$3r$$$", "stupid loser"),
        ("Café, 455 @ 10", "café 455 10"),
    ],
)
def test_normalizes_obfuscated_words_and_preserves_numbers(written, plain):
    assert normalize_text(written) == plain


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("trash trash, TRASH", {0: 3}),
        ("trashy ashtray", {}),
        ("a trash can is trash", {0: 1}),
        ("idiots make it idiot-proofed", {1: 1}),
        ("go\n  away", {2: 1}),
    ],
)
def test_terms_match_whole_words_outside_exceptions(text, counts):
    assert (
        Lexicon(
            {"trash": 1, "idiot*": 1, "go away": 1}, ("trash can", "idiot proof*")
        ).matches(text)[1]
        == counts
    )


def test_score_is_length_normalized_and_position_independent(spark):
    texts = [
        "you idiot",
        "word " * 3000 + "idiot",
        "idiot" + " word" * 3000,
        "word " * 3000 + "idiot " * 30,
        "fine",
    ]
    short_score, late_score, early_score, repeated_score, clean_score = (
        row.score
        for row in sorted(
            score_toxicity(create_documents_df(spark, enumerate(texts))).collect()
        )
    )
    assert (
        0
        == clean_score
        < late_score
        == early_score
        < TOXIC_SCORE_THRESHOLD
        < min(short_score, repeated_score)
    )


def test_learned_stem_detects_unseen_insults_in_held_out_texts(spark):
    rng = random.Random(16)

    def generate_word() -> str:
        return "".join(
            rng.choices(["ba", "de", "ki", "lo", "mu", "ra", "zo"], k=rng.randint(1, 4))
        )

    def generate_document(n_insults: int) -> str:
        return " ".join(
            [
                *(generate_word() for _ in range(80)),
                *(f"grub{generate_word()}" for _ in range(n_insults)),
            ]
        )

    rows = [(doc_id, generate_document(3 * (doc_id % 5 == 0))) for doc_id in range(400)]
    # Near-duplicates of one toxic document must not cause its benign words to be learned as toxic.
    rows += [(1000 + 5 * i, f"{rows[0][1]} {generate_word()}") for i in range(30)]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if not 200 <= doc_id < 400
    ]
    lexicon = fit_lexicon(
        create_documents_df(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    scored_rows = score_toxicity(
        create_documents_df(spark, rows[200:400]), lexicon
    ).collect()
    assert lexicon.weights.keys() - DEFAULT_LEXICON.weights.keys() == {"grub*"}
    assert all(
        (row.score >= TOXIC_SCORE_THRESHOLD) == (row.doc_id % 5 == 0)
        for row in scored_rows
    )


def test_texts_sharing_a_doc_id_count_as_one_training_example(spark):
    docs_df = create_documents_df(
        spark, [(0, "fine"), *((1, f"weather report {i}") for i in range(200))]
    )
    assert (
        fit_lexicon(
            docs_df, create_small_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
        ).weights
        == DEFAULT_LEXICON.weights
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(-1, 1), (-2, 0), (-4, 0), (-5, 1), (-5, 0), (-6, None), (None, 1), (77, 1)]],
)
def test_handles_edge_case_rows(spark, labels):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    scores_df = score_toxicity(
        docs_df, fit_lexicon(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    )
    assert_rows_equal(
        scores_df.select("doc_id", "score"),
        [(doc_id, 0.0) for doc_id, _ in make_edge_case_rows()],
    )


def test_empty_input_returns_no_rows(spark):
    assert score_toxicity(create_documents_df(spark, []), Lexicon({})).collect() == []
