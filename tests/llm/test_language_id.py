from __future__ import annotations

import random

import numpy as np
import pytest

from stocktide.llm.byte_gru import PADDING, ByteGru
from stocktide.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Synthetic languages. The first two use the same letters, so only character order distinguishes them.
SYLLABLES = {
    "ab": ["kat", "mir", "son"],
    "ba": ["tak", "rim", "nos"],
    "el": ["λο", "γα", "τη"],
}


def generate_language_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def generate_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, generate_language_text(rng, language, rng.randint(3, 40)), language)
        for doc_id, language in enumerate([*SYLLABLES] * 60)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_documents_df(
            spark, [*generate_corpus(12), *make_edge_case_rows(), (999, None, "xx")]
        ),
        steps=150,
    )


def test_identifies_languages_of_held_out_texts(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, generate_corpus(13)), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(
        predictions
    )


def test_prediction_uses_full_text_not_only_prefix(spark, model):
    rng = random.Random(14)
    text = f"{generate_language_text(rng, 'ab', 3000)} {generate_language_text(rng, 'ba', 7000)}"
    [row] = identify_languages(create_documents_df(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("ba", pytest.approx(0.7, abs=0.05))


def test_filters_out_other_language_mixed_and_non_alphabetic_texts(spark, model):
    rng = random.Random(15)
    texts = [
        generate_language_text(rng, "ab", 30),
        generate_language_text(rng, "el", 30),
        f"{generate_language_text(rng, 'ab', 30)} {generate_language_text(rng, 'ba', 25)}",
        "12 !",
    ]
    assert_rows_equal(
        filter_by_language(
            create_documents_df(spark, enumerate(texts)), model, ["ab"], 0.8
        ).select("doc_id"),
        [(0,)],
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        model,
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.text) for row in predictions], make_edge_case_rows()
    )
    assert all(
        (row.lang_pred == "und") == (not (row.text or "").strip())
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_model_fitted_without_labels_predicts_undetermined(spark):
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "text")]),
        fit_language_model(create_documents_df(spark, [])),
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weight.astype(float) for weight in ByteGru.random(3, 2, rng).weights)
    )
    windows = rng.integers(0, 4, (6, 5)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0, 1])
    windows[4:, 0] = PADDING

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[:, labels, range(5)])[
            windows != PADDING
        ].mean()

    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weight.shape)
        loss_before = compute_loss()
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
