"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive windows so that windows from many texts can be batched together. The network
classifies every byte, and a document's probabilities are the mean over all of its bytes.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import with_arrow_columns
from stocktide.llm.byte_gru import PADDING, ByteGru
from stocktide.llm.fitting import AdamOptimizer, sample_per_label
from stocktide.llm.frames import text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 64
_EXCERPT_CHARS = 1024
_TRAINING_WINDOWS, _PREDICTION_WINDOWS = 64, 384


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled probabilities with shape (text, language). Empty texts get all zeros."""
        encoded_texts = _lower_case_bytes(texts)
        window_counts = [-(-len(text) // WINDOW_BYTES) for text in encoded_texts]
        windows = _to_byte_windows(encoded_texts, window_counts)
        text_idx = np.repeat(np.arange(len(encoded_texts)), window_counts)
        sums = np.zeros((len(encoded_texts), len(self.languages)))
        for start in range(0, len(text_idx), _PREDICTION_WINDOWS):
            batch = slice(start, start + _PREDICTION_WINDOWS)
            byte_probs = self.network.probabilities(windows[:, batch])
            byte_probs *= np.ascontiguousarray(windows[:, None, batch] != PADDING)
            np.add.at(sums, text_idx[batch], byte_probs.sum(0, dtype=np.float64).T)
        return sums / np.maximum([[len(text)] for text in encoded_texts], 1)


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    max_languages: int = 200,
    n_units: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample of ``text`` and ``lang``. Increase ``n_units`` and ``steps`` if there are many languages.

    Samples one random excerpt from each of about ``docs_per_language`` documents, for up to ``max_languages`` languages.
    Rows with no language or no letters are dropped. If no rows remain, the model only predicts ``und``.
    """
    start_sql = (
        f"CAST(pmod(draw, greatest(length(text) - {_EXCERPT_CHARS}, 0) + 1) AS int) + 1"
    )
    candidates = docs.filter(_has_letter()).selectExpr(
        "lang AS label", "text", f"xxhash64({seed}, doc_id, text) AS draw"
    )
    excerpt = F.expr(f"substr(text, {start_sql}, {_EXCERPT_CHARS})")
    excerpts = sample_per_label(
        candidates.withColumn("text", excerpt), docs_per_language, max_languages
    )
    sample = excerpts.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])

    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.random(n_units, max(len(languages), 1), rng)
    if len(languages) > 1:
        _train(network, _lower_case_bytes(sample["text"]), labels, steps, rng)
    return LanguageModel(tuple(languages.tolist()) or (UNDETERMINED,), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based solely on the full text.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that sorts first.
    Returns one row per input row, including duplicates and rows with a null id, and no rows for empty input.
    Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    languages = np.array(model.languages, object)

    def predict(texts: pa.Array, has_letter: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        probs = model.pooled_probabilities(texts)
        predicted = np.where(
            has_letter.to_numpy(zero_copy_only=False),
            languages[probs.argmax(1)],
            UNDETERMINED,
        )
        return predicted, np.where(
            predicted == UNDETERMINED, 0, probs.max(1).clip(max=1)
        )

    return with_arrow_columns(
        docs, predict, "lang_pred string, score double", text_or_empty(), _has_letter()
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return ``identify_languages`` rows in ``languages`` (default: all known) that score at least ``min_score``."""
    allowed = [
        language
        for language in (model.languages if languages is None else languages)
        if language != UNDETERMINED
    ]
    return identify_languages(docs, model).filter(
        F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    )


def _train(
    network: ByteGru,
    excerpts: list[bytes],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    optimizer = AdamOptimizer(network.weights, 0.03, steps)
    lengths = np.array([len(excerpt) for excerpt in excerpts])
    for _ in range(steps):
        batch_idx = rng.integers(len(excerpts), size=_TRAINING_WINDOWS)
        # Truncate some windows to mimic short texts and the final window of long ones.
        widths = np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, len(batch_idx)), WINDOW_BYTES
        )
        starts = rng.integers(np.maximum(lengths[batch_idx] - widths, 0) + 1)
        windows = [
            excerpts[row][start : start + width]
            for row, start, width in zip(batch_idx, starts, widths, strict=True)
        ]
        optimizer.descend(
            network.gradients(
                _to_byte_windows(windows, [1] * len(windows)), labels[batch_idx]
            )
        )


def _to_byte_windows(texts: list[bytes], window_counts: list[int]) -> np.ndarray:
    padded = (
        text.ljust(count * WINDOW_BYTES, bytes([PADDING]))
        for text, count in zip(texts, window_counts, strict=True)
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES).T


def _lower_case_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [text.lower() for text in texts.cast(pa.large_binary()).to_pylist()]


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
