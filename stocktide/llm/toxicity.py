"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A text's raw score is the total weight of its matches outside exception phrases, divided by the square root of
its smoothed word count. One insult is enough to flag a short text, while a long text needs several.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.columns import evaluate_once
from stocktide.llm.batches import with_arrow_columns
from stocktide.llm.fitting import sample_per_label
from stocktide.llm.folding import normalize_text
from stocktide.llm.frames import text_or_empty
from stocktide.sources.scratch import materialize, scratch_scope

TOXIC_SCORE_THRESHOLD = 0.7
# Seed lexicon of English insults, and harmless phrases that contain one.
DEFAULT_TERMS = {
    **dict.fromkeys(
        (
            "asshole*",
            "bastard*",
            "bitch*",
            "fuck*",
            "idiot*",
            "imbecile*",
            "moron*",
            "scum*",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("dumb", "go to hell", "kill yourself", "loser*", "shut up", "stupid*"), 0.75
    ),
    **dict.fromkeys(("garbage", "jerk", "trash"), 0.5),
}
DEFAULT_EXCEPTIONS = (
    *(
        "dumb luck",
        "dumb waiter",
        "garbage bag*",
        "garbage collect*",
        "garbage truck*",
        "idiot proof",
    ),
    *(
        "jerk chicken",
        "pond scum",
        "soap scum",
        "trash bag*",
        "trash bin*",
        "trash can",
        "trash cans",
    ),
)

_PIVOT_WORDS = 20
_STEEPNESS = 3
_WEIGHT_STEPS = (0.0, 0.25, 0.5, 0.75, 1.0)
_STEM_LETTERS, _LONGEST_TERM = (3, 8), 40


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term or exception that ends in ``*`` is matched as a prefix.

    A raw score equal to ``threshold`` maps to a final score of ``TOXIC_SCORE_THRESHOLD``.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.12

    def matches(self, text: str) -> tuple[int, Counter[int]]:
        """Return the word count of ``text`` and match counts by term index, excluding matches inside exceptions."""
        normalized = normalize_text(text)
        hits = self._automaton.iter(f" {normalized} ") if len(self._automaton) else ()
        spans = [
            (end - length + 1, end + is_prefix, term_id)
            for end, (length, is_prefix, term_id) in hits
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in spans if term_id is None
        )
        max_exception_ends = [0, *accumulate((end for _, end in exception_spans), max)]
        term_ids = [
            term_id
            for start, end, term_id in spans
            if max_exception_ends[bisect_right(exception_spans, (start, math.inf))]
            < end
        ]
        return normalized.count(" ") + bool(normalized), Counter(term_ids)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(self.weights),
            *((None, phrase) for phrase in self.exceptions),
        ]:
            is_prefix = phrase.endswith("*")
            pattern = f" {normalize_text(phrase)}{'' if is_prefix else ' '}"
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), is_prefix, term_id))
        automaton.make_automaton()
        return automaton


DEFAULT_LEXICON = Lexicon(DEFAULT_TERMS, DEFAULT_EXCEPTIONS)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``terms``, based only on each document's full text.

    Null or empty texts score 0. Returns one row per input row, including duplicates and rows with a null id,
    so empty input returns no rows. Columns with the same name as an output column are overwritten.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        n_words, matches = zip(*map(lexicon.matches, texts.to_pylist()), strict=True)
        weighted_sums = np.array(
            [
                sum(weights[term_id] * count for term_id, count in term_counts.items())
                for term_counts in matches
            ]
        )
        raw_scores = weighted_sums * _length_norm(np.array(n_words))
        odds = (
            (raw_scores / lexicon.threshold) ** _STEEPNESS
            * TOXIC_SCORE_THRESHOLD
            / (1 - TOXIC_SCORE_THRESHOLD)
        )
        return odds / (1 + odds), [
            sorted(terms[term_id] for term_id in term_counts) for term_counts in matches
        ]

    return with_arrow_columns(
        docs, score_batch, "score double, terms array<string>", text_or_empty()
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial_lexicon: Lexicon = DEFAULT_LEXICON,
    docs_per_label: int = 3000,
    n_candidates: int = 3000,
) -> Lexicon:
    """Extend and reweight ``initial_lexicon`` on a sample of about ``docs_per_label`` documents per class.

    ``labels`` has ``doc_id`` and ``toxic`` columns. The ``n_candidates`` words and stems most associated with toxic
    texts are evaluated, and each is added only if it helps on texts that the current terms miss. Null labels and ids
    are ignored, texts are deduplicated, an id with several texts uses the first in sort order, and conflicting labels
    resolve to toxic. Returns ``initial_lexicon`` unless the sample contains both classes.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    sampled_labels = sample_per_label(
        valid_labels.withColumn("draw", F.xxhash64("doc_id")),
        docs_per_label,
        max_labels=2,
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    with scratch_scope():
        sample = materialize(
            _drop_near_duplicates(texts.selectExpr("text", "label = 1 AS toxic")),
            "labelled-texts",
        )
        candidate_lexicon = replace(
            initial_lexicon,
            weights=_add_candidate_terms(initial_lexicon.weights, sample, n_candidates),
        )
        match_counts = _count_matches(sample, candidate_lexicon).toArrow()
    is_toxic = match_counts["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return initial_lexicon

    hits = match_counts["hits"].combine_chunks()
    row_indices = hits.value_parent_indices().to_numpy()
    term_ids = hits.flatten().field("term").to_numpy()
    term_freqs = (
        hits.flatten().field("times").to_numpy()
        * _length_norm(match_counts["n_words"].to_numpy())[row_indices]
    )
    weights = _fit_weights(
        candidate_lexicon.weights,
        is_toxic,
        row_indices,
        term_ids,
        term_freqs / initial_lexicon.threshold,
    )
    raw_scores = np.bincount(row_indices, term_freqs * weights[term_ids], len(is_toxic))
    fitted_weights = {
        term: weight
        for term, weight in zip(
            candidate_lexicon.weights, weights.tolist(), strict=True
        )
        if weight
    }
    return Lexicon(
        fitted_weights,
        initial_lexicon.exceptions,
        _tune_threshold(raw_scores, is_toxic, initial_lexicon.threshold),
    )


def _length_norm(n_words: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(n_words + _PIVOT_WORDS)


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so that duplicates of a toxic text don't make all its words look toxic."""
    shingles = "transform(words, (word, place) -> xxhash64(slice(words, place + 1, 5)))"
    tokenized = texts.select("*", evaluate_once(F.split("text", r"\s+")).alias("words"))
    return tokenized.groupBy("toxic", F.expr(f"array_min({shingles})")).agg(
        F.min("text").alias("text")
    )["text", "toxic"]


def _add_candidate_terms(
    weights: Mapping[str, float], sample: DataFrame, n_candidates: int
) -> dict[str, float]:
    """Return ``weights`` plus, at weight 0, the words and stems with the highest smoothed toxic-to-clean ratio."""

    def extract_distinct_words(texts: pa.Array) -> list[list[list[str]]]:
        return [[list(set(normalize_text(text).split())) for text in texts.to_pylist()]]

    words = with_arrow_columns(
        sample, extract_distinct_words, "words array<string>", F.col("text")
    )
    doc_freqs = (
        words.selectExpr("toxic", "explode(words) AS word")
        .filter(F.length("word") <= _LONGEST_TERM)
        .groupBy("word")
        .agg(
            F.expr("count_if(toxic) AS in_toxic"),
            F.expr("count_if(NOT toxic) AS in_clean"),
        )
    )
    stems = f"transform(filter(sequence{_STEM_LETTERS}, n -> n <= length(word)), n -> left(word, n) || '*')"
    term_ratios = (
        doc_freqs.withColumn("term", F.expr(f"explode(array_append({stems}, word))"))
        .groupBy("term")
        .agg(F.expr("sum(in_toxic) / (sum(in_clean) + 2) AS lean"))
        .filter("lean >= 1")
    )
    new_terms = {
        row.term
        for row in term_ratios.orderBy(F.desc("lean"), "term")
        .limit(n_candidates)
        .collect()
    } - weights.keys()
    # Fitting breaks ties by position, so sort the most specific terms first.
    return {
        **weights,
        **dict.fromkeys(
            sorted(new_terms, key=lambda term: (term.endswith("*"), -len(term), term)),
            0.0,
        ),
    }


def _count_matches(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    def match_batch(texts: pa.Array) -> tuple:
        n_words, matches = zip(*map(lexicon.matches, texts.to_pylist()), strict=True)
        return n_words, [list(term_counts.items()) for term_counts in matches]

    schema = "n_words bigint, hits array<struct<term: int, times: int>>"
    return with_arrow_columns(sample, match_batch, schema, F.col("text")).drop("text")


def _fit_weights(
    initial_weights: Mapping[str, float],
    is_toxic: np.ndarray,
    row_indices: np.ndarray,
    term_ids: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Fit term weights by greedy coordinate descent.

    ``term_freqs[i]`` is the length-normalized count of term ``term_ids[i]`` in text ``row_indices[i]``,
    divided by the lexicon's threshold.
    """

    def compute_loss(scores: np.ndarray) -> np.ndarray:
        # Both branches saturate, so high-scoring toxic texts attract no more terms and label noise has little effect.
        return np.where(
            is_toxic[row_indices], np.exp(-scores / 2), -np.exp(-(scores**3))
        )

    terms = list(initial_weights)
    weights = np.array(list(initial_weights.values()), float)
    n_overlaps = sum(
        (
            _overlapping_terms_mask(terms, term_id)
            for term_id in np.flatnonzero(weights)
        ),
        np.zeros(len(terms), int),
    )
    min_gain = 0.45 + 0.001 * is_toxic.sum()
    while len(term_ids):
        scores = np.bincount(
            row_indices, term_freqs * weights[term_ids], len(is_toxic)
        )[row_indices]
        current_loss = compute_loss(scores)
        loss_reductions = [
            current_loss
            - compute_loss(scores + term_freqs * (step - weights[term_ids]))
            for step in _WEIGHT_STEPS
        ]
        gains = np.array(
            [
                np.bincount(term_ids, reduction, len(terms))
                for reduction in loss_reductions
            ]
        ).round(9)
        # A new term must exceed the minimum gain and must not overlap with an already selected term.
        gains -= np.where(weights > 0, 0.01, np.where(n_overlaps > 0, np.inf, min_gain))
        step, term_id = np.unravel_index(gains.argmax(), gains.shape)
        if gains[step, term_id] <= 0:
            break
        n_overlaps += _overlapping_terms_mask(terms, term_id) * (
            int(step > 0) - int(weights[term_id] > 0)
        )
        weights[term_id] = _WEIGHT_STEPS[step]
    return weights


def _overlapping_terms_mask(terms: list[str], term_id: int) -> np.ndarray:
    def is_stem_of(stem: str, other: str) -> bool:
        return stem != other and stem.endswith("*") and other.startswith(stem[:-1])

    return np.array(
        [
            is_stem_of(terms[term_id], term) or is_stem_of(term, terms[term_id])
            for term in terms
        ]
    )


def _tune_threshold(
    raw_scores: np.ndarray, is_toxic: np.ndarray, default: float
) -> float:
    """Return the threshold that minimizes errors, plus a penalty of three per doubling or halving of ``default``."""
    log2_factors = np.linspace(-2, 2, 41)
    errors = (
        (raw_scores[:, None] >= default * 2**log2_factors) != is_toxic[:, None]
    ).sum(0)
    return float(
        default * 2 ** log2_factors[np.argmin(errors + 3 * np.abs(log2_factors))]
    )
