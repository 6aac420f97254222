"""Stupid-backoff scores (Brants et al., "Large Language Models in Machine Translation", 2007).

A word's score is ``count(context word) / count(context)`` for the longest context in which it was observed,
multiplied by a constant backoff factor for each context word dropped. The counts are hash-partitioned tables over
the whole corpus, joined to the documents' n-grams (see ``count_tables``), so no full model is held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import expand_ranges, run_start_mask
from stocktide.llm.count_tables import (
    BLOCK_BYTES,
    KeyCounts,
    partition_distinct_texts,
    argsort_hashes,
    join_corpus_counts,
    count_keys,
)
from stocktide.llm.frames import text_digest, text_or_empty
from stocktide.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, extend_ngram_hashes
from stocktide.operators.joins import join_dimension

# N-grams are keyed by the top 56 bits of their hash. With a trillion n-grams, one in 70,000 collides and shares a count.
_KEY_MASK = np.uint64(2**64 - 2**8)
_SCHEMA = "digest binary, n_words bigint, n_backed_off bigint, n_unknown bigint, log10_score double"


def compute_stupid_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document with n-gram counts from ``corpus``, or by default from all *other* documents (leave-one-out).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased; start tokens
    pad the context of a text's first words. Out-of-vocabulary words are scored with a count of one.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unknown``, ``log10_score`` (summed
    over the words) and ``perplexity`` (per word; the scores aren't normalized probabilities).

    A null or empty text has no words, score 0 and a null perplexity. Long texts are not truncated. Duplicate texts
    and rows contribute to each other's counts, and each distinct text is scored only once. Null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    texts = _with_role_flags(docs, scored=True, counted=corpus is None)
    if corpus is not None:
        texts = texts.unionByName(_with_role_flags(corpus, scored=False, counted=True))
    blocks, n_blocks = partition_distinct_texts(
        texts, block_bytes, scored="max", counted="sum"
    )
    text_scores = join_corpus_counts(
        blocks.withColumn("digest", text_digest()),
        n_blocks,
        partial(_tally, order=order),
        partial(_score_block, order=order, backoff=backoff, leave_out=corpus is None),
        _SCHEMA,
    )
    scores = join_dimension(
        docs.select("doc_id", text_digest().alias("digest")), text_scores, "digest"
    ).drop("digest")
    return scores.withColumn(
        "perplexity", F.expr("power(10, -try_divide(log10_score, n_words))")
    )


def _with_role_flags(docs: DataFrame, scored: bool, counted: bool) -> DataFrame:
    flags = F.lit(scored).alias("scored"), F.lit(counted).alias("counted")
    return docs.select(text_or_empty().alias("text"), *flags)


class _Ngrams:
    """The n-grams of a block. Each text has one position for its start token and one per word."""

    def __init__(self, rows: pa.Table, order: int):
        words = TokenizedTexts.of(rows["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self._order = order
        self._hashes, text_starts = words.spaced(words.hashes(), order)
        text_idx, positions = expand_ranges(text_starts - 1, words.counts + 1)
        self.owners = text_idx.astype(np.int32)
        self._positions = positions.astype(np.int32)
        self.n_words = words.counts

    def __iter__(self) -> Iterator[np.ndarray]:
        """For each n from 1 to ``order``, yield the keys of the n-grams ending at each position."""
        ngram_hashes = self._hashes
        for context_length in range(self._order):
            ngram_hashes = (
                extend_ngram_hashes(np.roll(ngram_hashes, 1), self._hashes)
                if context_length
                else ngram_hashes
            )
            yield ngram_hashes[self._positions] & _KEY_MASK


def _tally(rows: pa.Table, order: int) -> list[KeyCounts]:
    """Count the block's n-grams of each order, starting with its total word count as the count of the empty n-gram."""
    ngrams = _Ngrams(rows, order)
    weights = rows["counted"].to_numpy()
    counts_by_order = [(np.zeros(1, np.uint64), np.array([ngrams.n_words @ weights]))]
    reweight_idx = np.flatnonzero((weights != 1)[ngrams.owners])
    for keys in ngrams:
        distinct_keys, counts = count_keys(keys)
        np.add.at(
            counts,
            np.searchsorted(distinct_keys, keys[reweight_idx]),
            weights[ngrams.owners[reweight_idx]] - 1,
        )
        counts_by_order.append((distinct_keys, counts))
    return counts_by_order


def _score_block(
    rows: pa.Table,
    totals: list[np.ndarray],
    order: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    """Score a block's texts. With ``leave_out``, each text is scored against ``totals`` minus one copy of itself."""
    ngrams = _Ngrams(rows, order)
    context_counts = np.maximum(totals.pop(0)[0] - ngrams.n_words * leave_out, 1)[
        ngrams.owners
    ]
    relative_freq = 1 / context_counts
    matched_order = np.zeros(len(relative_freq), np.int8)
    for keys in ngrams:
        counts = _leave_one_out_counts(keys, totals.pop(0), ngrams.owners, leave_out)
        is_observed = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=relative_freq, where=is_observed)
        matched_order += is_observed
        context_counts = np.roll(counts, 1)

    text_starts = np.flatnonzero(run_start_mask(ngrams.owners))

    def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
        values[text_starts] = 0
        return np.add.reduceat(values, text_starts, dtype=dtype)

    backoff_steps = sum_per_text(order - np.maximum(matched_order, 1), np.int64)
    scores = {
        "digest": rows["digest"],
        "n_words": ngrams.n_words,
        "n_backed_off": sum_per_text(matched_order < order, np.int64),
        "n_unknown": sum_per_text(matched_order == 0, np.int64),
        "log10_score": sum_per_text(np.log10(relative_freq), np.float64)
        + backoff_steps * math.log10(backoff),
    }
    return pa.table(scores).filter(rows["scored"].to_numpy() > 0)


def _leave_one_out_counts(
    keys: np.ndarray, totals: np.ndarray, text_idx: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Return each key's corpus count. With ``leave_out``, subtract its occurrences in its own document."""
    sort_idx = argsort_hashes(keys)
    is_new_key = run_start_mask(keys[sort_idx])
    text_idx = text_idx[sort_idx]
    term_freqs = np.diff(
        np.flatnonzero(is_new_key | run_start_mask(text_idx)), append=len(keys)
    ).astype(np.int32)
    counts = np.empty(len(keys), np.int64)
    counts[sort_idx] = (
        totals[np.cumsum(is_new_key, dtype=np.int32) - 1]
        - np.repeat(term_freqs, term_freqs) * leave_out
    )
    return counts
