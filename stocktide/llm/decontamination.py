"""Find and remove benchmark passages in training text, using one FM-index per corpus shard.

Each task builds a word-level index of its documents, one shard at a time. Sliding windows over the benchmark items
are matched by backward search, their occurrences are located, and overlapping matches are merged into spans.
The corpus is never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import (
    with_arrow_columns,
    expand_ranges,
    group_into_lists,
    concat_bytes,
    lengths_to_offsets,
)
from stocktide.llm.fm_index import FmIndex
from stocktide.llm.frames import text_or_empty
from stocktide.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from stocktide.sources.scratch import IterationCheckpoint

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, items array<string>"
)
_END_OF_SHARD = 0
_BETWEEN_TEXTS = 1
_FIRST_WORD = 2


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 4 << 20,
    benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate ``docs`` with the passages that match any window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words, or the whole item if it is shorter. Adds ``n_words``, ``n_hit``, ``items`` (IDs as sorted
    strings) and ``spans`` (merged runs of matched words, as word and code point offsets with exclusive ends).
    The benchmark is broadcast in chunks of about ``benchmark_bytes``, with one pass over the corpus per chunk.

    Null text is treated as empty in both tables. A text longer than ``shard_bytes`` gets its own shard. Every input
    row produces one output row, including duplicates and rows with a null ID. Items with a null ID are matched but
    not listed, and duplicate items are listed once. Either table may be empty. Existing columns with the same name
    as an output column are replaced.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_chunks = max(
        math.ceil(
            (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / benchmark_bytes
        ),
        1,
    )
    annotated_df = docs.withColumns(
        {"spans": F.array().cast(_SPANS_TYPE), "items": F.array().cast("array<string>")}
    )
    checkpoint = IterationCheckpoint("benchmark-passages")
    for chunk_id in range(n_chunks):
        chunk = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
        ).toArrow()
        search_fn = partial(
            _search_shard,
            docs.sparkSession.sparkContext.broadcast(
                _WindowIndex.of(chunk, window_words)
            ),
        )
        input_cols = text_or_empty(), F.col("spans"), F.col("items")
        annotated_df = with_arrow_columns(
            checkpoint.advance(annotated_df) if chunk_id else annotated_df,
            search_fn,
            _RESULT_SCHEMA,
            *input_cols,
            slice_bytes=shard_bytes,
        )
    return annotated_df


def remove_benchmark_passages(annotated_df: DataFrame) -> DataFrame:
    """Remove the matched spans from ``text`` in the output of ``find_benchmark_passages``."""
    unmatched_parts_sql = """zip_with(
        array_prepend(spans.`end`, 0L), array_append(spans.start, CAST(length(text) AS bigint)),
        (after, until) -> substring(text, CAST(after + 1 AS int), CAST(until - after AS int)))"""
    return annotated_df.withColumn(
        "text",
        F.expr(f"IF(size(spans) = 0, text, array_join({unmatched_parts_sql}, ''))"),
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Sliding windows over benchmark items, each stored as an item index, a length and an end offset in ``codes``."""

    item_ids: list[str | None]
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    lengths: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> _WindowIndex:
        words = TokenizedTexts.of(benchmark["text"].combine_chunks(), NOT_ALPHANUMERIC)
        items, starts = expand_ranges(
            words.offsets[:-1],
            np.maximum(words.counts - window_words + 1, words.counts > 0),
        )
        lengths = np.minimum(words.counts, window_words)[items]
        return cls(
            benchmark["item_id"].to_pylist(),
            words.vocabulary,
            words.codes,
            items,
            lengths,
            starts + lengths,
        )


def _search_shard(
    broadcast: Broadcast[_WindowIndex],
    texts: pa.Array,
    spans: pa.Array,
    items: pa.Array,
) -> tuple:
    """Return a shard's ``_RESULT_SCHEMA`` columns, merged with ``spans`` and ``items`` from prior benchmark chunks."""
    windows = broadcast.value
    words = TokenizedTexts.of(texts, NOT_ALPHANUMERIC)
    delimited_codes, doc_starts = words.spaced(
        words.codes + (_FIRST_WORD - _BETWEEN_TEXTS), 1
    )
    index = FmIndex(
        np.append(delimited_codes + _BETWEEN_TEXTS, np.int32(_END_OF_SHARD))
    )

    symbols = (
        pc.add(pc.index_in(windows.vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    rows, counts = index.search(symbols[windows.codes], windows.ends, windows.lengths)
    # Deduplicate phrases shared by several items so that each is located only once.
    matched_windows = np.flatnonzero(counts)
    phrases, phrase_indices = np.unique(
        np.stack((rows, counts, windows.lengths))[:, matched_windows],
        axis=1,
        return_inverse=True,
    )
    hit_phrases, hit_rows = expand_ranges(phrases[0], phrases[1])
    hit_starts = index.locate(hit_rows)

    prev_spans = spans.flatten()
    prev_doc_starts = np.repeat(doc_starts, spans.value_lengths())
    span_starts, span_ends = _merge_ranges(
        np.concatenate(
            (hit_starts, prev_doc_starts + prev_spans.field("first_word").to_numpy())
        ),
        np.concatenate(
            (
                hit_starts + phrases[2][hit_phrases],
                prev_doc_starts + prev_spans.field("end_word").to_numpy(),
            )
        ),
    )
    doc_indices = np.searchsorted(doc_starts, span_starts, "right") - 1
    n_hit = np.bincount(doc_indices, span_ends - span_starts, len(texts)).astype(
        np.int64
    )
    merged_spans = _build_text_spans(
        texts,
        words,
        doc_indices,
        span_starts - doc_starts[doc_indices],
        span_ends - doc_starts[doc_indices],
    )

    doc_phrase_pairs = np.stack(
        (np.searchsorted(doc_starts, hit_starts, "right") - 1, hit_phrases)
    )
    item_ids_by_doc = items.to_pylist()
    for doc_idx, item_idx in _compose_relations(
        doc_phrase_pairs, np.stack((phrase_indices, windows.items[matched_windows]))
    ).T.tolist():
        item_ids_by_doc[doc_idx].append(windows.item_ids[item_idx])
    return (
        words.counts,
        n_hit,
        merged_spans,
        [sorted(set(ids) - {None}) for ids in item_ids_by_doc],
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = starts > np.append(-1, ends)[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def _compose_relations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join pairs (a, b) in ``left`` to pairs (b, c) in ``right`` and return the distinct (a, c). Pairs are columns."""
    left = np.unique(left, axis=1)
    right = np.unique(right, axis=1)
    counts = np.bincount(right[0])
    left_indices, right_indices = expand_ranges(
        lengths_to_offsets(counts)[left[1]], counts[left[1]]
    )
    return np.unique(np.stack((left[0][left_indices], right[1][right_indices])), axis=1)


def _build_text_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    doc_indices: np.ndarray,
    first_words: np.ndarray,
    end_words: np.ndarray,
) -> pa.ListArray:
    continuation_bytes = np.flatnonzero(
        np.frombuffer(concat_bytes(texts, b" "), np.uint8) & 0xC0 == 0x80
    )

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    doc_starts = to_code_point_offsets(words.text_starts[doc_indices])
    starts = (
        to_code_point_offsets(words.starts[words.offsets[doc_indices] + first_words])
        - doc_starts
    )
    ends = (
        to_code_point_offsets(words.ends[words.offsets[doc_indices] + end_words - 1])
        - doc_starts
    )
    spans = pa.StructArray.from_arrays(
        [first_words, end_words, starts, ends],
        ["first_word", "end_word", "start", "end"],
    )
    return group_into_lists(doc_indices, spans, len(texts))
