"""Mix sources to target weights using Pfair scheduling (Baruah et al., "Proportionate Progress", 1996).

Each source's documents are shuffled, concatenated and split into fixed-length blocks. Block ``j`` of a
source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline, so after any number of slots each source is
less than one block away from its target share.

The schedule's period is the sum of the integer weights. One period is stored as a table that depends only on
the weights (see ``pfair``), and a single join assigns every block to its slot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.frames import text_or_empty
from stocktide.llm.pfair import earliest_deadline_first, build_schedule
from stocktide.operators.joins import join_dimension
from stocktide.operators.running import aggregate_preceding_rows, total
from stocktide.sources.tables import create_small_df

BLOCK_CHARS = 8192
# Weights are configuration: they must fit in memory on the driver and on every executor.
MAX_SOURCES = 10_000
_SLOTS_PER_SOURCE, _LEAST_RESOLUTION = 100, 10_000

Source = str | None


def compute_source_lengths(docs: DataFrame) -> dict[Source, int]:
    """Count characters per source, including one separator per document. Raises if sources exceed ``MAX_SOURCES``."""
    rows = (
        _get_document_lengths(docs)
        .groupBy("source")
        .sum("length")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; map them to broader ones before mixing"
        )
    return dict(rows)


def compute_balanced_quotas(
    lengths: Mapping[Source, int], keep: float, block_chars: int = BLOCK_CHARS
) -> dict[Source, int]:
    """Return per-source block quotas for the most uniform mix that retains at least fraction ``keep`` of the corpus.

    Small sources are kept in full and large ones are capped at a common size (Chung et al., "UniMax", 2023). The
    cap is never below the median source size, so an already balanced corpus is not downsampled.
    """
    block_counts = {
        source: math.ceil(length / block_chars) for source, length in lengths.items()
    }
    remaining = math.ceil(keep * sum(block_counts.values()))
    quotas = {}
    median = median_low(block_counts.values() or [0])
    for source in sorted(_sort_sources(block_counts), key=block_counts.get):
        quotas[source] = min(
            block_counts[source],
            max(remaining // (len(block_counts) - len(quotas)), median),
        )
        remaining -= quotas[source]
    return quotas


def build_balanced_mix(
    docs: DataFrame, keep: float = 0.8, block_chars: int = BLOCK_CHARS, seed: int = 0
) -> DataFrame:
    """Mix sources as in ``mix_sources``, using the quotas from ``compute_balanced_quotas`` as unrounded weights.

    The mix covers one full schedule period, so each source contributes exactly its quota and no slot is empty.
    """
    lengths = compute_source_lengths(docs)
    quotas = compute_balanced_quotas(lengths, keep, block_chars)
    return _build_mix(docs, lengths, quotas, sum(quotas.values()), block_chars, 1, seed)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    n_slots: int | None = None,
    block_chars: int = BLOCK_CHARS,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Interleave the sources in proportion to ``weights``, reading each at most ``epochs`` times.

    Returns one row per document chunk in a block: ``doc_id``, ``source``, ``epoch``, ``start`` and ``end`` (offsets
    into the text plus one separator), ``block``, ``weight``, ``release``, ``deadline``, ``slot`` and ``selected``.
    The mix consists of the selected chunks ordered by ``slot`` and ``block_offset``. It has ``n_slots`` slots, and
    slots assigned to an exhausted source stay empty; by default it ends before the first empty slot. Weights are
    rounded to ten-thousandths or finer, and ``weight`` holds the effective value.

    A null source is treated as a regular source, null text is treated as empty, and null ids and duplicate rows
    are mixed like other rows. Long documents span multiple chunks. A document whose source has no weight produces
    one unselected row. Empty input returns no rows, and extra columns are ignored.
    """
    return _build_mix(
        docs,
        compute_source_lengths(docs),
        quantize_weights(weights),
        n_slots,
        block_chars,
        epochs,
        seed,
    )


def quantize_weights(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Convert positive weights to integer slot counts per period, in deterministic source order."""
    if len(weights) > MAX_SOURCES or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"weights must be finite, not negative, and for at most {MAX_SOURCES} sources"
        )
    exact_weights = {
        source: Fraction(str(weights[source]))
        for source in _sort_sources(weights)
        if weights[source] > 0
    }
    resolution = _resolution(len(exact_weights))
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    if scale * sum(exact_weights.values()) > resolution:
        scale = resolution / sum(exact_weights.values())
    return {
        source: max(round(weight * scale), 1)
        for source, weight in exact_weights.items()
    }


def _resolution(n_sources: int) -> int:
    return max(_LEAST_RESOLUTION, _SLOTS_PER_SOURCE * n_sources)


def _build_mix(
    docs: DataFrame,
    lengths: Mapping[Source, int],
    weights: Mapping[Source, int],
    n_slots: int | None,
    block_chars: int,
    epochs: int,
    seed: int,
) -> DataFrame:
    if block_chars < 1 or epochs < 1:
        raise ValueError("block_chars and epochs must be at least 1")
    spark = docs.sparkSession
    shares = {source: weights[source] for source in _sort_sources(weights)}
    period = sum(shares.values())
    streams = [
        (index, source, share, lengths.get(source, 0))
        for index, (source, share) in enumerate(shares.items())
    ]
    if n_slots is None:
        block_counts = [
            math.ceil(length * epochs / block_chars) for *_, length in streams
        ]
        n_slots = _first_exhausted_slot(list(shares.values()), block_counts)

    streams_df = create_small_df(
        spark, streams, "stream int, name string, share bigint, stream_length bigint"
    )
    schedule_df = build_schedule(
        spark, list(shares.values()), stretch=_resolution(len(shares))
    )
    stream_docs = _get_document_lengths(docs).join(
        F.broadcast(streams_df), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    chunks = _split_into_blocks(
        stream_docs.fillna(-1, ["stream"]), block_chars, epochs, seed
    )
    chunks = chunks.withColumn("turn", F.expr("block % share"))
    scheduled_chunks = join_dimension(chunks, schedule_df, ["stream", "turn"], "left")
    # Use decimals because block * period can overflow 64 bits on a large corpus.
    return scheduled_chunks.selectExpr(
        *("doc_id", "source", "epoch", "start", "`end`", "block", "block_offset"),
        f"share / {max(period, 1)} AS weight",
        f"block * {period}BD DIV share AS release",
        f"((block + 1) * {period}BD + share - 1) DIV share AS deadline",
        f"block DIV share * {period} + turn_slot AS slot",
    ).withColumn("selected", F.expr(f"coalesce(slot < {n_slots}, false)"))


def _first_exhausted_slot(shares: Sequence[int], block_counts: Sequence[int]) -> int:
    """Return the first slot assigned to a stream that has no blocks left."""
    period = sum(shares)
    limits = [
        divmod(count, share) for count, share in zip(block_counts, shares, strict=True)
    ]
    schedule = enumerate(earliest_deadline_first(shares))
    empty_slots = (
        limits[stream][0] * period + slot
        for slot, (stream, turn) in schedule
        if turn == limits[stream][1]
    )
    return min(empty_slots, default=0)


def _split_into_blocks(
    stream_docs: DataFrame, block_chars: int, epochs: int, seed: int
) -> DataFrame:
    """Split each stream's concatenated documents into blocks. Balanced ranges spread a large source across tasks."""
    hashed_docs = stream_docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    with_offsets = aggregate_preceding_rows(
        hashed_docs,
        ["stream"],
        ["draw", "doc_id", "length"],
        {"before": total("length")},
    )
    return (
        with_offsets.selectExpr(
            "*", f"explode(sequence(0, IF(share IS NULL, 0, {epochs - 1}))) AS epoch"
        )
        .selectExpr("*", "epoch * stream_length + before AS at")
        .selectExpr(
            "*",
            f"explode_outer(sequence(at DIV {block_chars}, (at + length - 1) DIV {block_chars})) AS block",
        )
        .selectExpr(
            "*",
            f"greatest(block * {block_chars} - at, 0) AS start",
            f"least((block + 1) * {block_chars} - at, length) AS `end`",
            f"greatest(at - block * {block_chars}, 0) AS block_offset",
        )
    )


def _get_document_lengths(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "source", (F.length(text_or_empty()).cast("long") + 1).alias("length")
    )


def _sort_sources(sources: Mapping[Source, object]) -> list[Source]:
    return sorted(sources, key=lambda source: (source is None, source or ""))
