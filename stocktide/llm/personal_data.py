"""Detect personal data (PII) by bootstrapping, based on Espresso (Pantel and Pennacchiotti, 2006).

Identifiers that match a known format are the seeds. The context words around each mention are its patterns, and
patterns and values form a bipartite graph. A pattern's confidence for a kind comes from the values it matches, and
a value's confidence comes from its best pattern. Iterating discovers identifiers that match no known format, such
as a local phone number after "call me on".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import with_arrow_columns
from stocktide.llm.frames import text_or_empty
from stocktide.llm.identifiers import FORMATS, find_mentions
from stocktide.operators.joins import join_dimension
from stocktide.sources.scratch import IterationCheckpoint, materialize, observe_metrics

_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: bigint, end: bigint, value: string, patterns: array<string>>>"
# Values reinforce their own patterns, so confidences converge only asymptotically. Increases up to this count as unchanged.
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence between patterns and values.

    A pattern's confidence is ``sum(confidence) / (count + doubt)`` over its distinct values, where ``doubt`` is a
    smoothing term. A pattern at or above ``min_confidence`` propagates its confidence to its other values, scaled
    by ``damping`` to limit semantic drift. This repeats until no value is added and none changes its kind or
    confidence. Confidences never decrease and are bounded by 1, so the iteration always converges.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    damping: float = 0.95

    def __post_init__(self) -> None:
        if self.doubt < 0 or not 0 <= self.damping <= 1:
            raise ValueError(
                "doubt must not be negative, and damping must be between 0 and 1"
            )

    def discover(self, mentions: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return ``value``, ``kind`` and ``confidence`` for the ``seeds`` and all values discovered from them."""
        edges = materialize(
            mentions.selectExpr("value", "explode(patterns) AS pattern").distinct(),
            "pattern-edges",
        )
        pattern_sizes = edges.groupBy("pattern").agg(F.count("value").alias("n_values"))
        checkpoint = IterationCheckpoint("known-values")
        seed_values = seeds.select("value", "kind", F.lit(1.0).alias("confidence"))
        known_values, n_changed = _merge_by_confidence(
            checkpoint, seed_values.limit(0), seed_values
        )
        precision = F.expr(f"support / (n_values + {self.doubt})")
        while n_changed:
            support = (
                join_dimension(edges, known_values, "value")
                .groupBy("pattern", "kind")
                .agg(F.sum("confidence").alias("support"))
            )
            patterns = support.join(pattern_sizes, "pattern").withColumn(
                "precision", precision
            )
            reliable_edges = join_dimension(
                edges,
                patterns.filter(F.col("precision") >= self.min_confidence),
                "pattern",
            )
            candidates = reliable_edges.select(
                "value", "kind", (F.col("precision") * self.damping).alias("confidence")
            )
            known_values, n_changed = _merge_by_confidence(
                checkpoint, known_values, candidates
            )
        return known_values


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig | None = None,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row, with spans sorted by kind (``FORMATS`` order), then start.

    A span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``confidence``, and ``discovered``,
    which is false for format matches. Format matches are always reported, even where two kinds overlap. ``seeds``
    (``value``, ``kind``) adds known identifiers of existing or new kinds, such as a sample of customer numbers.

    Null or empty text has no spans, and long text is scanned in full. Duplicate rows count once as evidence,
    null ids are preserved, and ties between kinds go to the name that sorts last. Empty input returns no rows,
    and extra columns are ignored.
    """
    scanned_docs = with_arrow_columns(
        docs.select("doc_id", "text"),
        _extract_mentions,
        _MENTIONS_SCHEMA,
        text_or_empty(),
    ).drop("text")
    scanned_docs = materialize(
        scanned_docs.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    mentions = scanned_docs.selectExpr("row", "inline(mentions)")

    all_seeds = mentions.filter("kind IS NOT NULL").select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.unionByName(
            seeds.selectExpr("lower(value) AS value", "kind").dropna()
        )
    known_values = (bootstrap or BootstrapConfig()).discover(mentions, all_seeds)

    discovered_by_row = join_dimension(
        mentions.filter("kind IS NULL").drop("kind"), known_values, "value"
    ).groupBy("row")
    discovered_spans = discovered_by_row.agg(
        F.expr(
            "collect_list(struct(kind, start, `end`, confidence, true AS discovered)) AS new"
        )
    )
    format_spans_sql = """transform(filter(mentions, m -> m.kind IS NOT NULL),
        m -> struct(m.kind AS kind, m.start AS start, m.`end` AS `end`, 1D AS confidence, false AS discovered))"""
    spans = F.concat(F.expr(format_spans_sql), F.coalesce("new", F.array()))
    return scanned_docs.join(discovered_spans, "row", "left").select(
        "doc_id", _sort_by_kind_and_start(spans).alias("spans")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in angle brackets. Spans contained in another span are skipped."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(
            text, acc.upto.cast("int") + 1, (span.start - acc.upto).cast("int")
        )
        redacted = F.concat(acc.text, gap_text, F.lit("<"), span.kind, F.lit(">"))
        return F.when(
            span.end > acc.upto,
            F.struct(redacted.alias("text"), span.end.alias("upto")),
        ).otherwise(acc)

    sorted_spans = _sort_by_key(spans, lambda span: F.struct(span.start, -span.end))
    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.upto + 1)),
    )


def _extract_mentions(texts: pa.Array) -> list[list]:
    return [[find_mentions(text) for text in texts.to_pylist()]]


def _merge_by_confidence(
    checkpoint: IterationCheckpoint, known_values: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, int]:
    """Return the highest-confidence row per value across both inputs, and the number of values added or updated."""
    scored_kind = F.struct("confidence", "kind")
    combined = known_values.withColumn("held", F.lit(True)).unionByName(
        candidates.withColumn("held", F.lit(False))
    )
    merged = combined.groupBy("value").agg(
        F.max(scored_kind).alias("best"),
        F.max(F.when(F.col("held"), scored_kind)).alias("old"),
    )
    changed_sql = f"old IS NULL OR best.kind != old.kind OR best.confidence - old.confidence > {_CONVERGENCE_TOLERANCE}"
    merged, observation = observe_metrics(
        merged, changed=F.count_if(F.expr(changed_sql))
    )
    return (
        checkpoint.advance(merged.select("value", "best.*")),
        observation.get["changed"],
    )


def _sort_by_kind_and_start(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        return F.struct(
            -F.array_position(F.lit(list(reversed(FORMATS))), span.kind),
            span.kind,
            span.start,
        )

    return _sort_by_key(spans, sort_key)


def _sort_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    keyed = F.transform(
        values, lambda value: F.struct(key(value).alias("key"), value.alias("value"))
    )
    return F.sort_array(keyed)["value"]
