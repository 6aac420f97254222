"""Named queries over a text corpus. Each applies an operator to a full table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm import (
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    mixing,
    sharding,
    toxicity,
)
from stocktide.llm.fitting import in_fold
from stocktide.llm.frames import text_or_empty
from stocktide.llm.identifiers import FORMATS
from stocktide.llm.jaccard_join import JaccardJoin
from stocktide.llm.personal_data import find_personal_data
from stocktide.llm.tables import load_corpus_table

N_SHARDS = 24


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    return lm_scoring.compute_stupid_backoff_scores(
        load_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a source-balanced mix that retains at least 80% of the corpus."""
    return mixing.build_balanced_mix(load_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS bigint) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are held out from training to measure accuracy."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, 3)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_lexicon(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= toxicity.TOXIC_SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest of those that match a known format."""
    serialize_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.`end`)), ',')".format
    doc_spans = find_personal_data(load_corpus_table(spark, data_dir, "documents"))
    return doc_spans.withColumn(
        "base", F.expr("filter(spans, span -> NOT span.discovered)")
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS bigint) AS n_{kind}"
            for kind in FORMATS
        ),
        f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of nearly equal byte size."""
    docs = load_corpus_table(spark, data_dir, "documents")
    with_checksum = docs.withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return sharding.shard_documents(with_checksum, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents with shingle Jaccard similarity >= 0.8."""
    return JaccardJoin().classes(load_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the number of documents with identical text and which one deduplication keeps."""
    return exact_dedup.find_exact_duplicates(
        load_corpus_table(spark, data_dir, "documents")
    ).drop("identity")
