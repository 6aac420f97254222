"""From raw documents to training shards: language filter, near duplicates, benchmark leaks, source mix, shards.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's output. Its result is materialized
as Parquet in the shared scratch directory, so losing an executor recomputes at most one stage's tasks.
All stages accept nulls in any column, duplicate rows and empty tables, and they drop any extra columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.decontamination import find_benchmark_passages
from stocktide.llm.jaccard_join import JaccardJoin
from stocktide.llm.language_id import fit_language_model, filter_by_language
from stocktide.llm.mixing import BLOCK_CHARS, build_balanced_mix
from stocktide.llm.queries import N_SHARDS
from stocktide.llm.sharding import shard_documents, get_write_order
from stocktide.llm.tables import load_corpus_table
from stocktide.operators.joins import join_dimension
from stocktide.session import build_session
from stocktide.sources.scratch import ScratchFolder, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop documents that clearly match no known language.

    Rows whose text is null or has no letters are dropped. If no row has a language label, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs)).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per cluster. Texts with no words are kept."""
    return JaccardJoin().deduplicate(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop every document that quotes a benchmark item, since the surrounding text may leak the answer."""
    annotated_docs = find_benchmark_passages(
        docs, load_corpus_table(spark, data_dir, "benchmark")
    )
    return annotated_docs.filter("n_hit = 0").select(*COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample the largest sources, removing at most 20% of all text, and interleave the rest proportionally.

    Null is treated as a separate source. Rows with the same id and source are kept or dropped together.
    """
    join_key = F.struct("doc_id", "source").alias("identity")
    first_chunks = build_balanced_mix(docs).filter("selected AND start = 0")
    positions = first_chunks.groupBy(join_key).agg(
        F.min(F.col("slot") * BLOCK_CHARS + F.col("block_offset")).alias("place")
    )
    return (
        join_dimension(docs.select(*COLUMNS, join_key), positions, "identity")
        .orderBy("place")
        .select(*COLUMNS)
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Row order is preserved, so each shard keeps the source weights."""
    return shard_documents(docs, N_SHARDS, get_write_order(docs)).select(
        *COLUMNS, "size", "shard", "slot"
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", balance_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``data_dir``. Only the final output remains in the scratch directory."""
    docs = load_corpus_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in PIPELINE_STAGES:
        stage_folder = ScratchFolder(spark, name)
        with scratch_scope():
            docs = stage_folder.hold(stage(spark, docs, data_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = stage_folder
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        shards = run(SparkSession.getActiveSession() or build_session(), args.data_dir)
        shards.write.parquet(args.output, partitionBy="shard")


if __name__ == "__main__":
    main()
