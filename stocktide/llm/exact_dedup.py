"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer ID (``name``).
Adjacent IDs are then paired and given new IDs until one remains per text. Hashes are used only to partition the
blocks; IDs come from comparing the bytes, so two different texts never share an identity.
Only built-in expressions run on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.frames import get_shuffle_partitions, text_or_empty
from stocktide.operators.joins import join_dimension
from stocktide.sources.scratch import materialize, materialize_with_metrics
from stocktide.sources.tables import union_by_name

# An ID holds the hash bucket (``run``) in its high bits and the rank within that bucket in its low bits.
_RUN_BITS, _RANK_BITS = 24, 32
_PADDING_BLOCK_ID = 0


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z, and mark each group's largest ID as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    normalized text, for matching across runs) and ``identity`` (``level`` and ``name``; valid only in this run).

    Null text is treated as empty, and a null ID ranks below any other. Duplicate rows are all counted and one is
    kept. A long text is distributed across tasks once it is split into blocks. Empty input produces no rows, and
    other columns are ignored.
    """
    content = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    ).cast("binary")
    texts_df, metrics = materialize_with_metrics(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            content.alias("content"),
        ).withColumns(
            {
                "text_sha256": F.sha2("content", 256),
                "width": F.expr(
                    f"CAST(greatest(ceil(length(content) / {block_bytes}), 1) AS int)"
                ),
            }
        ),
        "normalised-texts",
        blocks=F.sum("width"),
        widest=F.max("width"),
    )

    levels = [
        materialize(
            _assign_block_ids(texts_df, block_bytes, metrics["blocks"] or 0),
            "block-names",
        )
    ]
    for _ in range(((metrics["widest"] or 1) - 1).bit_length()):
        levels.append(
            materialize(_assign_pair_ids(levels[-1].filter("width > 1")), "pair-names")
        )
    identities_df = union_by_name(
        level_df.filter("width = 1").select("row", F.lit(level).alias("level"), "name")
        for level, level_df in enumerate(levels)
    )
    return _keep_largest_ids(
        texts_df.select("row", "doc_id", "text_sha256").join(identities_df, "row")
    )


def _assign_block_ids(
    texts_df: DataFrame, block_bytes: int, n_blocks: int
) -> DataFrame:
    """Assign an ID to every block. Block contents are shuffled once, and very frequent blocks mostly avoid even that."""
    blocks_df = _with_hash_bucket(
        texts_df.selectExpr(
            "row", "width", "content", "explode(sequence(0, width - 1)) AS position"
        ).withColumn(
            "content",
            F.expr(f"substring(content, position * {block_bytes} + 1, {block_bytes})"),
        ),
        "content",
    )
    # Fewer than four buckets per partition can exceed a quarter of the average partition size, bounding the collect.
    skew_threshold = max(n_blocks / (4 * get_shuffle_partitions(texts_df)), 50)
    skewed_buckets = [
        row.run
        for row in blocks_df.groupBy("run")
        .count()
        .filter(F.col("count") > skew_threshold)
        .collect()
    ]
    is_skewed = F.col("run").isin(skewed_buckets)
    ranked_dfs = [
        _with_rank_ids(blocks_df.filter(~is_skewed), "content"),
        _with_rank_ids_via_distinct(blocks_df.filter(is_skewed), "content"),
    ]
    return union_by_name(ranked_dfs).select("row", "width", "position", "name")


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    """Build the next level by assigning an ID to each pair of adjacent IDs. An unpaired last ID is padded."""
    pairs_df = names.groupBy(
        "row", F.expr("(width + 1) >> 1 AS width"), F.expr("position >> 1 AS pair")
    ).agg(
        F.expr("max(name) FILTER (WHERE position % 2 = 0) AS left_name"),
        F.expr(
            f"coalesce(max(name) FILTER (WHERE position % 2 = 1), {_PADDING_BLOCK_ID}) AS right_name"
        ),
    )
    ranked_df = _with_rank_ids_via_distinct(
        _with_hash_bucket(pairs_df, "left_name", "right_name"),
        "left_name",
        "right_name",
    )
    return ranked_df.selectExpr("row", "width", "pair AS position", "name")


def _with_hash_bucket(rows: DataFrame, *value: str) -> DataFrame:
    return rows.withColumn(
        "run", F.shiftrightunsigned(F.xxhash64(*value), 64 - _RUN_BITS)
    )


def _with_rank_ids(rows: DataFrame, *value: str) -> DataFrame:
    rank = F.dense_rank().over(Window.partitionBy("run").orderBy(*value))
    return rows.withColumn("name", F.shiftleft("run", _RANK_BITS) + rank)


def _with_rank_ids_via_distinct(rows: DataFrame, *value: str) -> DataFrame:
    """Assign the same IDs as ``_with_rank_ids``, but sort only the distinct values to avoid skew."""
    ids_df = _with_rank_ids(rows.select("run", *value).distinct(), *value)
    return join_dimension(rows, ids_df, ["run", *value])


def _keep_largest_ids(identities_df: DataFrame) -> DataFrame:
    groups_df = identities_df.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"),
        F.count("row").alias("group_size"),
    )
    return join_dimension(identities_df, groups_df, ["level", "name"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
        "struct(level, name) AS identity",
    )
