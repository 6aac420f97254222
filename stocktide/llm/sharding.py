"""Size-balanced sharding using histogram sort (Solomonik and Kale, "Highly Scalable Parallel Sorting", 2010).

Each pass computes exact byte and row counts between probe keys, and the next pass refines only the bins
whose splitter is still too far from its target. Once all splitters converge, the rows are shuffled once.
Only built-in expressions run on the executors.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.ranges import long_array, find_range_index
from stocktide.llm.frames import (
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
)
from stocktide.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

ROW_OVERHEAD_BYTES = 8
# The random sort key is a text hash followed by an id hash, so identical texts sort next to each other.
_TEXT_BITS, _ID_BITS = 36, 24
_FIRST_PROBE_BITS, _LATER_PROBE_BITS = 12, 6
_ROW_INDEX_BITS = 36
# Skewed keys are salted with a hash of the row's content followed by a hash of its position.
_TIE_BITS = 20
_LARGEST_ORDER = (1 << (_TEXT_BITS + _ID_BITS)) - 1
_END_OF_KEYS = 1 << 62


@dataclass(frozen=True, order=True)
class _HistogramBin:
    """Key range, byte size and row count between two adjacent probe keys."""

    first_key: int
    last_key: int
    size: int
    rows: int


@dataclass(frozen=True)
class _Splitter:
    key: int
    rows_below: int


@dataclass(frozen=True)
class _ShardBoundaries:
    """The lower bound of every shard partition, and the skewed keys that keep a boundary out of tolerance."""

    splitters: list[_Splitter]
    crowded_keys: list[int]


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    order: Column | None = None,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Sort ``docs`` by ``order`` (0 to 2 ** 60) and split them into ``n_shards`` shards of nearly equal byte size.

    Adds ``size`` (the text's UTF-8 bytes plus 8), ``shard`` and ``slot``, the contiguous row index within the shard.
    Each boundary is within ``tolerance`` times the shard size of its target, or within half the largest document.
    Without ``order``, rows are ordered randomly using ``seed``, and identical texts share a shard unless that would
    violate this bound. Each shard is sorted by several tasks. ``docs`` is read twice and must be deterministic.

    Null texts are treated as empty and null ids as ordinary ids. Duplicate rows and ties in ``order`` each get
    their own slot; if there are too many to meet the bound, they are spread across adjacent shards and tasks.
    Empty input returns no rows, and small inputs may leave shards empty. Input columns are preserved, except
    that those with the same name as an output column are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key_col = unique_column_name(docs, "sort_key")
    partition_col = unique_column_name(docs, "part")
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    clamped_order = (
        None
        if order is None
        else F.least(F.greatest(order.cast("long"), F.lit(0)), F.lit(_LARGEST_ORDER))
    )
    keyed_docs = docs.withColumns(
        {
            "size": size,
            key_col: _random_key(seed) if clamped_order is None else clamped_order,
        }
    )

    partitions_per_shard = math.ceil(get_shuffle_partitions(docs) / n_shards)

    def compute_boundaries(df: DataFrame) -> _ShardBoundaries:
        keys = df.select(F.col(key_col).alias("key"), "size")
        return _find_shard_boundaries(
            keys,
            n_shards,
            partitions_per_shard,
            tolerance,
            _ID_BITS if order is None else 0,
        )

    boundaries = compute_boundaries(keyed_docs)
    if boundaries.crowded_keys:
        # Row positions can change between reads, so materialize the salted keys.
        keyed_docs = materialize(
            keyed_docs.withColumn(
                key_col,
                _salt_skewed_keys(F.col(key_col), boundaries.crowded_keys, seed),
            ),
            "untied-rows",
        )
        boundaries = compute_boundaries(keyed_docs)
    splitters = boundaries.splitters
    slot_offsets = [
        splitter.rows_below - splitters[index - index % partitions_per_shard].rows_below
        for index, splitter in enumerate(splitters)
    ]

    assigned_docs = keyed_docs.withColumn(
        partition_col,
        find_range_index([splitter.key for splitter in splitters], F.col(key_col)),
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, "doc_id", "size")
        )
        - 1
    )
    shard_columns = {
        "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast("int"),
        "slot": long_array(slot_offsets)[F.col(partition_col)] + row_index,
    }
    return (
        assigned_docs.repartitionById(len(splitters), partition_col)
        .withColumns(shard_columns)
        .drop(key_col, partition_col)
    )


def get_write_order(docs: DataFrame) -> Column | None:
    """Return an ``order`` expression for the write order of the Parquet table behind ``docs``, or None for other sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
        partition_id = F.regexp_extract(
            metadata["file_name"], r"^part-(\d{1,7})\D", 1
        ).try_cast("long")
        order = (
            F.shiftleft(F.coalesce(partition_id, F.lit(0)), _ROW_INDEX_BITS)
            + metadata["row_index"]
        )
        docs.select(order)
    except AnalysisException:
        return None
    return order


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` partitioned by shard. File names within a shard sort in slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _seeded_hash(seed: int, bits: int, *cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 64 - bits)


def _random_key(seed: int) -> Column:
    return F.shiftleft(
        _seeded_hash(seed, _TEXT_BITS, text_or_empty()), _ID_BITS
    ) + _seeded_hash(seed, _ID_BITS, "doc_id")


def _salt_skewed_keys(key: Column, skewed_keys: Sequence[int], seed: int) -> Column:
    """Spread each of ``skewed_keys`` (sorted ascending) over a range of salted keys, preserving the key order."""
    n_skewed_below = find_range_index(
        [0, *(skewed_key + 1 for skewed_key in skewed_keys)], key
    )
    content_hash = F.shiftleft(
        _seeded_hash(seed, _TIE_BITS, "doc_id", text_or_empty()), _TIE_BITS
    )
    salt = content_hash + _seeded_hash(seed, _TIE_BITS, F.monotonically_increasing_id())
    is_skewed = F.get(long_array(skewed_keys), n_skewed_below) == key
    return (
        key
        + F.shiftleft(n_skewed_below.cast("long"), 2 * _TIE_BITS)
        + F.when(is_skewed, salt).otherwise(0)
    )


def _find_shard_boundaries(
    keys: DataFrame,
    n_shards: int,
    partitions_per_shard: int,
    tolerance: float,
    id_bits: int,
) -> _ShardBoundaries:
    """Refine the histogram until every boundary is within tolerance or cannot be improved.

    Keys that differ only in the lowest ``id_bits`` bits are treated as duplicates of the same text.
    Each pass adds at most 64 bins per partition, so the histogram doesn't grow with the input.
    """
    with scratch_scope():
        keys, metrics = materialize_with_metrics(
            keys, "sort-keys", total=F.sum("size"), largest=F.max("size")
        )
        shard_size = (metrics["total"] or 0) / n_shards
        target_offsets = [
            shard_size * index / partitions_per_shard
            for index in range(n_shards * partitions_per_shard)
        ]
        max_error = shard_size * min(tolerance, 0.25 / partitions_per_shard)
        max_duplicate_error = max(shard_size * tolerance, (metrics["largest"] or 0) / 2)

        def needs_refinement(hist_bin: _HistogramBin, error: float) -> bool:
            is_single_text = (
                hist_bin.first_key >> id_bits == hist_bin.last_key >> id_bits
            )
            return hist_bin.first_key < hist_bin.last_key and error > (
                max_duplicate_error if is_single_text else max_error
            )

        shift = _TEXT_BITS + _ID_BITS - _FIRST_PROBE_BITS
        bins = _build_histogram(keys, shift) + [
            _HistogramBin(_END_OF_KEYS, _END_OF_KEYS, 0, 0)
        ]
        while True:
            candidates = _find_nearest_splitters(bins, target_offsets)
            coarse_bins = {
                hist_bin
                for hist_bin, _, error in candidates
                if needs_refinement(hist_bin, error)
            }
            if not coarse_bins:
                skewed_keys = {
                    hist_bin.first_key
                    for hist_bin, _, error in candidates
                    if hist_bin.rows > 1 and error > max_duplicate_error
                }
                return _ShardBoundaries(
                    [splitter for _, splitter, _ in candidates], sorted(skewed_keys)
                )
            in_coarse_bin = F.shiftright("key", shift).isin(
                [hist_bin.first_key >> shift for hist_bin in coarse_bins]
            )
            differing_bits = max(
                (hist_bin.first_key ^ hist_bin.last_key).bit_length()
                for hist_bin in coarse_bins
            )
            shift = max(differing_bits - _LATER_PROBE_BITS, 0)
            bins = sorted(
                [
                    *(set(bins) - coarse_bins),
                    *_build_histogram(keys.filter(in_coarse_bin), shift),
                ]
            )


def _build_histogram(keys: DataFrame, shift: int) -> list[_HistogramBin]:
    """Return the sorted non-empty bins, with bin edges at multiples of ``2 ** shift``."""
    bins = keys.groupBy(F.shiftright("key", shift)).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("key")
    )
    return sorted(_HistogramBin(*row[1:]) for row in bins.collect())


def _find_nearest_splitters(
    bins: Sequence[_HistogramBin], target_offsets: Sequence[float]
) -> list[tuple[_HistogramBin, _Splitter, float]]:
    """For each target byte offset, return its bin, a splitter at the nearest bin edge and the error in bytes."""
    bytes_below = [0, *accumulate(hist_bin.size for hist_bin in bins[:-1])]
    rows_below = [0, *accumulate(hist_bin.rows for hist_bin in bins[:-1])]
    candidates = []
    for target in target_offsets:
        bin_index = bisect_right(bytes_below, target) - 1
        edge_index = bin_index + (
            target - bytes_below[bin_index] > bins[bin_index].size / 2
        )
        splitter = _Splitter(bins[edge_index].first_key, rows_below[edge_index])
        candidates.append(
            (bins[bin_index], splitter, abs(bytes_below[edge_index] - target))
        )
    return candidates
