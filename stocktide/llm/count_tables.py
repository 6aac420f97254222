"""Join n-grams to their corpus-wide counts using hash-partitioned count tables.

One row per n-gram would make the shuffle several times larger than the corpus. Instead, distinct texts are grouped
into blocks, and each block pre-aggregates its n-grams. It emits one row of partial counts (a *cell*) per hash bucket,
with the keys sorted and compressed. Summing a bucket's cells gives one partition of the count table, which is joined
back to the same cells. The totals are returned to their blocks in key order, so the keys need not be sent again.

There are as many buckets as blocks, so in a very large corpus cells would shrink to single keys. In that case the
aggregation has several levels: an intermediate group (a *relay*) sums the cells of several blocks for one coarse
bucket and splits the result into finer buckets. This limits every group to about one block's worth of keys,
regardless of n-gram skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import iter_bounded_slices, byte_lengths, run_start_mask
from stocktide.llm.shipping import ship_library

BLOCK_BYTES = 6 << 20
MAX_FAN_OUT = 4096

_ROW_OVERHEAD_BYTES = 16
_PARTIAL_COUNTS_SCHEMA = (
    "sender bigint, kind bigint, bucket bigint, keys binary, counts binary"
)
_TOTALS_SCHEMA = "asker bigint, kind bigint, bucket bigint, totals binary"

# Distinct keys in ascending order, and each key's contribution to the count table.
KeyCounts = tuple[np.ndarray, np.ndarray]


def partition_distinct_texts(
    rows: DataFrame, block_bytes: int, **aggregations: str
) -> tuple[DataFrame, int]:
    """Deduplicate non-null ``text`` values and assign each a ``block``. Return the rows and the number of blocks.

    ``aggregations`` maps integer columns to the function that combines duplicates: ``sum``, ``min`` or ``max``. Nearby
    duplicates are pre-aggregated before the shuffle, so a heavily repeated text doesn't overload one task. The block
    depends only on the text, so the assignment is deterministic across task retries.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(byte_lengths(batch["text"]), BLOCK_BYTES):
                grouped = pa.Table.from_batches([batch[chunk]]).group_by(
                    "text", use_threads=False
                )
                yield from grouped.aggregate(list(aggregations.items())).rename_columns(
                    ["text", *aggregations]
                ).to_batches()

    ship_library(rows.sparkSession)
    total_bytes = rows.agg(
        F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)
    blocks = (
        rows.select("text", *(F.col(name).cast("long") for name in aggregations))
        .mapInArrow(
            pre_aggregate,
            ", ".join(["text string", *(f"{name} bigint" for name in aggregations)]),
        )
        .withColumn("block", F.pmod(F.xxhash64("text"), F.lit(n_blocks)))
        .repartition("block")
        .groupBy("block", "text")
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in aggregations.items()
            )
        )
    )
    return blocks, n_blocks


def join_corpus_counts(
    blocks: DataFrame,
    n_blocks: int,
    count_fn: Callable[[pa.Table], list[KeyCounts]],
    finalize_fn: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Count 64-bit keys across all ``blocks`` and join the totals back to each block's keys.

    ``count_fn`` takes the rows of one ``block`` and returns one ``KeyCounts`` per kind of key. ``finalize_fn`` takes
    the same rows, possibly in a different order, and the totals for those keys, and returns rows matching ``schema``.
    """
    ship_library(blocks.sparkSession)
    n_levels = next(depth for depth in count(1) if MAX_FAN_OUT**depth >= n_blocks)
    fan_out = next(width for width in count(1) if width**n_levels >= n_blocks)

    def compute_partial_counts(rows: pa.Table) -> pa.Table:
        block_id = rows["block"][0].as_py()
        partials = [
            _cells(block_id, kind, key_counts, range(fan_out), fan_out)
            for kind, key_counts in enumerate(count_fn(rows))
        ]
        return pa.concat_tables(partials)

    def finalize_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        kinds = totals["kind"].to_numpy()
        return finalize_fn(
            rows,
            [_unpack_totals(totals.filter(kinds == kind)) for kind in np.unique(kinds)],
        )

    totals_df = _aggregate_partial_counts(
        blocks.groupBy("block").applyInArrow(
            compute_partial_counts, _PARTIAL_COUNTS_SCHEMA
        ),
        fan_out,
        fan_out,
        n_levels,
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals_df.groupBy("asker"))
        .applyInArrow(finalize_block, schema)
    )


def count_keys(keys: np.ndarray) -> KeyCounts:
    sorted_keys = np.sort(keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    return sorted_keys[run_starts], np.diff(run_starts, append=len(keys))


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, ranking in ascending order."""
    order = argsort_hashes(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.int32) - 1
    return ranks


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Much faster for hashes, which are nearly sorted by a presort on their high bits."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    approx_order = packed.view(np.int64)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def _aggregate_partial_counts(
    partials_df: DataFrame, n_buckets: int, fan_out: int, n_levels: int
) -> DataFrame:
    """Return the key totals for each row of ``partials_df``, whose keys are partitioned into ``n_buckets``."""
    if n_levels == 1:
        return partials_df.groupBy("kind", "bucket").applyInArrow(
            lambda partials: _CountTable(partials).join(), _TOTALS_SCHEMA
        )

    def merge_and_rebucket(
        group_key: tuple[pa.Scalar, ...], partials: pa.Table
    ) -> pa.Table:
        kind, bucket, relay_id = (part.as_py() for part in group_key)
        sub_buckets = range(bucket * fan_out, (bucket + 1) * fan_out)
        return _cells(
            relay_id,
            kind,
            _CountTable(partials).tally(),
            sub_buckets,
            n_buckets * fan_out,
        )

    def propagate_totals(partials: pa.Table, totals: pa.Table) -> pa.Table:
        return _CountTable(partials).join(_unpack_totals(totals))

    grouped_partials = partials_df.withColumn(
        "relay", F.expr(f"sender DIV {fan_out}")
    ).groupBy("kind", "bucket", "relay")
    totals_df = _aggregate_partial_counts(
        grouped_partials.applyInArrow(merge_and_rebucket, _PARTIAL_COUNTS_SCHEMA),
        n_buckets * fan_out,
        fan_out,
        n_levels - 1,
    )
    grouped_totals = totals_df.withColumn(
        "wider", F.expr(f"bucket DIV {fan_out}")
    ).groupBy("kind", "wider", "asker")
    return grouped_partials.cogroup(grouped_totals).applyInArrow(
        propagate_totals, _TOTALS_SCHEMA
    )


def _cells(
    sender: int, kind: int, key_counts: KeyCounts, buckets: range, n_buckets: int
) -> pa.Table:
    keys, counts = key_counts
    lower_bounds = np.array(
        [(bucket << 64) // n_buckets for bucket in buckets], np.uint64
    )
    offsets = np.append(np.searchsorted(keys, lower_bounds), len(keys))
    partials = []
    # Emit a row even when there are no keys, so that every kind appears in the totals.
    for i in np.flatnonzero(np.diff(offsets)).tolist() or [0]:
        bucket_slice = slice(offsets[i], offsets[i + 1])
        deltas = np.diff(keys[bucket_slice], prepend=np.uint64(0))
        partials.append(
            (
                sender,
                kind,
                buckets[i],
                _compress_ints(deltas),
                _compress_ints(counts[bucket_slice]),
            )
        )
    return pa.table(
        list(zip(*partials, strict=True)),
        names=["sender", "kind", "bucket", "keys", "counts"],
    )


class _CountTable:
    """Per-key sums of a set of partial counts from one bucket."""

    def __init__(self, partials: pa.Table):
        keys = [
            np.cumsum(_decompress_ints(deltas))
            for deltas in partials["keys"].to_pylist()
        ]
        counts = np.concatenate(
            [_decompress_ints(blob) for blob in partials["counts"].to_pylist()],
            dtype=np.float64,
        )
        self._cells = partials
        self._cuts = np.cumsum([len(row_keys) for row_keys in keys])[:-1]
        self._keys = np.concatenate(keys)
        self._ranks = dense_ranks(self._keys)
        self._counts = np.bincount(self._ranks, counts).astype(np.int64)

    def tally(self) -> KeyCounts:
        return count_keys(self._keys)[0], self._counts

    def join(self, totals: np.ndarray | None = None) -> pa.Table:
        """Look up each input row's keys in this table's counts, or in ``totals`` from the next aggregation level."""
        counts = self._counts if totals is None else totals
        partials = self._cells
        compressed = [
            _compress_ints(counts[ranks]) for ranks in np.split(self._ranks, self._cuts)
        ]
        return pa.table(
            {
                "asker": partials["sender"],
                "kind": partials["kind"],
                "bucket": partials["bucket"],
                "totals": compressed,
            }
        )


def _unpack_totals(totals: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            _decompress_ints(blob)
            for blob in totals.sort_by("bucket")["totals"].to_pylist()
        ]
    ).view(np.int64)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, so the high bytes of small values take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=8 * len(values))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    chunks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(chunks) + compressor.flush()


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return np.stack(list(planes), axis=1).reshape(-1).view("<u8")
