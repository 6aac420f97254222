"""Tiled sparse matrices for repeated matrix-vector multiplication.

Keys are hash-partitioned into blocks. A vector has one row per ``block``, with its ``values`` packed as doubles.
A matrix has one row per tile, which holds the entries from a source block to a target block. Tiles keep their
partitioning, so a multiplication shuffles only a few large vector rows rather than one row per entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stocktide.sources.scratch import materialize

ENTRIES_PER_TILE = 3_000_000
KEYS_PER_BLOCK = 1_000_000

_VECTOR_SCHEMA = "block int, values binary"


def compute_block_count(num_keys: int, num_entries: int, num_cores: int) -> int:
    """Return a block count at which each block and tile fits in one task and every core gets at least one tile."""
    return math.ceil(
        max(
            num_keys / KEYS_PER_BLOCK,
            math.sqrt(max(num_entries / ENTRIES_PER_TILE, num_cores)),
        )
    )


@dataclass(frozen=True)
class Axis:
    """A matrix axis. ``rows`` has one row per non-empty ``block``, with its ``keys`` and ``scales`` in vector order."""

    rows: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: DataFrame, num_blocks: int) -> Axis:
        """Build an axis from one row per ``key``, whose ``scale`` multiplies all of that key's outgoing entries."""
        by_block = keys.groupBy(_hash_to_block("key", num_blocks).alias("block"))
        df = by_block.agg(
            F.expr(
                "sort_array(collect_list(struct(key, CAST(scale AS DOUBLE) AS scale))) AS held"
            )
        )
        return cls(
            materialize(
                df.selectExpr("block", "held.key AS keys", "held.scale AS scales"),
                "axis",
            ),
            num_blocks,
        )

    def filled(self, value: float) -> DataFrame:
        """Return a constant vector with ``value`` for every key."""
        value_hex = np.float64(value).tobytes().hex()
        return self.rows.selectExpr(
            "block", f"unhex(repeat('{value_hex}', size(keys))) AS values"
        )

    def listed(self, vector: DataFrame) -> DataFrame:
        """Unpack a vector into rows of ``key`` and ``value``."""

        def unpack_block(axis_block: pa.Table, vector_block: pa.Table) -> pa.Table:
            keys = axis_block["keys"][0].values
            values = (
                np.frombuffer(vector_block["values"][0].as_buffer())
                if vector_block.num_rows
                else np.zeros(len(keys))
            )
            return pa.table({"key": keys, "value": values})

        key_type = self.rows.schema["keys"].dataType.elementType.simpleString()
        cogrouped = _group_for_cogroup(self.rows, "block").cogroup(
            _group_for_cogroup(vector, "block")
        )
        return cogrouped.applyInArrow(unpack_block, f"key {key_type}, value double")


@dataclass(frozen=True)
class TiledMatrix:
    tiles: DataFrame
    blocks: int

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply by ``vector``, returning one partial vector per tile. Combine them with ``sum_partial_vectors``."""
        num_blocks = self.blocks

        def multiply_tile(tile: pa.Table, vector_block: pa.Table) -> pa.Table:
            block_ids, sums = [], []
            if tile.num_rows and vector_block.num_rows:
                source_idx, target_idx = (
                    np.frombuffer(tile[side][0].as_buffer(), np.int32)
                    for side in ("sources", "targets")
                )
                contributions = np.frombuffer(vector_block["values"][0].as_buffer())[
                    source_idx
                ]
                contributions *= np.frombuffer(tile["weights"][0].as_buffer())
                block_ids.append(tile["tile"][0].as_py() % num_blocks)
                sums.append(
                    np.bincount(
                        target_idx, contributions, tile["height"][0].as_py()
                    ).tobytes()
                )
            return pa.table(
                {
                    "block": pa.array(block_ids, pa.int32()),
                    "values": pa.array(sums, pa.binary()),
                }
            )

        replicated = vector.select(
            _explode_outgoing_tiles(num_blocks), "values"
        ).repartitionById(num_blocks**2, F.col("tile"))
        return (
            _group_for_cogroup(self.tiles, "tile")
            .cogroup(_group_for_cogroup(replicated, "tile"))
            .applyInArrow(multiply_tile, _VECTOR_SCHEMA)
        )


@contextmanager
def tiled(
    entries: DataFrame, source_axis: Axis, target_axis: Axis
) -> Iterator[TiledMatrix]:
    """Yield a cached matrix of ``entries`` (``source``, ``target``, ``weight``), dropping any with a key not on its axis.

    Caching preserves the partitioning. Partitions lost with an executor are reread from the materialized table.
    """
    num_blocks = source_axis.blocks
    binary_fields = [(name, pa.binary()) for name in ("sources", "targets", "weights")]
    schema = pa.schema([("tile", pa.int32()), ("height", pa.int32()), *binary_fields])

    def pack_tile(tile_entries: pa.Table, tile_axes: pa.Table) -> pa.Table:
        if not tile_entries.num_rows or tile_axes.num_rows < 2:
            return schema.empty_table()
        axis_keys = {
            side.as_py(): keys.values
            for side, keys in zip(tile_axes["end"], tile_axes["keys"], strict=True)
        }
        indices = {
            f"{side}s": pc.index_in(tile_entries[side], keys)
            for side, keys in axis_keys.items()
        }
        scales = tile_axes["scales"][list(axis_keys).index("source")].values.take(
            indices["sources"]
        )
        matched = pa.table(
            {**indices, "weights": pc.multiply(tile_entries["weight"], scales)}
        ).drop_null()
        buffers = {
            name: matched[name].to_numpy().tobytes() for name in matched.column_names
        }
        return pa.Table.from_pylist(
            [
                {
                    "tile": tile_entries["tile"][0].as_py(),
                    "height": len(axis_keys["target"]),
                    **buffers,
                }
            ],
            schema,
        )

    tile_id = (
        _hash_to_block("source", num_blocks) * num_blocks
        + _hash_to_block("target", num_blocks)
    ).alias("tile")
    entry_rows = entries.select(
        tile_id, "source", "target", F.col("weight").cast("double")
    )
    axis_rows = source_axis.rows.select(
        _explode_outgoing_tiles(num_blocks),
        F.lit("source").alias("end"),
        "keys",
        "scales",
    ).union(
        target_axis.rows.select(
            _explode_incoming_tiles(num_blocks), F.lit("target"), "keys", "scales"
        )
    )
    entry_rows, axis_rows = (
        _group_for_cogroup(df.repartitionById(num_blocks**2, F.col("tile")), "tile")
        for df in (entry_rows, axis_rows)
    )
    tiles = entry_rows.cogroup(axis_rows).applyInArrow(
        pack_tile, from_arrow_schema(schema)
    )
    tiles = materialize(tiles, "tiles").repartitionById(num_blocks**2, F.col("tile"))
    cached_tiles = tiles.sortWithinPartitions("tile").persist()
    try:
        cached_tiles.count()
        yield TiledMatrix(cached_tiles, num_blocks)
    finally:
        cached_tiles.unpersist()


def sum_partial_vectors(partial_vectors: DataFrame) -> DataFrame:
    """Sum partial vectors element-wise, returning one row per block."""

    def sum_block(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_buffer()) for values in partials["values"])
        return pa.table({"block": partials["block"][:1], "values": [total.tobytes()]})

    return _group_for_cogroup(partial_vectors, "block").applyInArrow(
        sum_block, _VECTOR_SCHEMA
    )


def _hash_to_block(key: str, num_blocks: int) -> Column:
    """Hash the key as a string, so a number maps to the same block regardless of its integer type."""
    return F.expr(f"CAST(pmod(xxhash64(CAST({key} AS STRING)), {num_blocks}) AS INT)")


def _explode_outgoing_tiles(num_blocks: int) -> Column:
    return F.expr(
        f"explode(sequence(block * {num_blocks}, block * {num_blocks} + {num_blocks - 1})) AS tile"
    )


def _explode_incoming_tiles(num_blocks: int) -> Column:
    return F.expr(
        f"explode(sequence(block, {num_blocks**2 - 1}, {num_blocks})) AS tile"
    )


def _group_for_cogroup(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key``, re-aliasing the columns so both sides of a cogroup can derive from the same DataFrame."""
    return df.toDF(*df.columns).groupBy(key)
