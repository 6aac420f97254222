"""Numeric range lookups using only built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Sequence[int]) -> Column:
    """Build a bigint array from non-empty ``values``. A single string literal keeps the planning cost constant."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def find_range_index(lower_bounds: Sequence[int], value: Column) -> Column:
    """Binary search ascending ``lower_bounds`` for the index of the last bound <= ``value``, or 0 if there is none."""
    bounds = long_array(lower_bounds)

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]),
        F.lit(0),
        advance,
    )
